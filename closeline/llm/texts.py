"""Helpers the text operators share: input tables, size-bounded batches and row splits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.session import ensure_checkpoint_dir
from closeline.sources.tables import read_table

# Rows per Arrow batch. Texts can be very long, so a batch holds fewer than Spark's 10,000.
BATCH_ROWS = 1000
SLICE_BYTES = 4 << 20


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of texts, with the session prepared for long ones."""
    prepare(spark)
    return read_table(spark, folder, name)


def prepare(spark: SparkSession) -> None:
    """Keep Arrow batches small and make sure that checkpoints have a shared folder."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    ensure_checkpoint_dir(spark)


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``max_bytes`` of ``column``.

    A single longer text forms a slice of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


def as_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null text is empty."""
    return batch.column(column).cast(pa.binary()).fill_null(b"").to_pylist()


def sampled(column: str, share: Column, seed: str = "") -> Column:
    """Whether a row is in a sample of ``share`` of all rows, judged by its id. Shares may be as small as 1e-12."""
    hashed = F.xxhash64(column, F.lit(seed)) if seed else F.xxhash64(column)
    million = F.lit(10**6)
    return F.pmod(hashed, million) * million + F.pmod(F.shiftright(hashed, 20), million) < share * 10**12


def id_split(column: str, parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that a row's id falls in (a null id counts as empty)."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts
