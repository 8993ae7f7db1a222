"""Incremental ingest: profile and normalize raw files as they land, keeping the manifest
and each ticker's bars current across stops and restarts.

The payload files arrive as a stream (new files in modification order). Every
micro-batch appends, under ``batch_id=<id>``:

* ``manifest``: the profile row of each new file (with its modified_at);
* ``bars``: the bars of each ticker's newest usable file in the batch.

A ticker's current bars come from its newest usable file overall, the greatest
(modified_at, relative_path) among has_data manifest rows; :func:`read_current_bars`
keeps the bars that the batch of exactly that file logged. A newer file therefore replaces
all earlier bars of its ticker even when it has fewer, or none, and a file that is not
usable never removes bars. A path that lands again is a newer version of its file: the
manifest keeps the newest version only, and an exact copy changes nothing. Writes overwrite
their batch folder, so a batch replayed after a failure is applied once; the stream
checkpoint makes a restart resume after the last finished batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.operators.joins import checked_side
from closeline.operators.normalize import bars_from_files
from closeline.operators.staging import spread
from closeline.operators.profile import date_coverage, parse_payloads, scan_payloads
from closeline.schemas import BAR_COLUMNS, BARS, MANIFEST, MANIFEST_COLUMNS, PAYLOADS
from closeline.session import configure
from closeline.sources.files import is_file
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

BATCH = StructField("batch_id", LongType())
MANIFEST_LOG = StructType([*MANIFEST.fields, StructField("modified_at", TimestampType()), BATCH])
BAR_LOG = StructType([*BARS.fields, BATCH])


def newest_usable(files: DataFrame) -> DataFrame:
    """Per ticker, the has_data file with the greatest (modified_at, relative_path), and the
    last batch that held it."""
    newest = F.max(F.struct("modified_at", "relative_path", "batch_id")).alias("newest")
    return files.where(F.col("status") == "has_data").groupBy("ticker").agg(newest).select("ticker", "newest.*")


def file_versions(batch: DataFrame) -> DataFrame:
    """The batch's files, exact copies once. A file without a time counts as the oldest."""
    dated = batch.withColumn("modified_at", F.coalesce("modified_at", F.timestamp_seconds(F.lit(0))))
    return spread(dated).dropDuplicates(["relative_path", "modified_at"])


def read_payload_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Payload rows as a stream of Parquet files under ``source`` (a folder or one file)."""
    reader = spark.readStream.schema(PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def ingest_batch_writer(out_root: str, offset_minutes: int = 0):
    """The foreachBatch function of the incremental ingest."""

    def process(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        payloads = file_versions(batch).persist()
        try:
            parsed = parse_payloads(scan_payloads(payloads))
            carried = ["ticker", "status", "rows", "filesize_bytes", "modified_at"]
            profiled = date_coverage(parsed, offset_minutes, *carried)
            manifest = profiled.select(*MANIFEST_COLUMNS, "modified_at")
            manifest.write.mode("overwrite").parquet(f"{out_root}/manifest/batch_id={batch_id}")
            logged = batch.sparkSession.read.parquet(f"{out_root}/manifest/batch_id={batch_id}")
            newest = newest_usable(logged.withColumn("batch_id", F.lit(batch_id)))
            bars = bars_from_files(payloads, newest, offset_minutes, ("relative_path", "modified_at"))
            bars.select(*BAR_COLUMNS).write.mode("overwrite").parquet(f"{out_root}/bars/batch_id={batch_id}")
        finally:
            payloads.unpersist()

    return process


def run_incremental_ingest(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    offset_minutes: int = 0,
    timeout_seconds: float | None = None,
) -> None:
    """Ingest every payload file available under ``source`` and stop (availableNow).

    Running it again with the same ``checkpoint`` picks up only files that landed since.
    """
    configure(spark)
    query = (
        read_payload_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(ingest_batch_writer(out_root, offset_minutes))
        .option("checkpointLocation", checkpoint or f"{out_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def read_current_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """The manifest over every file ingested so far, one row for the newest version of each."""
    manifest = spark.read.schema(MANIFEST_LOG).parquet(f"{out_root}/manifest")
    newest = F.max_by(F.struct(*MANIFEST_COLUMNS), F.struct("modified_at", "batch_id")).alias("newest")
    return manifest.groupBy("relative_path").agg(newest).select("newest.*")


def read_current_bars(spark: SparkSession, out_root: str) -> DataFrame:
    """Each ticker's bars from its newest usable file."""
    manifest = spark.read.schema(MANIFEST_LOG).parquet(f"{out_root}/manifest")
    current, _ = checked_side(newest_usable(manifest))
    bars = spark.read.schema(BAR_LOG).parquet(f"{out_root}/bars")
    return bars.join(current, ["ticker", "batch_id"], "left_semi").select(*BAR_COLUMNS)
