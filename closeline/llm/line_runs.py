"""Delete runs of lines that an earlier document, or an earlier place, already holds.

Every suffix of a document's lines starts a run. Runs are named by prefix doubling: the
name of 2n lines comes from the names of their two halves, and any run is named by the two
longest such blocks that cover it. Documents name their runs independently, and one
grouping of all names brings equal runs of all documents together.

A repeated run of at least ``min_words`` words is the union of the shortest such runs that
start or end at its lines. So only two names per line are compared, and still exactly the
lines of maximal repeated runs are found. The first copy stays.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.texts import as_bytes, prepare, read_texts, slices

# Words that a run needs before its later copies are deleted.
MIN_WORDS = 30
# Columns added to documents for a while, named so that they clash with none of theirs.
OWN = "__line_runs_{}"


def run_names(lines: list[bytes], min_words: int) -> dict[tuple[int, int], bytes]:
    """The name of each shortest run with ``min_words`` words that starts or ends at a line.

    Keys are (first, past last) of ``lines``. Lines without a word join no run's ends.
    """
    held = [(number, line) for number, line in enumerate(lines) if line.strip()]
    totals = [0, *accumulate(len(line.split()) for _, line in held)]
    spans = set()
    for start in range(len(held)):
        end = bisect_left(totals, totals[start] + min_words)
        if end > len(held):
            break
        spans.add((start, end))
    for end in range(len(held), 0, -1):
        start = bisect_right(totals, totals[end] - min_words) - 1
        if start < 0:
            break
        spans.add((start, end))
    if not spans:
        return {}
    names = [[xxhash.xxh3_128_digest(line.strip()) for _, line in held]]
    while 2 ** len(names) <= max(end - start for start, end in spans):
        half, last = 2 ** (len(names) - 1), names[-1]
        names.append([xxhash.xxh3_128_digest(a + b) for a, b in zip(last, last[half:])])
    found = {}
    for start, end in spans:
        level = (end - start).bit_length() - 1
        blocks = names[level][start] + names[level][end - 2**level] + (end - start).to_bytes(4)
        found[held[start][0], held[end - 1][0] + 1] = xxhash.xxh3_128_digest(blocks)
    return found


def _key(documents: DataFrame) -> list[Column]:
    """What tells documents apart: the id, and the text where ids repeat."""
    return [documents["doc_id"].alias("run_doc"), F.xxhash64(documents["text"]).alias("run_text")]


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(run_doc, run_text, runs): the line ranges to delete from each document that has some."""
    prepare(documents.sparkSession)
    rows = documents.where("text is not null").select(*_key(documents), "text")

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, first, past, names, repeat = [], [], [], [], []
            for number, text in enumerate(as_bytes(batch, "text")):
                seen = set()
                for (start, end), name in sorted(run_names(text.split(b"\n"), min_words).items()):
                    row.append(number)
                    first.append(start)
                    past.append(end)
                    names.append(name)
                    repeat.append(name in seen)
                    seen.add(name)
            halves = np.frombuffer(b"".join(names), np.int64).reshape(-1, 2)
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("run_doc").take(at), batch.column("run_text").take(at), pa.array(halves[:, 0].copy()),
                 pa.array(halves[:, 1].copy()), pa.array(first, pa.int32()), pa.array(past, pa.int32()),
                 pa.array(repeat, pa.bool_())],
                ["run_doc", "run_text", "name_a", "name_b", "first", "past", "again"])

    kind = rows.schema["run_doc"].dataType.simpleString()
    runs = rows.mapInArrow(named, f"run_doc {kind}, run_text long, name_a long, name_b long, first int, past int, again boolean")
    runs = runs.checkpoint()
    owner = runs.groupBy("name_a", "name_b").agg(F.min("run_doc").alias("owner"), F.max("run_doc").alias("other"),
                                                  F.count("run_doc").alias("ids"), F.count("*").alias("copies"))
    owner = owner.where("copies > 1").select("name_a", "name_b", "owner")
    later = runs.join(owner, ["name_a", "name_b"]).where(
        "again or run_doc > owner or (run_doc is null and owner is not null)")
    return later.groupBy("run_doc", "run_text").agg(F.collect_list(F.struct("first", "past")).alias("runs"))


def without_lines(text: str, runs: list[dict]) -> str:
    lines = text.split("\n")
    dead = {line for run in runs for line in range(run["first"], run["past"])}
    return "\n".join(line for number, line in enumerate(lines) if number not in dead or not line.strip())


def remove_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated line runs cut from ``text``.

    The document with the smallest id keeps a run; a null id comes last. Within a document
    the first copy stays. Rows that share an id count as one document, so repeated rows all
    keep what the first one keeps. Blank lines stay, and no row is dropped, even if
    nothing of its text is left. Null texts and all other columns stay as they are.
    """
    runs = repeated_runs(documents, min_words)
    names = documents.columns
    runs = runs.select(F.col("run_doc").alias(OWN.format("doc")), F.col("run_text").alias(OWN.format("text")),
                       F.col("runs").alias(OWN.format("runs")))
    same = documents["doc_id"].eqNullSafe(F.col(OWN.format("doc"))) & (F.xxhash64(documents["text"]) == F.col(OWN.format("text")))
    joined = documents.join(runs, same, "left").select(*[documents[name] for name in names], OWN.format("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, runs in enumerate(batch.column(OWN.format("runs")).to_pylist()):
                if runs:
                    texts[row] = without_lines(texts[row], runs)
            arrays = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return joined.mapInArrow(cut, documents.schema)


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line runs that earlier documents hold."""
    return remove_repeated_runs(read_texts(spark, folder, "documents").select("doc_id", "text"))
