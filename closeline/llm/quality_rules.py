"""Keep documents that pass every quality rule, checking the rule that saves most first.

Rules differ in cost and in how much they reject. Both are measured on a sample, inside
Spark tasks, and the rules then run by rejections per second. A document that one rule
rejects skips the rest. A count is made when the first rule needs it, so most rejected
documents never pay for the costly ones. The order changes the time taken, never the
verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.texts import prepare, read_texts, sampled, slices

SYMBOLS = re.compile(r"[#*$%&|<>]")
# About how many documents' rule costs and rejections are measured.
SAMPLE_ROWS = 500
_WORD = re.compile(r"[^ \t\n\v\f\r]+")


class Measured:
    """A text whose words and counts are found on first use."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[str]:
        return _WORD.findall(self.text)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return len(SYMBOLS.findall(self.text))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.split("\n") if _WORD.search(line)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)


def repeated_words(words: list[str]) -> int:
    """How many words stand in a window of three words that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = covered = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def too_short(doc: Measured) -> bool:
    return len(doc.words) < 50


def too_repetitive(doc: Measured) -> bool:
    return 100 * doc.n_repeat_words > 50 * len(doc.words)


def odd_word_length(doc: Measured) -> bool:
    return not 2 * len(doc.words) <= doc.word_chars <= 20 * len(doc.words)


def many_symbols(doc: Measured) -> bool:
    """More than one symbol for every four words."""
    return 4 * doc.n_symbols > len(doc.words)


def many_repeated_lines(doc: Measured) -> bool:
    return 2 * doc.n_dup_lines > doc.text.count("\n") + 1


def few_letters(doc: Measured) -> bool:
    """Fewer than half of the words hold a letter."""
    return 2 * sum(1 for word in doc.words if not word.isascii() or word.lower() != word.upper()) < len(doc.words)


def low_variety(doc: Measured) -> bool:
    """Fewer than one distinct word in twenty, up to 1,000 words' worth."""
    return 20 * len(set(doc.words)) < min(len(doc.words), 1000)


Rule = Callable[[Measured], bool]
BASE_RULES: tuple[Rule, ...] = (too_short, too_repetitive)
RULES: tuple[Rule, ...] = BASE_RULES + (
    odd_word_length, many_symbols, many_repeated_lines, few_letters, low_variety)


def order_rules(documents: DataFrame, rules: Iterable[Rule] = RULES, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, most first; ties keep their order.

    They are timed on about ``rows`` texts from all over the table, where those lie.
    """
    rules = list(rules)
    share = min(1.0, rows / max(1, documents.count()))

    def timed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                words = Measured(text or "").words
                for number, rule in enumerate(rules):
                    # A new object for each rule: none gains from counts that another made.
                    doc = Measured(text or "")
                    doc.words = words
                    began = time.perf_counter()
                    rejected[number] += bool(rule(doc))
                    seconds[number] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected, pa.int64())],
            ["rule", "seconds", "rejected"])

    picked = documents.where(sampled("doc_id", F.lit(share))).select(F.col("text").cast("string").alias("text"))
    sums = picked.mapInArrow(timed, "rule int, seconds double, rejected long").groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
    worth = {row.rule: row.rejected / max(row.seconds, 1e-9) for row in sums.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0))]


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(documents: DataFrame, rules: Iterable[Rule] = RULES, with_counts: bool = False) -> DataFrame:
    """One row for each document with its ``doc_id`` and ``kept``, true if no rule rejects it.

    ``with_counts`` adds the document's counts, which must then be made for rejected texts too,
    and ``base_failed``, which marks texts under 50 words and texts of which over half repeats. A
    null text counts as empty and fails. Rows are judged one by one, so repeated rows and
    null ids stay.
    """
    prepare(documents.sparkSession)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    ordered = order_rules(rows, rules)

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, found, failed = [], [], []
            for text in batch.column("text").to_pylist():
                doc = Measured(text or "")
                kept.append(not any(rule(doc) for rule in ordered))
                if with_counts:
                    found.append((len(doc.words), doc.word_chars, doc.n_symbols, doc.n_dup_lines, doc.n_repeat_words))
                    failed.append(any(rule(doc) for rule in BASE_RULES))
            columns = [batch.column("doc_id")]
            if with_counts:
                columns += [pa.array(column, pa.int64()) for column in zip(*found, strict=True)] + [pa.array(failed)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept)], names)

    added = [f"{name} long" for name in COUNTS] + ["base_failed boolean"] if with_counts else []
    columns = [f"doc_id {rows.schema['doc_id'].dataType.simpleString()}", *added, "kept boolean"]
    names = [column.split()[0] for column in columns]
    return rows.mapInArrow(judged, ", ".join(columns))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(read_texts(spark, folder, "documents"), with_counts=True)
