"""Score texts for toxicity with a gap-tolerant string kernel and a linear support vector machine.

Two words are alike if they share subsequences of four characters, even with characters
between them, so ``id-iot`` and ``idxiot`` still look like ``idiot``. Neighbouring words of one
or two characters are also compared as joined, for ``i d i o t``. Landmarks are word parts
that labelled toxic texts hold far more often than others. A text's kernel row adds up its
words' matches with each landmark. The Nystroem method turns the row into features for the machine.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.texts import id_split, prepare, read_texts, slices
from closeline.operators.joins import checked_side

# Length of a landmark, with "^" and "$" for a word's start and end; most landmarks; and how
# many of the most telling word parts they are chosen from.
PART = 5
LANDMARKS = 96
CANDIDATES = 3000
# Each skipped character weighs a match down by GAP_WEIGHT; up to two may be skipped.
GAP_WEIGHT = 0.8
PATTERNS = [(0, *rest) for rest in combinations(range(1, 6), 3)]
# A match below this share of a landmark's own value counts as none.
FLOOR = 0.45
# Matches of one landmark by different words add up to this much at most.
ENOUGH = 4
KNOWN_WORDS = 400_000
TOXIC_SCORE = 0.7
_JOINED = re.compile(r"[^\w\n]+|_+")
_SHORT_WORDS = re.compile(r"(?<!\S)\S{1,2}(?:\s+\S{1,2}(?!\S))++")
# Joined words are compared in parts of so many characters. Each starts halfway through the one
# before, so that every match, at most seven characters wide, lies whole in one of them.
JOINED_CHARS = 16


def plain_words(words: Iterable[str]) -> list[str]:
    """The words in lower case, without punctuation, marked at start and end."""
    joined = _JOINED.sub("", "\n".join(words).lower())
    return [f"^{word}$" for word in joined.split("\n")]


def joined_words(text: str) -> Iterator[str]:
    """The runs of neighbouring words of one or two characters, without their spaces."""
    for run in _SHORT_WORDS.findall(text):
        letters = _JOINED.sub("", "".join(run.split()))
        for start in range(0, max(len(letters) - JOINED_CHARS // 2, 1), JOINED_CHARS // 2):
            yield letters[start:start + JOINED_CHARS]


class SubsequenceKernel:
    """The kernel between words and a list of landmarks."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        letters = sorted(set("".join(landmarks)))
        self.symbols = np.zeros(0x110000, np.uint32)
        for number, letter in enumerate(letters):
            self.symbols[ord(letter)] = number % 63 + 1
        self.rows = np.zeros(1 << 24, np.int16)
        codes, owners, weights = self._subsequences(landmarks, lookup=False)
        distinct, row = np.unique(codes, return_inverse=True)
        self.weights = np.zeros((len(distinct) + 1, len(landmarks)), np.float32)
        np.add.at(self.weights, (row + 1, owners), weights)
        self.rows[distinct] = np.arange(1, len(distinct) + 1)
        self.own = np.maximum((self.weights ** 2).sum(axis=0), 1e-9)

    def _subsequences(self, words: list[str], lookup: bool = True) -> tuple[np.ndarray, ...]:
        """(code, word, weight) of all subsequences, or only of those that landmarks have."""
        text = np.frombuffer(("\0\0\0".join(words) + "\0" * 6).encode("utf-32-le"), np.uint32)
        symbol = self.symbols[text]
        starts = np.cumsum([0, *(len(word) + 3 for word in words)])[:-1]
        found = []
        for pattern in PATTERNS:
            parts = [symbol[at:len(symbol) - 5 + at] for at in pattern]
            code = parts[0] << 18 | parts[1] << 12 | parts[2] << 6 | parts[3]
            hit = self.rows[code] > 0 if lookup else (parts[0] > 0) & (parts[1] > 0) & (parts[2] > 0) & (parts[3] > 0)
            at = np.flatnonzero(hit)
            found.append((code[at], np.searchsorted(starts, at, "right") - 1,
                          np.full(len(at), GAP_WEIGHT ** (pattern[3] - 3), np.float32)))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def matches(self, words: list[str]) -> dict[int, np.ndarray]:
        """By word number, its kernel value with each landmark as a share of the landmark's own.

        Words that match no landmark well are left out."""
        codes, owners, weights = self._subsequences(words)
        held, row = np.unique(owners, return_inverse=True)
        values = np.zeros((len(held), len(self.landmarks)), np.float32)
        np.add.at(values, row, self.weights[self.rows[codes]] * weights[:, None])
        values = np.minimum(values / self.own, 1)
        values[values < FLOOR] = 0
        return {int(word): value for word, value in zip(held, values, strict=True) if value.any()}


@dataclass
class TextMatches:
    """How well a text's words match each landmark. Remembers the words it has compared."""

    landmarks: list[str]
    seen: set[str] = field(default_factory=set)
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.kernel = SubsequenceKernel(self.landmarks)

    def of(self, texts: list[str]) -> np.ndarray:
        result = np.zeros((len(texts), len(self.landmarks)), np.float32)
        split = [{*text.split(), *joined_words(text)} for text in texts]
        if len(self.seen) > KNOWN_WORDS:
            self.seen.clear()
            self.known.clear()
        new = list(set().union(*split) - self.seen)
        if new:
            for number, value in self.kernel.matches(plain_words(new)).items():
                self.known[new[number]] = value
            self.seen.update(new)
        for row, words in enumerate(split):
            if hits := self.known.keys() & words:
                result[row] = np.minimum(np.sum([self.known[word] for word in hits], axis=0), ENOUGH)
        return result


@dataclass
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, matches: np.ndarray) -> np.ndarray:
        """0 to 1; a margin of 0 gives one half."""
        return 1 / (1 + np.exp(-np.clip(4 * (matches @ self.weights + self.bias), -50, 50)))


def _part_counts(labelled: DataFrame) -> DataFrame:
    """(part, toxic, clean): in how many words of toxic and of other texts each word part stands."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (Counter(), Counter())
        for batch in slices(batches, "text"):
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words[toxic].update(set(text.split()))
        parts = (Counter(), Counter())
        for counts, held in zip(parts, words, strict=True):
            for word, n in zip(plain_words(held), held.values(), strict=True) if held else ():
                for at in range(len(word) - PART + 1):
                    counts[word[at:at + PART]] += n
        found = list(parts[0].keys() | parts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([parts[1][x] for x in found], pa.int64()),
             pa.array([parts[0][x] for x in found], pa.int64())], ["part", "toxic", "clean"])

    counts = labelled.select("toxic", "text").mapInArrow(counted, "part string, toxic long, clean long")
    return counts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def choose_landmarks(candidates: list[str], most: int = LANDMARKS) -> list[str]:
    """The first candidates, leaving out those that an earlier choice already matches."""
    if not candidates:
        return []
    kernel = SubsequenceKernel(candidates)
    alike = kernel.weights.T @ kernel.weights / kernel.own
    chosen: list[int] = []
    for number in range(len(candidates)):
        if len(chosen) < most and not (alike[number, chosen] > 0.5).any():
            chosen.append(number)
    return [candidates[number] for number in chosen]


def _matches(texts: DataFrame, landmarks: list[str], *columns: str) -> DataFrame:
    """``columns`` and ``matches``, how well the text matches each landmark."""
    schema = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in columns)

    def matched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_matches = TextMatches(landmarks)
        for batch in slices(batches, "text"):
            found = text_matches.of([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array(list(found.astype(float)), pa.list_(pa.float64()))], [*columns, "matches"])

    return texts.select(*columns, "text").mapInArrow(matched, schema + "matches array<double>")


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1); rows with a null in either are skipped.

    With labels of one kind only, every text scores that kind.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select(F.col("toxic").cast("int").alias("toxic"), "text")
    labelled = labelled.checkpoint()
    toxic, clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return ToxicityModel([], np.zeros(0), 1.0 if toxic else -1.0)
    lift = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    telling = _part_counts(labelled).withColumn("worth", F.col("toxic") * lift).where((lift > 2) & (F.col("toxic") > 2))
    telling = telling.orderBy(F.desc("worth"), "part").limit(CANDIDATES)
    landmarks = choose_landmarks([row.part for row in telling.collect()])
    if not landmarks:
        return ToxicityModel([], np.zeros(0), -1.0)
    kernel = SubsequenceKernel(landmarks)
    alike = kernel.weights.T @ kernel.weights / np.sqrt(np.outer(kernel.own, kernel.own))
    values, vectors = np.linalg.eigh(alike)
    whiten = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("matches").to_pylist()) @ whiten if batch.num_rows else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(list(rows), pa.list_(pa.float64()))], ["toxic", "features"])

    rows = _matches(labelled, landmarks, "toxic").mapInArrow(features, "toxic int, features array<double>").checkpoint()
    weight = F.when(F.col("toxic") == 1, clean / (toxic + clean)).otherwise(toxic / (toxic + clean))
    machine = LinearSVC(labelCol="toxic", weightCol="weight", regParam=1e-4, maxIter=40, standardization=False)
    fitted = machine.fit(rows.select("toxic", weight.alias("weight"), array_to_vector("features").alias("features")))
    return ToxicityModel(landmarks, whiten @ fitted.coefficients.toArray(), fitted.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row. Null and empty texts match nothing, and repeated rows stay."""
    prepare(documents.sparkSession)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_matches = TextMatches(model.landmarks) if model.landmarks else None
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            matches = text_matches.of(texts) if text_matches else np.zeros((len(texts), 0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(matches))], ["doc_id", "score"])

    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled ones."""
    documents, held_out = read_texts(spark, folder, "documents"), id_split("doc_id", 3) == 1
    labels, _ = checked_side(read_texts(spark, folder, "labels").where(~held_out).select("doc_id", "toxic"))
    model = train(documents.select("doc_id", "text").join(labels, "doc_id"))
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), F.round("score", 6).alias("score"),
                         (F.round("score", 6) >= TOXIC_SCORE).cast("int").alias("predicted"))
