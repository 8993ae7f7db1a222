"""Tell each text's language by the nearest centroid of hashed letter trigrams.

A text is a vector of trigram counts, damped by a logarithm, weighted by inverse document
frequency and scaled to length one. Each language has several centroids, found by
clustering some of its texts, so that kinds of text that differ much, such as prose and
tables, each have a near one. The nearest centroid by cosine names the language. A text
is rejected if it is farther from it than nearly all texts of that language with about as
many distinct trigrams, as short texts are far from every centroid.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.texts import as_bytes, id_split, prepare, read_texts, sampled, slices

BUCKETS = 4096
CENTROIDS = 4
# Texts per language that are clustered, about. Document frequencies cover all texts.
CLUSTERED_TEXTS = 400
# Cosine to the nearest centroid below which a text of any length is in no known language.
MIN_SIMILARITY = 0.05
# A text is also in none below this part of the cosine that all but RARE of the language's
# texts reach. At least LEAST_TEXTS texts or text beginnings of a size tell that cosine.
TOLERANCE = 0.75
RARE = 0.01
LEAST_TEXTS = 20
SIZES = BUCKETS.bit_length()
UNKNOWN = "und"


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """One row for each text: how often its trigrams of UTF-8 bytes fall in each bucket."""
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in enumerate(texts):
        code = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
        hashed = ((code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        counts[row] = np.bincount(hashed, minlength=BUCKETS)
    return counts


def unit_vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(trigram_counts(texts)) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, wanted: int, rounds: int = 10) -> np.ndarray:
    """Up to ``wanted`` unit centroids, each next seed the vector least like those before."""
    seeds = [0]
    nearest = vectors @ vectors[0]
    while len(seeds) < min(wanted, len(vectors)):
        seeds.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[seeds[-1]])
    centroids = vectors[seeds]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) for k in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centroids)
    return centroids.astype(np.float32)


def size_classes(vectors: np.ndarray) -> np.ndarray:
    """Each text's size: the binary logarithm of its number of distinct trigrams, rounded down."""
    return np.log2(np.maximum(np.count_nonzero(vectors, axis=1), 1)).astype(int)


def least_similarities(texts: list[bytes], idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """By size, the cosine that a text of the language of ``texts`` needs; NaN where too few tell.

    A text is nearer to centroids made from it, so each half of the texts is also compared with
    centroids of the other half; the lower cosine counts, as either centroids can lack a kind of
    text. Beginnings of the texts stand for shorter ones.
    """
    sizes, cosines = [np.zeros(0, int)], [np.zeros(0)]
    for part in (0, 1) if len(texts) > 1 else ():
        others = cluster(unit_vectors(texts[part::2], idf), CENTROIDS)
        compared, length = texts[1 - part::2], 8
        while compared:
            vectors = unit_vectors([text[:length] for text in compared], idf)
            sizes.append(size_classes(vectors))
            cosines.append(np.minimum((vectors @ others.T).max(axis=1), (vectors @ centroids.T).max(axis=1)))
            compared, length = [text for text in compared if len(text) > length], 2 * length
    size, cosine = np.concatenate(sizes), np.concatenate(cosines)
    least = np.full(SIZES, np.nan)
    for number in range(SIZES):
        own = cosine[size == number]
        if len(own) >= LEAST_TEXTS:
            least[number] = TOLERANCE * np.quantile(own, RARE)
        elif number:
            least[number] = least[number - 1]
    return least


@dataclass
class LanguageModel:
    """``languages`` and ``least``, the cosines a text needs by size, are by centroid."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray

    def nearest(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, its cosine to the nearest centroid, and the cosine it needs.

        A text without a letter, or with no language learned, is ``und`` with 0."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        vectors = unit_vectors(texts, self.idf)
        cosine = vectors @ self.centroids.T
        best = cosine.argmax(axis=1)
        letter = [any(map(str.isalpha, text.decode(errors="replace"))) for text in texts]
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, letter, strict=True)]
        return names, np.where(letter, cosine.max(axis=1).clip(0, 1), 0).astype(float), self.least[best, size_classes(vectors)]


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(BUCKETS, np.int64), 0
        for batch in slices(batches, "text"):
            held += (trigram_counts(as_bytes(batch, "text")) > 0).sum(axis=0)
            total += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS + 1)), pa.array(np.append(held, total))], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    held = np.zeros(BUCKETS + 1)
    for row in sums.collect():
        held[row.bucket] = row.n
    return np.log((held[-1] + 1) / (held[:-1] + 1)).astype(np.float32) + 1


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are skipped.

    Document frequencies cover every row; about ``CLUSTERED_TEXTS`` texts of each language
    are clustered. A language with too few texts to tell how near they must be takes the
    lowest cosines of the others.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    idf = _inverse_document_frequencies(labelled)
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(idf, [], np.zeros((0, BUCKETS), np.float32), np.zeros((0, SIZES)))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, CLUSTERED_TEXTS / n))])
    # The least id of a language is always in, so that no language is left without a centroid.
    first = {row.lang: row.id for row in labelled.groupBy("lang").agg(F.min("doc_id").alias("id")).collect()}
    picked = labelled.where(sampled("doc_id", shares[F.col("lang")], "cluster") | F.col("doc_id").isin([i for i in first.values() if i is not None]))

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        texts = [text.encode() for text in group.sort_values(["doc_id", "text"])["text"]]
        found = cluster(unit_vectors(texts, idf), CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [row.tobytes() for row in found],
                             "least": [least_similarities(texts, idf, found).tobytes()] * len(found)})

    rows = picked.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, least binary").collect()
    rows.sort(key=lambda row: (row.lang, bytes(row.centroid)))
    least = np.stack([np.frombuffer(row.least) for row in rows])
    least = np.nan_to_num(np.where(np.isnan(least), np.fmin.reduce(least), least))
    return LanguageModel(idf, [row.lang for row in rows],
                         np.stack([np.frombuffer(row.centroid, np.float32) for row in rows]), least)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The columns of ``documents`` with ``lang_pred`` and ``lang_score`` in place of any so named.

    A null text, or one without a letter, is ``und`` with score 0. Rows are judged one by one.
    """
    prepare(documents.sparkSession)
    documents = documents.drop("lang_pred", "lang_score")

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            names, scores, _ = model.nearest(as_bytes(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names), pa.array(scores)], [*batch.schema.names, "lang_pred", "lang_score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return documents.mapInArrow(identified, f"{schema}, lang_pred string, lang_score double")


def keep_known_languages(documents: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents, unchanged, whose text has a known language."""
    prepare(documents.sparkSession)

    def known(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            names, scores, least = model.nearest(as_bytes(batch, "text"))
            yield batch.filter(pa.array((np.array(names) != UNKNOWN) & (scores >= np.maximum(least, min_similarity))))

    return documents.mapInArrow(known, documents.schema)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    documents = read_texts(spark, folder, "documents")
    held_out = id_split("doc_id", 4) == 2
    found = identify(documents.select("doc_id", "text"), train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
