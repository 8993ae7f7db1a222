"""Mine phrases whose words stand together more often than chance, exactly.

Texts are cut into pieces at punctuation, and pieces into words. The windows of a few words
form a weighted de Bruijn graph: nodes are phrases one word shorter, and a window is an edge
that joins two nodes which overlap. Only edges are counted over the corpus. The count of a
node is the weight that flows out of it, plus a correction for the pieces that end there,
and so are those of all shorter phrases.

Word pairs come first. No frequent phrase holds a rare pair, so pieces are cut at rare pairs
before longer windows are counted, which leaves few different ones. The frequent pairs are
kept in a bitmap of fixed size. A pair that shares its bit with a frequent one only makes more
windows to count.

A phrase with one continuation only, on either side, lies on a path without branches. Such
paths are compacted: of phrases with equal counts that hold each other, the longest stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeline.llm.texts import as_bytes, prepare, read_texts, slices
from closeline.session import run_dir

MAX_WORDS = 5
MIN_COUNT = 100
# Text whose windows a task counts together before it passes them on.
COUNTED_BYTES = 8 << 20
# Bits that tell frequent word pairs from rare ones: 8 MB at any size of the corpus.
PAIR_BITS = 1 << 26
# Bits in one row of Spark's bitmap functions.
ROW_BITS = 32_768
# Weights of a pair's two words in the number of its bit.
FIRST, SECOND = 1_000_003, 7_919

# What each byte counts as: A-Z lower-cased, a line end where a piece ends, a space between words.
_ENDS = b".,;:!?\n\v\f\r"
_PLAIN = np.frombuffer(bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(_ENDS) + b" "), np.uint8)


def read_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of all texts as numbers, the word of each number, and which words the next one continues."""
    data = _PLAIN[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    ends = data == ord("\n")
    spelled = ~(ends | (data == ord(" ")))
    edges = np.flatnonzero(np.diff(spelled.view(np.int8), prepend=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[spelled])])
    words = words.dictionary_encode()
    piece = np.cumsum(ends, dtype=np.int32)[starts]
    return words.indices.to_numpy().astype(np.int64), words.dictionary, piece[1:] == piece[:-1]


def _numbered(names: np.ndarray) -> np.ndarray:
    """Names replaced by small numbers, equal ones by the same."""
    return pa.array(names).dictionary_encode().indices.to_numpy().astype(np.int64)


def count_windows(words: np.ndarray, joined: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, count) of each distinct window of ``least`` to ``most`` words.

    ``joined`` tells for each word whether the next one continues its phrase. One window
    starts at each word; it is shorter than ``most`` where the phrase ends before.
    """
    lengths, whole = np.ones(len(words), np.int64), np.ones(len(words), bool)
    for k in range(1, most):
        whole = whole[:-1] & joined[k - 1:]
        lengths[:len(whole)] += whole
    starts = np.flatnonzero(lengths >= least)
    lengths, names, base = lengths[starts], words[starts], int(words.max(initial=0)) + 2
    for k in range(1, most):
        following = np.where(lengths > k, words[np.minimum(starts + k, len(words) - 1)] + 1, 0)
        # Renumbered at each word, a name always fits 64 bits.
        names = (names if k == 1 else _numbered(names)) * base + following
    names = _numbered(names)
    counts = np.bincount(names)
    first = np.empty(len(counts), np.int64)
    first[names] = np.arange(len(names))
    return starts[first], lengths[first], counts


def _place(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words.to_pylist()), np.int64, len(words))


def _windows(texts: DataFrame, least: int, most: int, frequent: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, words, n): the windows of all texts and how often each occurs.

    Windows end with their piece, and also between the words of a pair that is not ``frequent``.
    """

    def counted(texts: dict[bytes, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, found in texts.items():
            words, spelled, joined = read_words(found)
            if frequent is not None:
                place = _place(spelled)[words]
                bit = (zlib.crc32(lang) + FIRST * place[:-1] + SECOND * place[1:]) % PAIR_BITS
                joined &= (frequent[bit >> 3] >> (bit & 7) & 1).astype(bool)
            starts, lengths, counts = count_windows(words, joined, least, most)
            for length in range(least, most + 1):
                held = lengths == length
                parts = [spelled.take(pa.array(words[starts[held] + k])) for k in range(length)]
                phrases = pc.binary_join_element_wise(*parts, b" ")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang], pa.binary()).take(pa.array(np.zeros(len(phrases), np.int8))), phrases,
                     pa.array(np.full(len(phrases), length, np.int32)), pa.array(counts[held])], ["lang", "phrase", "words", "n"])

    def collected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[bytes]] = {}
        size = 0
        for batch in slices(batches, "text"):
            for lang, text in zip(as_bytes(batch, "lang"), as_bytes(batch, "text"), strict=True):
                held.setdefault(lang, []).append(text)
                size += len(text)
            if size > COUNTED_BYTES:
                yield from counted(held)
                held, size = {}, 0
        yield from counted(held)

    windows = texts.mapInArrow(collected, "lang binary, phrase binary, words int, n long")
    windows = windows.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return windows.select(F.col("lang").cast("string"), F.col("phrase").cast("string"), "words", "n")


def _node_counts(windows: DataFrame, least: int, most: int) -> DataFrame:
    """(lang, phrase, words, n) of the phrases of ``least`` to ``most`` words.

    A phrase occurs where a longer window begins with it, which is the flow out of its node,
    and where a window ends with it, because its piece does.
    """
    nodes = windows.withColumn("words", F.explode(F.sequence(F.lit(least), F.least("words", F.lit(most)))))
    phrase = F.expr("substring_index(phrase, ' ', words)")
    return nodes.groupBy("lang", phrase.alias("phrase"), "words").agg(F.sum("n").alias("n"))


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every pair of ``pairs``."""
    first, second = (F.crc32(F.substring_index("phrase", " ", at).cast("binary")) for at in (1, -1))
    bit = (F.crc32(F.col("lang").cast("binary")) + FIRST * first + SECOND * second) % PAIR_BITS
    row = F.floor(bit / ROW_BITS).alias("row")
    found = pairs.groupBy(row).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("bits")).collect()
    bitmap = np.zeros((PAIR_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for part in found:
        bitmap[part.row] = np.frombuffer(part.bits, np.uint8)
    return bitmap.ravel()


def _cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase with every way to cut it in two: ``cut`` words on the left, and the rest."""
    cut = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    return cut.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"),
                            "right": F.expr("substring_index(phrase, ' ', cut - words)")})


def count_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all phrases that occur ``min_count`` times, and (lang, total).

    ``total`` counts all word occurrences of a language. A null text is empty, and a null
    language is ``und``.
    """
    spark = documents.sparkSession
    prepare(spark)
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    folder = run_dir(spark, "phrases")
    _windows(texts, 1, 2).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    totals = pairs.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = _frequent_pairs(pairs.where((F.col("words") == 2) & (F.col("n") >= min_count)))
    _windows(texts, 2, max_words, frequent).write.parquet(f"{folder}/windows")
    found = _node_counts(pairs, 1, 1).union(_node_counts(spark.read.parquet(f"{folder}/windows"), 2, max_words))
    found.where(F.col("n") >= min_count).write.parquet(f"{folder}/frequent")
    return spark.read.parquet(f"{folder}/frequent"), totals


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): phrases of 2 to ``max_words`` words, seen ``min_count`` times or more.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the lowest score, and
    ``n`` all words of the language. The score is floor(1000 a n / (l r)); of equal ones, the
    cut with the fewest words on the left counts. A phrase is left out if a longer one, of at
    most ``max_words`` words, holds it and occurs as often. A-Z count as lower case. Repeated
    documents count as often as they occur.
    """
    phrases, totals = count_phrases(documents, min_count, max_words)
    known = phrases.select("lang", "phrase", "n")
    longer = phrases.where(F.col("words") > 2)
    # If any longer phrase is as frequent as this one, then one with a single further word is, too.
    ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    within = longer.select("lang", F.explode(ends).alias("phrase"), "n")
    kept = phrases.where(F.col("words") > 1).join(within, ["lang", "phrase", "n"], "left_anti")
    whole = "decimal(38,0)"
    cut = _cuts(kept.withColumnRenamed("n", "a"))
    cut = cut.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cut = cut.join(totals.withColumnRenamed("total", "n"), "lang")
    cut = cut.withColumn("above", F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(16,0)") * F.col("n").cast("decimal(16,0)"))
    cut = cut.withColumn("below", F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(18,0)"))
    cut = cut.withColumn("score", F.expr(f"cast(above as {whole}) div cast(below as {whole})"))
    lowest = F.min_by(F.struct("l", "r", "n", "score"), F.struct("score", "cut")).alias("lowest")
    return cut.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")


def top_collocations(documents: DataFrame, top: int = 2000, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` collocations of each language with their ``rank``, the highest scores first.

    Of equal scores, more frequent phrases come first, and then the order of their UTF-8 bytes.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(documents, min_count).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return top_collocations(read_texts(spark, folder, "documents"))
