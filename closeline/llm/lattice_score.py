"""Score texts by the likelihood of all their segmentations into subword pieces.

The pieces and their first weights come from an existing vocabulary. The corpus then adds
to them: how often pieces occur in its words, and how often it uses each whole word. A
word's lattice has one edge for the whole word and one for each piece in it, and the
forward recursion sums over all paths. As no piece passes a word's end, the sums of single
words multiply to the probability of the text.

Word counts grow with the corpus, so no task or driver ever holds all of them. Documents are
dealt into blocks; each word's count and likelihood are sent to the blocks that use it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeline.llm.pieces import Vocabulary, default_model, read_vocabulary
from closeline.llm.texts import as_bytes, id_split, prepare, read_texts, slices
from closeline.session import run_dir

# Text that is scored at once, and words that a task counts before it passes them on.
BLOCK_BYTES = 16 << 20
COUNTED_WORDS = 400_000
# Most blocks named in one row of a word. A common word has more rows than one.
BLOCKS_PER_ROW = 4096
# The vocabulary's weights count as much as so many pieces of the corpus.
PRIOR_PIECES = 1_000.0


def _count_words(blocks: DataFrame) -> DataFrame:
    """(block, word, n): the words of each block, and how often its training texts have them."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter[bytes]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for block, words in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(words), block, np.int32)), pa.array(list(words), pa.binary()),
                     pa.array(list(words.values()), pa.int64())], ["block", "word", "n"])
            counts.clear()

        for batch in slices(batches, "text"):
            for block, train, text in zip(batch.column("block").to_pylist(), batch.column("train").to_pylist(),
                                          as_bytes(batch, "text"), strict=True):
                known = counts.setdefault(block, Counter())
                words = text.lower().split()
                known.update(words if train else dict.fromkeys(words, 0))
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield from rows()
        yield from rows()

    return blocks.select("block", "train", "text").repartition("block").mapInArrow(counted, "block int, word binary, n long")


def _sum_words(counts: DataFrame) -> DataFrame:
    """(word, n, blocks, first): each word's count over all blocks, and the blocks that use it.

    ``first`` marks one row for each word.
    """
    part = F.floor(F.col("block") / BLOCKS_PER_ROW)
    parts = counts.repartition("word").groupBy("word", part.alias("part")).agg(
        F.sum("n").alias("n"), F.collect_set("block").alias("blocks"))
    same = Window.partitionBy("word")
    return parts.select("word", F.sum("n").over(same).alias("n"), "blocks", (F.min("part").over(same) == F.col("part")).alias("first"))


def _corpus_weights(words: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """The vocabulary with its weights moved towards the pieces of the corpus's words.

    Each distinct training word counts once, so that frequent words, which are known as wholes,
    don't decide how new ones are built.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.pieces), np.int64)
        for batch in batches:
            lattice = vocabulary.lattice([b" " + word for word in batch.column("word").to_pylist()])
            pieces = lattice.piece[lattice.best_paths()[0]]
            counts += np.bincount(pieces[pieces >= 0], minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["piece", "n"])

    sums = words.where("first and n > 0").select("word").mapInArrow(counted, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    weights = PRIOR_PIECES * np.exp(vocabulary.log_scores)
    for row in sums.collect():
        weights[row.piece] += row.n
    with np.errstate(divide="ignore"):
        return replace(vocabulary, log_scores=np.log(weights / weights.sum()))


def _word_scores(words: DataFrame, vocabulary: Vocabulary, total: int, distinct: int) -> DataFrame:
    """(block, word, n, score): each word's log10 probability, for every block that uses it."""
    share = max(distinct, 1)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = vocabulary.lattice([b" " + word for word in batch.column("word").to_pylist()]).log_likelihoods()
            with np.errstate(divide="ignore"):
                counts = np.log(batch.column("n").to_numpy())
            # The probability of a long unseen word is too small for a float; its logarithm is not.
            score = (np.logaddexp(counts, np.log(share) + spelled) - np.log(total + share)) / np.log(10)
            blocks = batch.column("blocks")
            row = pa.array(np.repeat(np.arange(len(blocks)), blocks.value_lengths().to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [blocks.flatten(), batch.column("word").take(row), batch.column("n").take(row), pa.array(score).take(row)],
                ["block", "word", "n", "score"])

    return words.mapInArrow(scored, "block int, word binary, n long, score double")


def score_texts(documents: DataFrame, train: Column, vocabulary: Vocabulary) -> DataFrame:
    """One row for each document with its log10 probability, learned from the rows where ``train``.

    Tokens are the words with A-Z lower-cased, and one end for each text. ``base_score`` gives
    each token its count plus one, as a share of all. ``n_known`` tells how many of the
    ``n_tokens`` occur in training texts, which hold ``train_tokens``. A null text is empty
    and has only its end. Rows are scored one by one, so repeated rows and null ids stay.
    """
    spark = documents.sparkSession
    prepare(spark)
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                            F.coalesce(train, F.lit(False)).alias("train"))
    size, ends = rows.agg(F.sum(F.octet_length("text")), F.count_if("train")).first()
    blocks = -(-(size or 1) // BLOCK_BYTES)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    folder = run_dir(spark, "word-counts")
    _sum_words(_count_words(rows)).write.parquet(folder)
    words = spark.read.parquet(folder)
    total, distinct = words.where("first").agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    total, distinct = (total or 0) + ends, distinct + (ends > 0)
    scores = _word_scores(words, _corpus_weights(words, vocabulary), total, distinct)
    end_score = float(np.log10(max(ends, 1) / (total + max(distinct, 1))))

    def score_block(texts: pa.Table, words: pa.Table) -> pa.Table:
        counts = words.column("n").to_numpy()
        base = np.log10((counts + 1) / (total + distinct + 1))
        values = np.stack([words.column("score").to_numpy(), base, counts > 0], axis=1)
        place = dict(zip(words.column("word").to_pylist(), range(len(counts)), strict=True))
        found = np.empty((len(texts), 4))
        for row, text in enumerate(texts.column("text").cast(pa.binary()).to_pylist()):
            tokens = text.lower().split()
            found[row, :3] = values[np.fromiter(map(place.__getitem__, tokens), np.int64, len(tokens))].sum(axis=0)
            found[row, 3] = len(tokens)
        end = [end_score, np.log10((ends + 1) / (total + distinct + 1)), ends > 0, 1]
        found += np.array(end, float)
        whole = found[:, 2:].astype(np.int64)
        return pa.Table.from_arrays(
            [texts.column("doc_id"), pa.array(whole[:, 1]), pa.array(whole[:, 0]), pa.array(np.full(len(texts), total)),
             pa.array(found[:, 1]), pa.array(found[:, 0])],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("block", "doc_id", "text").groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(
        score_block, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of them."""
    held_out = id_split("doc_id", 7) == 2
    found = score_texts(read_texts(spark, folder, "documents"), ~held_out, read_vocabulary(default_model()))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
