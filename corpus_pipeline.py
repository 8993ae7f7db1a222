"""Turn raw documents into token ids for training, in five stages.

1. Drop documents in no known language.
2. Cut runs of lines that earlier documents hold.
3. Of each group of near duplicates, keep one document.
4. Drop documents that hold benchmark items.
5. Encode the texts into subword pieces, and decode them again.

Every stage takes all documents that the one before it kept. Each is written as Parquet
and read again, so that a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm import decontaminate, language_id, line_runs, near_duplicates, pieces
from closeline.llm.texts import prepare, read_texts
from closeline.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is near to a language that their labels teach."""
    prepare(spark)
    return language_id.keep_known_languages(docs, language_id.train(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; ``n_chars`` follows the text."""
    cut = line_runs.remove_repeated_runs(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in cut.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_texts(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids and the text they decode to."""
    vocabulary = pieces.read_vocabulary(pieces.default_model())
    return pieces.decode(pieces.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("keep known languages", keep_known_languages),
    ("cut repeated lines", cut_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one wrote."""
    docs = read_texts(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
