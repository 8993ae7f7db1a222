"""Readers for the input tables, each selected into its declared schema.

Tables are Parquet, one per name inside a folder (``<folder>/<name>.parquet``). Column
selection happens right at the scan, so Spark reads only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closeline.operators.staging import spread
from closeline.schemas import MANIFEST_TEXT, PAYLOADS, QUOTE_LINES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files as rows: relative_path, modified_at, filesize_bytes, content.

    Parsing a file is the costly step, so files are spread over the cores by path first."""
    return spread(_typed(read_table(spark, folder, "payloads"), PAYLOADS))


def read_manifest_text(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest as its text fields, untyped."""
    return _typed(read_table(spark, folder, "manifest_csv"), MANIFEST_TEXT)


def read_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The record feed: line_id, ticker, received_at, body."""
    return _typed(read_table(spark, folder, "quote_lines"), QUOTE_LINES)
