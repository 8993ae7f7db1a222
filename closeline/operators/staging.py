"""Keep expensive derived columns from being evaluated twice.

Spark pushes a filter below the projection that computes the columns it tests and
inlines their expressions into the filter, so a filter on a parsed column would parse
every file once in the filter and again in the projection. Passing the rows through a
one-element ``inline`` generator stops that push: filters on its output stay above it,
and each column is computed once. Unused fields are still pruned through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def partitions_for(df: DataFrame) -> int:
    """Partitions for a shuffle of the rows that ``df`` scans: one per core for a small table,
    and four for each partition of a larger scan, as rows take several times the space of the
    compressed files they come from."""
    cores, scanned = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    return cores if scanned < cores else 4 * scanned


def spread(df: DataFrame, key: str = "relative_path") -> DataFrame:
    """Hash-partition ``df`` on ``key`` for a step that costs far more than the exchange.

    The number of scan partitions does not tell how rows lie in them: a Parquet row group
    is read by one task, however many partitions its file is cut into.
    """
    return df.repartition(partitions_for(df), key)
