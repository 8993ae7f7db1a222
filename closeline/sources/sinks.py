"""CSV and Parquet sinks and the readers that load them back.

CSV follows RFC 4180 quoting (a quote inside a field is doubled), UTF-8, a header line,
dates as yyyy-MM-dd and nulls as blank fields. Single-file outputs (manifest, universe)
go to one task, which sorts and writes them.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from closeline.operators.returns import bar_order
from closeline.operators.selection import read_manifest, universe_order
from closeline.operators.joins import checked_side
from closeline.schemas import (
    BAR_COLUMNS,
    BARS,
    MANIFEST_COLUMNS,
    MANIFEST_TEXT,
    UNIVERSE,
    UNIVERSE_COLUMNS,
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _csv_writer(df: DataFrame, mode: str = "overwrite"):
    return df.write.mode(mode).options(**CSV_OPTIONS)


def _csv_reader(spark: SparkSession):
    return spark.read.options(**CSV_OPTIONS)


def write_single_csv(df: DataFrame, path: str, order: list[Column]) -> None:
    """One CSV file with a header, rows in ``order``; replaces an earlier output."""
    _csv_writer(df.repartition(1).sortWithinPartitions(*order)).csv(path)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """The manifest as one CSV in its column order, sorted by relative_path."""
    write_single_csv(manifest.select(*MANIFEST_COLUMNS), path, [F.col("relative_path")])


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """A manifest CSV typed under the manifest reading rules."""
    text = _csv_reader(spark).schema(MANIFEST_TEXT).option("enforceSchema", "false").csv(path)
    return read_manifest(text)


def write_universe(universe: DataFrame, path: str) -> None:
    """The universe as one CSV ordered by rows descending, then ticker."""
    write_single_csv(universe.select(*UNIVERSE_COLUMNS), path, universe_order())


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """A universe CSV: rows as BIGINT, dates as DATE (blank is null), include as text."""
    return _csv_reader(spark).schema(UNIVERSE).option("enforceSchema", "false").csv(path)


def write_bars(bars: DataFrame, folder: str) -> None:
    """Bars as CSV, one folder per ticker (``ticker=<ticker>``), each written in bar
    order. Only the tickers present in ``bars`` are replaced; other folders stay.

    One exchange on ticker; the sort by (ticker, bar order) also satisfies the writer's
    partition ordering, so no second sort is planned.
    """
    ordered = bars.select(*BAR_COLUMNS).repartition("ticker").sortWithinPartitions(
        F.col("ticker"), *bar_order()
    )
    (
        _csv_writer(ordered)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker")
        .csv(folder)
    )


def _typed_bars(rows: DataFrame, header: list[str]) -> DataFrame:
    """The bar columns of a scan whose text fields ``_c0``, ``_c1``, ... follow ``header``."""
    place = {name: F.col(f"_c{at}") for at, name in reversed(list(enumerate(header)))}
    stem = F.regexp_replace(F.substring_index("_metadata.file_path", "/", -1), r"\.[^.]*$", "")
    own_name = F.url_decode(F.replace(stem, F.lit("+"), F.lit("%2B")))
    typed = {"ticker": F.col("ticker") if "ticker" in rows.columns else own_name}
    for field in BARS.fields[1:]:
        text = place.get(field.name, F.lit(None).cast("string"))
        if field.name == "trade_date":
            text = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text)
        typed[field.name] = text.try_cast(field.dataType)
    return rows.select(*[value.alias(name) for name, value in typed.items()])


def read_bars(spark: SparkSession, folder: str, header: list[str] | None = None) -> DataFrame:
    """Bar CSVs under ``folder``, columns bound by each file's own header.

    Works for the per-ticker folders of :func:`write_bars` (ticker from the
    ``ticker=<ticker>`` folder) and for one ``<ticker>.csv`` per ticker (ticker from the
    file name). Columns that a file lacks are null, and those that are no bar columns are
    ignored. A file with rows but no header fails the read, and a date that is not
    yyyy-MM-dd is null.

    All files with the same header are parsed by one scan, and the scans are stacked. A first
    pass over the text finds the headers, which are lines with a ``trade_date`` field; name
    the ``header`` that all files share, as :func:`read_written_bars` does, to go without it.
    """

    def scan(header: list[str]) -> DataFrame:
        schema = StructType([StructField(f"_c{at}", StringType()) for at in range(len(header))])
        return _csv_reader(spark).schema(schema).csv(folder)

    if header:
        return _typed_bars(scan(header), header)
    line = F.col("value")
    found = F.max(F.when(line.rlike(r'(^|,)"?trade_date"?(,|$)'), line)).alias("header")
    lines = spark.read.text(folder).where(line != "").select("value", F.col("_metadata.file_path").alias("file"))
    files, _ = checked_side(lines.groupBy("file").agg(found))
    kinds = [row.header for row in files.select("header").distinct().collect()]
    if None in kinds:
        raise ValueError(f"no header in {files.where('header is null').first().file}")
    scans = []
    for kind in kinds:
        header = next(csv.reader([kind]))
        rows = scan(header)
        if len(kinds) > 1:
            rows = rows.withColumn("_file", F.col("_metadata.file_path"))
            own = files.where(F.col("header") == kind).select("file")
            rows = rows.join(own, F.col("_file") == F.col("file"), "left_semi")
        scans.append(_typed_bars(rows, header))
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], BARS)


def read_written_bars(spark: SparkSession, folder: str) -> DataFrame:
    """What :func:`write_bars` wrote: one scan, in which a filter on ticker skips whole folders."""
    return read_bars(spark, folder, BAR_COLUMNS[1:])


def write_parquet(df: DataFrame, path: str) -> None:
    """A Parquet table, replacing an earlier one."""
    df.write.mode("overwrite").parquet(path)


def sort_panel(panel: DataFrame) -> DataFrame:
    """The panel ordered by ticker, then bar order."""
    return panel.orderBy(F.col("ticker").asc(), *bar_order())


def write_panel(panel: DataFrame, path: str) -> None:
    """The panel as one Parquet table ordered by ticker, then bar order."""
    write_parquet(sort_panel(panel), path)


def write_returns(returns: DataFrame, path: str) -> None:
    """The returns as one Parquet table (no index or extra column)."""
    write_parquet(returns, path)
