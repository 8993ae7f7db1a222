"""Select the ticker universe from a manifest: type its text fields, apply the three
selection rules, and rank the result as the written universe is ordered.

All rules are column predicates over has_data lines, so selection is one narrow
projection; only ranking needs an ordering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.schemas import MANIFEST_COLUMNS, UNIVERSE_COLUMNS

# Defaults of the selection step, and the documented usage (100 rows, start by 2018-01-01).
DEFAULT_MIN_ROWS = 50
USAGE_MIN_ROWS = 100
USAGE_LATEST_START = dt.date(2018, 1, 1)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """A date when the text is exactly yyyy-MM-dd and a real calendar date, else null."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def read_manifest(manifest_text: DataFrame) -> DataFrame:
    """Type a manifest's text fields. ticker, relative_path and status are copied
    exactly; a blank or null count is 0; dates must be exact ISO dates; size is the
    integer it spells, null when blank. Each line depends only on itself."""
    rows = F.col("rows")
    return manifest_text.select(
        "ticker",
        "relative_path",
        "status",
        F.when(rows.isNull() | (F.trim(rows) == ""), F.lit(0).cast("bigint"))
        .otherwise(rows.try_cast("bigint"))
        .alias("rows"),
        parse_iso_date(F.col("start_date")).alias("start_date"),
        parse_iso_date(F.col("end_date")).alias("end_date"),
        F.col("filesize_bytes").try_cast("bigint").alias("filesize_bytes"),
    )


def has_data_lines(manifest: DataFrame) -> DataFrame:
    """Lines whose status is exactly 'has_data'; repeats stay."""
    return manifest.where(F.col("status") == "has_data")


def span_days(start: Column, end: Column) -> Column:
    """Whole calendar days from start to end; null when either is missing."""
    return F.datediff(end, start)


def rule_rows(rows: Column, min_rows: int) -> Column:
    return rows >= F.lit(min_rows)


def rule_start(start: Column, latest_start: dt.date | None) -> Column:
    """Start on or before the bound; a missing start fails. Always true when unset."""
    if latest_start is None:
        return F.lit(True)
    return F.coalesce(start <= F.lit(latest_start), F.lit(False))


def rule_span(start: Column, end: Column, min_span_days: int | None) -> Column:
    """Span at least the bound; skipped (true) when a date is missing or the bound is
    unset or 0."""
    if not min_span_days:
        return F.lit(True)
    return F.coalesce(span_days(start, end) >= F.lit(min_span_days), F.lit(True))


def include_flag(ok: Column) -> Column:
    return F.when(ok, F.lit("yes")).otherwise(F.lit("no"))


def select_universe(
    manifest: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    latest_start: dt.date | None = None,
    min_span_days: int | None = None,
) -> DataFrame:
    """Flag each has_data line 'yes' or 'no'. All bounds are inclusive; ``rows`` is the
    manifest's record count. ``latest_start`` is the latest allowed first date and
    ``min_span_days`` a minimum calendar span of history."""
    start, end = F.col("start_date"), F.col("end_date")
    ok = (
        rule_rows(F.col("rows"), min_rows)
        & rule_start(start, latest_start)
        & rule_span(start, end, min_span_days)
    )
    return has_data_lines(manifest).select(
        "ticker", "relative_path", "rows", "start_date", "end_date", include_flag(ok).alias("include")
    )


def selection_rule_flags(
    manifest: DataFrame,
    min_rows: int = USAGE_MIN_ROWS,
    latest_start: dt.date | None = USAGE_LATEST_START,
    min_span_days: int | None = 365,
) -> DataFrame:
    """Each rule's outcome on its own for every has_data line, and the combined flag."""
    start, end = F.col("start_date"), F.col("end_date")
    flags = has_data_lines(manifest).select(
        "ticker",
        "relative_path",
        "rows",
        rule_rows(F.col("rows"), min_rows).alias("rule_rows"),
        rule_start(start, latest_start).alias("rule_start"),
        rule_span(start, end, min_span_days).alias("rule_span"),
    )
    return flags.withColumn(
        "include", include_flag(F.col("rule_rows") & F.col("rule_start") & F.col("rule_span"))
    )


def history_span(manifest: DataFrame) -> DataFrame:
    """Calendar days from first to last date per has_data line."""
    return has_data_lines(manifest).select(
        "ticker",
        "relative_path",
        "start_date",
        "end_date",
        span_days(F.col("start_date"), F.col("end_date")).alias("span_days"),
    )


def universe_order() -> list[Column]:
    """Order of the written universe: rows descending, then ticker."""
    return [F.col("rows").desc(), F.col("ticker").asc()]


def rank_universe(universe: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 plus the number of lines strictly before it by rows descending,
    then ticker. Equal lines share a rank.

    Computed without a global window: lines collapse to (rows, ticker) counts, the
    running total over distinct ``rows`` values (bounded by the longest record list, not
    by the number of files) gives the lines of greater counts, and a window partitioned
    by ``rows`` counts the smaller tickers within the same count.
    """
    pairs = universe.groupBy("rows", "ticker").agg(F.count(F.lit(1)).alias("lines"))
    per_count = pairs.groupBy("rows").agg(F.sum("lines").alias("count_lines"))
    greater = per_count.select(
        "rows",
        F.coalesce(
            F.sum("count_lines").over(Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("greater_lines"),
    )
    smaller_ticker = F.coalesce(
        F.sum("lines").over(Window.partitionBy("rows").orderBy("ticker").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ranked = pairs.select("rows", "ticker", smaller_ticker.alias("smaller_lines"))
    ranked = ranked.join(greater, ranked["rows"].eqNullSafe(greater["rows"])).drop(greater["rows"])
    ranked = ranked.select(
        "rows", "ticker", (F.lit(1) + F.col("greater_lines") + F.col("smaller_lines")).cast("bigint").alias("rank")
    )
    ranked = ranked.withColumnRenamed("rows", "ranked_rows").withColumnRenamed("ticker", "ranked_ticker")
    matched = universe.join(
        ranked,
        universe["rows"].eqNullSafe(ranked["ranked_rows"]) & (universe["ticker"] == ranked["ranked_ticker"]),
    )
    return matched.select(*[universe[c] for c in universe.columns], "rank")
