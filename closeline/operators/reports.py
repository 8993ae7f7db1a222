"""Reports over the manifest and the bars: data-quality checks a data team runs after
an ingest. None of them change the data they describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.operators.joins import checked_side
from closeline.operators.normalize import bars_from_files
from closeline.operators.panel import included_tickers
from closeline.operators.profile import parse_payloads, scan_payloads
from closeline.operators.selection import has_data_lines
from closeline.schemas import BAR_COLUMNS


def duplicate_bar_dates(bars: DataFrame) -> DataFrame:
    """(ticker, trade_date) pairs holding more than one bar: how many, how many distinct
    non-null closes, and whether all those bars are equal in every column (nulls equal).

    Grouping on (ticker, trade_date) spreads a hot ticker over its dates.
    """
    fields = [c for c in BAR_COLUMNS if c not in ("ticker", "trade_date")]
    variants = F.count_distinct(F.struct(*[F.col(c) for c in fields]))
    return (
        bars.groupBy("ticker", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_distinct("close").alias("distinct_closes"),
            variants.alias("_variants"),
        )
        .where(F.col("bars") > 1)
        .select(
            "ticker",
            "trade_date",
            F.col("bars").cast("bigint"),
            F.col("distinct_closes").cast("bigint"),
            (F.col("_variants") == 1).alias("identical"),
        )
    )


def ticker_history_summary(bars: DataFrame) -> DataFrame:
    """Per ticker: number of bars, first and last trade date, bars with a null close."""
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_if(F.col("close").isNull()).cast("bigint").alias("null_closes"),
    )


def status_summary(manifest: DataFrame) -> DataFrame:
    """Per status that occurs: files, listed records and bytes."""
    return manifest.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("rows").cast("bigint").alias("records"),
        F.sum("filesize_bytes").cast("bigint").alias("bytes"),
    )


def stem_conflicts(manifest: DataFrame) -> DataFrame:
    """Scanned files whose ticker is shared with another scanned file, the number of
    files per ticker, and whether the file supplies the ticker's bars (the has_data file
    with the greatest relative_path). Tickers compare exactly, case included.

    The per-ticker counts aggregate map-side and join back by size-checked broadcast,
    so a ticker with a file in every download folder never gathers in one task."""
    per_ticker = manifest.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("files_for_ticker"),
        F.max(F.when(F.col("status") == "has_data", F.col("relative_path"))).alias("_chosen"),
    ).where(F.col("files_for_ticker") > 1)
    side, _ = checked_side(per_ticker)
    return manifest.join(side, "ticker").select(
        "relative_path",
        "ticker",
        "files_for_ticker",
        "status",
        F.coalesce(F.col("relative_path") == F.col("_chosen"), F.lit(False)).alias("chosen"),
    )


def manifest_reconciliation(stale: DataFrame, current: DataFrame) -> DataFrame:
    """Compare a stale manifest (typed) with a freshly built one, path by path.

    One row per distinct stale line (exact repeats once) plus one per built row whose
    path no stale line has. change: 'gone', 'new', 'same' (status, rows, dates and size
    all equal, nulls matching) or 'changed'.
    """
    compared = ["status", "rows", "start_date", "end_date", "filesize_bytes"]
    old = stale.distinct().select(
        "relative_path", *[F.col(c).alias(f"old_{c}") for c in compared], F.lit(True).alias("_old")
    )
    new = current.select(
        "relative_path", *[F.col(c).alias(f"new_{c}") for c in compared], F.lit(True).alias("_new")
    )
    joined = old.join(new, "relative_path", "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("_new").isNull(), F.lit("gone"))
        .when(F.col("_old").isNull(), F.lit("new"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        "relative_path",
        F.col("old_status").alias("manifest_status"),
        F.col("new_status").alias("current_status"),
        F.col("old_rows").alias("manifest_rows"),
        F.col("new_rows").alias("current_rows"),
        change.alias("change"),
    )


def union_bar_sources(file_bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Bars from the dump files and from the feed stacked by column name, with a
    ``source`` column ('files' or 'feed'); every row stays."""
    files = file_bars.withColumn("source", F.lit("files"))
    feed = feed_bars.withColumn("source", F.lit("feed"))
    stacked = files.unionByName(feed, allowMissingColumns=True)
    return stacked.select("line_id", "received_at", *BAR_COLUMNS, "source")



def feed_file_agreement(file_bars: DataFrame, latest_feed_bars: DataFrame) -> DataFrame:
    """Where the feed's current bar and the dump files cover the same ticker and date,
    whether they agree on the close.

    One row per (ticker, trade_date) present in both: the feed's close, the number of
    file bars, their smallest and largest non-null close, and ``agrees``: every non-null
    file close equals the feed close. File bars collapse per key map-side first, so the
    join is one row per key on each side.
    """
    files = file_bars.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("file_bars"),
        F.min("close").alias("file_min_close"),
        F.max("close").alias("file_max_close"),
    )
    feed = latest_feed_bars.select("ticker", "trade_date", F.col("close").alias("feed_close"))
    joined = feed.join(files, ["ticker", "trade_date"])
    agrees = (F.col("file_min_close") == F.col("feed_close")) & (F.col("file_max_close") == F.col("feed_close"))
    return joined.select(
        "ticker",
        "trade_date",
        "feed_close",
        "file_bars",
        "file_min_close",
        "file_max_close",
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def ticker_outcomes(manifest: DataFrame, skipped: DataFrame, bars: DataFrame, universe: DataFrame) -> DataFrame:
    """What a run over ``manifest`` made of each ticker, and where a ticker was lost.

    ``skipped`` holds the (ticker, relative_path) lines whose file gave no record list. outcome,
    first that applies: 'unreadable' (all files skipped), 'no_bars', 'not_selected', else
    'in_panel'. Lines written twice count once.
    """
    listed = has_data_lines(manifest).select("ticker", "relative_path").distinct()
    lost = skipped.select("ticker", "relative_path", F.lit(True).alias("_skipped"))
    files = listed.join(lost, ["ticker", "relative_path"], "left").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("files_listed"), F.count("_skipped").alias("files_skipped")
    )
    written = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("_written"))
    chosen = included_tickers(universe).withColumn("_included", F.lit(True))
    bars_written = F.coalesce("_written", F.lit(0).cast("bigint"))
    included = F.coalesce("_included", F.lit(False))
    outcome = (
        F.when(F.col("files_skipped") == F.col("files_listed"), "unreadable")
        .when(bars_written == 0, "no_bars")
        .when(~included, "not_selected")
        .otherwise("in_panel")
    )
    return files.join(written, "ticker", "left").join(chosen, "ticker", "left").select(
        "ticker",
        "files_listed",
        "files_skipped",
        bars_written.alias("bars_written"),
        included.alias("included"),
        outcome.alias("outcome"),
    )


def download_changes(payloads: DataFrame, offset_minutes: int = 0) -> DataFrame:
    """What each later has_data file of a ticker changed against the one before it.

    Files are ordered by modified_at, then path. Counts trade dates that only the newer file
    has, that only the earlier one has, and that both have with other sets of closes, null
    being a value. Repeated records change nothing, and a file without bars has no dates.
    """
    order = Window.partitionBy("ticker").orderBy("modified_at", "relative_path")
    usable = parse_payloads(scan_payloads(payloads)).where(F.col("status") == "has_data")
    neighbours = usable.select(
        "ticker",
        "relative_path",
        F.lag("relative_path").over(order).alias("previous_path"),
        F.lead("relative_path").over(order).alias("next_path"),
    )
    files, _ = checked_side(neighbours.where("previous_path is not null or next_path is not null"))
    closes = (
        bars_from_files(payloads, files, offset_minutes)
        .groupBy("relative_path", "trade_date")
        .agg(F.sort_array(F.collect_set(F.struct("close"))).alias("closes"))
    )
    # Each file's dates take part twice: as the newer side of its own row and as the earlier side of the next.
    sides = F.array(
        F.struct(F.col("relative_path").alias("path"), F.col("closes").alias("new"), F.lit(None).alias("old")),
        F.struct(F.col("next_path").alias("path"), F.lit(None).alias("new"), F.col("closes").alias("old")),
    )
    dated = closes.join(files, "relative_path").select("trade_date", F.inline(sides)).where("path is not null")
    days = dated.groupBy("path", "trade_date").agg(
        F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old")
    )
    changes = days.groupBy(F.col("path").alias("relative_path")).agg(
        F.count_if(F.col("old").isNull()).alias("days_added"),
        F.count_if(F.col("new").isNull()).alias("days_lost"),
        F.count_if(F.col("new") != F.col("old")).alias("closes_restated"),
    )
    compared = files.where("previous_path is not null").join(changes, "relative_path", "left")
    counts = ["days_added", "days_lost", "closes_restated"]
    return compared.select("relative_path", "ticker", "previous_path", *counts).fillna(0, counts)
