"""Reports over price histories: gaps, missed sessions, quality, and the market as a whole.

All take bars in the canonical columns. Where one bar per ticker and date is needed, the
last in bar order is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.operators.returns import with_log_return
from closeline.schemas import BAR_COLUMNS, TIE_BREAK_COLUMNS

# Series whose values differ by no more than this count as constant.
_SAME = 1e-12


def last_of_day(bars: DataFrame) -> DataFrame:
    """One bar per ticker and trade date, the last in bar order.

    Bar order sorts equal dates by all other columns, nulls first, which is how structs compare.
    """
    last = bars.groupBy("ticker", "trade_date").agg(F.max(F.struct(*TIE_BREAK_COLUMNS)).alias("bar"))
    return last.select("ticker", "trade_date", "bar.*").select(*BAR_COLUMNS)


def merge_histories(file_bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """One bar per ticker and trade date of either source, with the ``source`` it is from.

    A file bar wins over a feed bar as a whole. ``feed_bars`` has one bar per ticker and date.
    """
    values = F.struct(*TIE_BREAK_COLUMNS)
    files = last_of_day(file_bars).select("ticker", "trade_date", values.alias("file"))
    feed = feed_bars.select("ticker", "trade_date", values.alias("feed"))
    source = F.when(F.col("file").isNotNull(), "files").otherwise("feed")
    merged = files.join(feed, ["ticker", "trade_date"], "full")
    merged = merged.select("ticker", "trade_date", F.coalesce("file", "feed").alias("bar"), source.alias("source"))
    return merged.select("ticker", "trade_date", "bar.*", "source").select(*BAR_COLUMNS, "source")


def monthly_bars(daily: DataFrame) -> DataFrame:
    """Daily bars, one per ticker and date, condensed to months. Nulls are left out of each column."""

    def dated(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("trade_date"))

    return daily.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min_by("open", dated("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", dated("close")).alias("close"),
        F.sum("turnover").alias("turnover"),
        F.try_sum("share_volume").alias("share_volume"),
        F.try_sum("trade_volume").alias("trade_volume"),
    )


def bar_gaps(bars: DataFrame, max_days: int = 30) -> DataFrame:
    """Per ticker, the longest gap between consecutive bars in calendar days, and how many
    gaps are longer than ``max_days``."""
    following = F.lead("trade_date").over(Window.partitionBy("ticker").orderBy("trade_date"))
    gaps = bars.select("ticker", F.datediff(following, F.col("trade_date")).alias("gap"))
    return gaps.groupBy("ticker").agg(
        F.max("gap").alias("longest_gap"), F.count_if(F.col("gap") > max_days).alias("long_gaps")
    )


def bar_quality(bars: DataFrame) -> DataFrame:
    """Per ticker, its bars and how many fail each test. No bar is changed."""
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    missing, zero = F.lit(False), F.lit(False)
    for price in prices:
        missing, zero = missing | price.isNull(), zero | F.coalesce(price == 0, F.lit(False))
    low, high = F.col("close") < F.col("low"), F.col("close") > F.col("high")
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(missing).alias("missing_prices"),
        F.count_if(zero).alias("zero_prices"),
        F.count_if(F.coalesce(low, F.lit(False)) | F.coalesce(high, F.lit(False))).alias("close_outside_range"),
        F.count_if(F.col("share_volume") == 0).alias("no_volume"),
    )


def missing_sessions(bars: DataFrame) -> DataFrame:
    """Per ticker, the market's sessions from its first to its last bar, and how many it missed.

    A session is a date on which any ticker has a bar. There are no more of them than days,
    so one task numbers them.
    """
    days = bars.select("ticker", "trade_date").distinct()
    traded = days.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("traded"),
    )
    dates = days.select("trade_date").distinct()
    numbered = dates.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("number"))
    first, last = numbered.toDF("first_date", "from"), numbered.toDF("last_date", "to")
    sessions = (F.col("to") - F.col("from") + 1).cast("bigint")
    found = traded.join(first, "first_date").join(last, "last_date").withColumn("sessions", sessions)
    missed = (F.col("sessions") - F.col("traded")).alias("missed")
    return found.select("ticker", "first_date", "last_date", "sessions", "traded", missed)


def market_days(bars: DataFrame) -> DataFrame:
    """Per date, the tickers that traded, their turnover, and their log returns in short."""
    change = F.col("close_log_return")
    return with_log_return(last_of_day(bars)).groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.sum("turnover").alias("turnover"),
        F.count(change).alias("returns"),
        F.avg(change).alias("market_return"),
        F.count_if(change > 0).alias("risers"),
        F.count_if(change < 0).alias("fallers"),
    )


def market_model(bars: DataFrame) -> DataFrame:
    """Per ticker, the least-squares line of its log returns on the market's mean return."""
    returns = with_log_return(last_of_day(bars)).select("ticker", "trade_date", F.col("close_log_return").alias("own"))
    returns = returns.where(F.col("own").isNotNull())
    market = returns.groupBy("trade_date").agg(F.avg("own").alias("market"))
    moves, varies = (F.max(c) - F.min(c) > _SAME for c in ("market", "own"))
    return returns.join(market, "trade_date").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("observations"),
        F.when(moves, F.regr_slope("own", "market")).alias("beta"),
        F.when(moves, F.regr_intercept("own", "market")).alias("alpha"),
        F.when(moves & varies, F.regr_slope("own", "market") * F.regr_slope("market", "own")).alias("r_squared"),
    )


def feed_lateness(accepted: DataFrame, offset_minutes: int) -> DataFrame:
    """Per ticker and trade date, the days from the session to the first message and to the
    winning, latest one.

    ``accepted`` has line_id, received_at and session_date besides. Arrival is dated at
    ``offset_minutes`` from UTC, whatever the session's time zone.
    """
    minutes = F.floor(F.unix_micros("received_at") / F.lit(60_000_000)) + offset_minutes
    arrived = F.date_from_unix_date(F.floor(minutes / F.lit(1440)).cast("int"))
    late = F.datediff(arrived, F.col("session_date"))
    order = F.struct("received_at", "line_id")
    return accepted.groupBy("ticker", "trade_date").agg(
        F.min_by(late, order).alias("first_days"), F.max_by(late, order).alias("winning_days")
    )
