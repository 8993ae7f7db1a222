"""Close-to-close returns per ticker, in bar order.

Bar order is trade_date, then open, high, low, close, turnover, share_volume and
trade_volume, each ascending with nulls first, so bars sharing a date have a fixed order
and fully identical bars are interchangeable.

A return compares consecutive rows however many days apart (no calendar fill). One
window per ticker serves every column, so the rows move and are sorted once. A ticker's
history is bounded by the calendar; more data means more tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.schemas import BAR_COLUMNS, TIE_BREAK_COLUMNS

_INF = float("inf")
_MAX_DOUBLE = 1.7976931348623157e308


def bar_order() -> list[Column]:
    """Sort keys of bar order within a ticker."""
    return [F.col("trade_date").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in TIE_BREAK_COLUMNS
    ]


def ratio_return(c: Column, p: Column) -> Column:
    """c / p - 1, with +-Infinity (by the sign of c) when p is 0 and c is not, and null
    when either is null, both are 0, or the ratio is not a number, as of two infinite closes."""
    ratio = (
        F.when(c.isNull() | p.isNull(), F.lit(None).cast("double"))
        .when((p == 0) & (c == 0), F.lit(None).cast("double"))
        .when(p == 0, F.signum(c) * F.lit(_INF))
        .otherwise(F.try_divide(c, p) - F.lit(1.0))
    )
    return F.nanvl(ratio, F.lit(None).cast("double"))


def with_close_context(panel: DataFrame) -> DataFrame:
    """Adds, per row in bar order within its ticker: ``_prev_close`` (close of the row
    before), ``_filled`` (close, or the latest non-null close before it),
    ``_prev_filled`` (the row before's filled close) and ``_seq`` (1-based position)."""
    w = Window.partitionBy("ticker").orderBy(*bar_order())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return panel.select(
        "*",
        F.lag("close").over(w).alias("_prev_close"),
        F.last("close", ignorenulls=True).over(running).alias("_filled"),
        F.last("close", ignorenulls=True).over(before).alias("_prev_filled"),
        F.row_number().over(w).cast("bigint").alias("_seq"),
    )


def log_ratio(c: Column, p: Column) -> Column:
    """ln(c / p); null whenever c / p is not a positive finite number, and when the log
    itself is not finite."""
    ratio = F.when(p != 0, F.try_divide(c, p))
    logged = F.when((ratio > 0) & (ratio < F.lit(_INF)), F.log(ratio))
    return F.when(logged.between(F.lit(-_MAX_DOUBLE), F.lit(_MAX_DOUBLE)), logged)


def with_returns(panel: DataFrame, fill: bool = True) -> DataFrame:
    """Every panel row with close_pct_return and close_log_return added.

    With ``fill`` (the default) null closes are filled forward before the simple return;
    the log return never fills.
    """
    ctx = with_close_context(panel)
    simple = (
        ratio_return(F.col("_filled"), F.col("_prev_filled"))
        if fill
        else ratio_return(F.col("close"), F.col("_prev_close"))
    )
    return ctx.select(
        *panel.columns,
        simple.alias("close_pct_return"),
        log_ratio(F.col("close"), F.col("_prev_close")).alias("close_log_return"),
    )


def with_previous_close(panel: DataFrame) -> DataFrame:
    """Every panel row with the close of the row before it (a null close is passed on)."""
    return with_close_context(panel).select(*panel.columns, F.col("_prev_close").alias("previous_close"))


def with_pct_return(panel: DataFrame, fill: bool = True) -> DataFrame:
    """Every panel row with close_pct_return, filled forward or not."""
    return with_returns(panel, fill).drop("close_log_return")


def with_log_return(panel: DataFrame) -> DataFrame:
    """Every panel row with close_log_return (no fill)."""
    return with_returns(panel).drop("close_pct_return")


def bar_sequence(bars: DataFrame) -> DataFrame:
    """Adds ``seq``: the 1-based position of each bar within its ticker in bar order."""
    return with_close_context(bars).select(*bars.columns, F.col("_seq").alias("seq"))


def with_timestamp_dates(returns: DataFrame) -> DataFrame:
    """trade_date as the timestamp without time zone at 00:00 of that date."""
    return returns.withColumn("trade_date", F.col("trade_date").cast("timestamp_ntz"))


def ticker_returns(returns: DataFrame, ticker: str) -> DataFrame:
    """One ticker's dates, closes and both returns."""
    return returns.where(F.col("ticker") == ticker).select(
        "trade_date", "close", "close_pct_return", "close_log_return"
    )


def panel_preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ticker, then bar order, numbered ``pos``.

    ``orderBy().limit()`` plans a distributed top-k: each task keeps its first n rows.
    """
    first = panel.orderBy(F.col("ticker").asc(), *bar_order()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col("ticker").asc(), *bar_order()))
    return first.select(pos.cast("int").alias("pos"), *BAR_COLUMNS)
