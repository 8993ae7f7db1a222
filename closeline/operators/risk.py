"""Risk and factor reports over merged price histories.

Daily bars hold one row per ticker and date, monthly bars one per ticker and month. A close
is usable if it is finite and above 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.operators.returns import with_log_return
from closeline.session import ensure_checkpoint_dir

# Of the ranked tickers, the tenths that make up either end of a factor.
END_TENTHS = 3


def _usable(close: str) -> Column:
    return F.when((F.col(close) > 0) & (F.col(close) < float("inf")), F.col(close))


def risk_report(daily: DataFrame) -> DataFrame:
    """Per ticker with a usable close: volatility, the return at the lowest twentieth, and the
    deepest fall with the dates of its peak, trough and recovery.

    A close that reaches the highest one so far opens an episode, which lasts until the next
    such close. So an episode starts at its peak, and the next one's start is its recovery.
    Every step works on whole tickers, so the bars are shuffled once. A ticker has at most
    one return a day, which bounds the list that its tail return is picked from.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    returns = with_log_return(daily).select("ticker", "trade_date", _usable("close").alias("close"), "close_log_return")
    returns = returns.checkpoint()
    change = F.col("close_log_return")
    n = F.count(change)
    spread = returns.groupBy("ticker").agg(
        n.alias("returns"),
        F.stddev_samp(change).alias("volatility"),
        F.get(F.sort_array(F.collect_list(change)), F.floor((n + 19) / 20).cast("int") - 1).alias("tail_return"),
    )
    in_order = Window.partitionBy("ticker").orderBy("trade_date")
    closes = returns.where("close is not null").withColumn("peak", F.max("close").over(in_order))
    closes = closes.withColumn("episode", F.count_if(F.col("close") == F.col("peak")).over(in_order))
    episodes = closes.groupBy("ticker", "episode").agg(
        F.min("trade_date").alias("start"), F.min(F.struct(F.col("close") / F.col("peak") - 1, "trade_date")).alias("low")
    )
    following = F.lead("start").over(Window.partitionBy("ticker").orderBy("episode"))
    fall = F.struct(F.col("low.col1").alias("size"), F.col("low.trade_date").alias("trough"),
                    F.col("start").alias("peak"), following.alias("recovery"))
    deepest = episodes.select("ticker", fall.alias("fall")).groupBy("ticker").agg(F.min("fall").alias("fall"))
    fell = F.col("fall.size") < 0
    return spread.join(deepest, "ticker").select(
        "ticker", "returns", "volatility", "tail_return", F.col("fall.size").alias("drawdown"),
        *[F.when(fell, F.col(f"fall.{name}")).alias(f"{name}_date") for name in ("peak", "trough", "recovery")],
    )


def factor_returns(monthly: DataFrame) -> DataFrame:
    """Per month, the mean return of all tickers, of past winners minus losers, and of thinly
    minus heavily traded tickers.

    A ticker takes part with usable closes in this month and the one before. Winners are told by
    the growth from thirteen months ago to two months ago, trading by last month's turnover.
    Either end of a ranking holds three tenths of its tickers. One task ranks a month.
    """
    number = F.year("month") * 12 + F.month("month")
    months = monthly.select("ticker", "month", number.alias("number"), _usable("close").alias("close"), "turnover")

    def ago(column: str, count: int) -> Column:
        at = Window.partitionBy("ticker").orderBy("number").rangeBetween(-count, -count)
        return F.max(column).over(at)

    taking_part = months.select(
        "ticker", "month", (F.col("close") / ago("close", 1) - 1).alias("change"),
        (ago("close", 2) / ago("close", 13)).alias("growth"), ago("turnover", 1).alias("traded"),
    ).where("change is not null")

    def rank(signal: str) -> Column:
        return F.row_number().over(Window.partitionBy("month").orderBy(F.col(signal).asc_nulls_last(), "ticker"))

    whole = Window.partitionBy("month")
    ranked = taking_part.select(
        "month", "change",
        *[c for s in ("growth", "traded") for c in (rank(s).alias(f"{s}_rank"), F.count(s).over(whole).alias(f"{s}_count"))],
    )

    def top_minus_bottom(signal: str) -> Column:
        place, count = F.col(f"{signal}_rank"), F.col(f"{signal}_count")
        size = F.floor(count * END_TENTHS / 10)
        top = F.avg(F.when((place > count - size) & (place <= count), F.col("change")))
        return top - F.avg(F.when(place <= size, F.col("change")))

    return ranked.groupBy("month").agg(
        F.count(F.lit(1)).alias("tickers"), F.avg("change").alias("market"),
        top_minus_bottom("growth").alias("momentum"), (-top_minus_bottom("traded")).alias("illiquidity"),
    )
