"""How tickers move together: correlations, hidden factors, and histories held twice.

A ticker has at most one return a day, so its whole series fits in one row. Work on pairs of
tickers is split into pairs of blocks, each a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.operators.market import last_of_day
from closeline.operators.returns import with_log_return
from closeline.session import ensure_checkpoint_dir

# Tickers in a block, on average.
BLOCK_TICKERS = 200
# Series whose values differ by no more than this count as constant.
SAME = 1e-12
# A variance below this share of the mean square is computed anew from the values themselves.
_CANCELLED = 1e-5


def return_series(bars: DataFrame) -> DataFrame:
    """(ticker, days, returns): each ticker's non-null log returns, with days since 1970."""
    returns = with_log_return(last_of_day(bars)).where("close_log_return is not null")
    point = F.struct(F.unix_date("trade_date").alias("day"), F.col("close_log_return").alias("value"))
    series = returns.groupBy("ticker").agg(F.sort_array(F.collect_list(point)).alias("points"))
    return series.select("ticker", F.col("points.day").alias("days"), F.col("points.value").alias("returns"))


def _matrix(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The returns by ticker and day, 0 where there is none, and where there is one."""
    values, held = np.zeros((len(series), len(days))), np.zeros((len(series), len(days)))
    for row, (own, returns) in enumerate(zip(series["days"], series["returns"])):
        at = np.searchsorted(days, own)
        values[row, at], held[row, at] = returns, 1
    return values, held


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    if np.ptp(x) <= SAME or np.ptp(y) <= SAME:
        return np.nan
    # Scaled first, so that squares of tiny deviations keep their digits.
    x, y = ((v - v.mean()) / np.ptp(v) for v in (x, y))
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def correlate_block(series: pd.DataFrame) -> pd.DataFrame:
    """Correlations of all pairs in a block, or of all pairs across two blocks."""
    days = np.unique(np.concatenate(series["days"].to_list()))
    first = (series["block"] == series["low"]).to_numpy()
    across = (series["low"] != series["high"]).any()
    values, held = _matrix(series, days)
    centred = (values - (values.sum(axis=1) / held.sum(axis=1))[:, None]) * held
    left, right = (first, ~first) if across else (first, first)
    x, y, in_x, in_y = centred[left], centred[right], held[left], held[right]
    count = in_x @ in_y.T
    n = np.maximum(count, 1)
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = x**2 @ in_y.T, in_x @ (y**2).T
    var_x, var_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    with np.errstate(all="ignore"):
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
    tiny = len(days) * SAME**2 * 4
    unsure = (var_x <= _CANCELLED * square_x + tiny) | (var_y <= _CANCELLED * square_y + tiny)
    pairs = count > 0
    if not across:
        pairs &= np.triu(np.ones_like(pairs), 1)
    rows, columns = np.flatnonzero(left), np.flatnonzero(right)
    for i, j in zip(*np.nonzero(pairs & unsure)):
        common = (in_x[i] * in_y[j]) > 0
        found[i, j] = _correlation(values[rows[i]][common], values[columns[j]][common])
    i, j = np.nonzero(pairs)
    names = series["ticker"].to_numpy(dtype=object)
    a, b = (pd.Series(names[side], dtype=object) for side in (rows[i], columns[j]))
    return pd.DataFrame({"a": a, "b": b, "days": count[i, j].astype(np.int64),
                         "correlation": np.clip(found[i, j], -1, 1)})


def return_correlations(bars: DataFrame, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """Per pair of tickers with a common date, the correlation of their log returns on those dates.

    It is null if either side is constant there. Each series is sent once per block of tickers.
    """
    ensure_checkpoint_dir(bars.sparkSession)
    series = return_series(bars).checkpoint()
    blocks = -(-series.count() // block_tickers) or 1
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    tasks = series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tasks = tasks.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = tasks.drop("other").groupBy("low", "high").applyInPandas(
        correlate_block, "a string, b string, days long, correlation double")
    return found.select(F.least("a", "b").alias("ticker_a"), F.greatest("a", "b").alias("ticker_b"), "days",
                        F.nanvl("correlation", F.lit(None).cast("double")).alias("correlation"))


def common_factors(bars: DataFrame, factors: int = 5) -> DataFrame:
    """The principal components of all tickers' standardized log returns, per factor and date.

    Tickers with constant returns are left out. Tasks add up the products of their tickers' returns
    for every pair of dates, and one task splits the sum into factors. That table
    grows with the days of trading, not with the tickers.
    """
    ensure_checkpoint_dir(bars.sparkSession)
    series = return_series(bars).where(F.array_max("returns") - F.array_min("returns") > SAME).checkpoint()
    found = series.select(F.explode("days").alias("day")).distinct().orderBy("day").toPandas()
    days = found["day"].to_numpy()
    returns = series.agg(F.sum(F.size("returns"))).first()[0]
    # With as many tickers as days, a task's sums are no larger than its input.
    parts = -(-series.count() // max(len(days), 1)) or 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(days), len(days)))
        for batch in batches:
            values, held = _matrix(batch, days)
            count = held.sum(axis=1, keepdims=True)
            values = (values - values.sum(axis=1, keepdims=True) / count) * held
            values /= np.sqrt((values**2).sum(axis=1, keepdims=True) / count)
            total += values.T @ values
        for row in range(0, len(days), 100):
            yield pd.DataFrame({"row": range(row, min(row + 100, len(days))), "sums": [r.tobytes() for r in total[row:row + 100]]})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(sums) for sums in rows["sums"]], axis=0)
        return pd.DataFrame({"row": rows["row"][:1], "sums": [total.tobytes()]})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(days), len(days)))
        for batch in batches:
            for row, sums in zip(batch["row"], batch["sums"]):
                total[row] = np.frombuffer(sums)
        if not len(days):
            return
        sizes, vectors = np.linalg.eigh(total)
        for factor in range(1, min(factors, len(days)) + 1):
            size, vector = sizes[-factor], vectors[:, -factor]
            if size <= sizes[-1] * len(days) * np.finfo(float).eps:
                break
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            yield pd.DataFrame({"factor": factor, "day": days, "score": vector * np.sqrt(size), "explained": size / returns})

    sums = series.repartition(parts, "ticker").mapInPandas(products, "row int, sums binary")
    sums = sums.groupBy("row").applyInPandas(added, "row int, sums binary")
    scores = sums.coalesce(1).mapInPandas(split, "factor int, day int, score double, explained double")
    return scores.select("factor", F.date_from_unix_date("day").alias("trade_date"), "score", "explained")


def duplicate_histories(daily: DataFrame) -> DataFrame:
    """Pairs of tickers of which the shorter history shares half of its traded bars or more.

    Bars are shared if date, close and share volume are equal. A ticker that shares half of its n
    bars shares one of its n / 2 + 1 rarest, so only those look for partners. Bars that many
    tickers have in common, such as a round price at a small volume, come last and are
    rarely looked up. Pairs found are then compared over all their bars.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    # Adding 0 turns a negative zero into the plain one.
    bar = F.concat_ws("|", "trade_date", F.col("close") + F.lit(0.0), "share_volume")
    traded = daily.where("close is not null and share_volume > 0").select("ticker", bar.alias("bar")).checkpoint()
    holders = traded.groupBy("bar").agg(F.count(F.lit(1)).alias("holders"))
    by_ticker = Window.partitionBy("ticker")
    rarity = F.row_number().over(by_ticker.orderBy("holders", "bar"))
    ranked = traded.join(holders, "bar").select("ticker", "bar", "holders", rarity.alias("rarity"),
                                                F.count(F.lit(1)).over(by_ticker).alias("days"))
    held = ranked.where("holders > 1").checkpoint()
    seekers = held.where("rarity <= floor(days / 2) + 1").select("bar", F.col("ticker").alias("a"), F.col("days").alias("n"))
    pairs = seekers.join(held.select("bar", F.col("ticker").alias("b"), "days"), "bar").where("a <> b and n <= days")
    pairs = pairs.select(F.least("a", "b").alias("ticker_a"), F.greatest("a", "b").alias("ticker_b")).distinct()
    histories = held.groupBy("ticker").agg(F.first("days").alias("days"), F.collect_list("bar").alias("bars"))
    shared = F.size(F.array_intersect("bars_a", "bars_b")).cast("long")
    compared = pairs.join(histories.toDF("ticker_a", "days_a", "bars_a"), "ticker_a").join(
        histories.toDF("ticker_b", "days_b", "bars_b"), "ticker_b")
    found = compared.select("ticker_a", "ticker_b", "days_a", "days_b", shared.alias("shared"))
    return found.where(2 * F.col("shared") >= F.least("days_a", "days_b"))
