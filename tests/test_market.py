"""Market reports against plain Python over small made-up histories."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from closeline.operators import market
from closeline.schemas import BARS
from support import collect


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def bars(spark, *rows):
    """Rows of (ticker, day number, close), or with all seven values after the day."""
    full = [(r[0], day(r[1]), *(r[2:] if len(r) > 3 else (None, None, None, r[2], None, None, None))) for r in rows]
    return spark.createDataFrame(full, BARS)


def test_gaps_count_only_longer_ones(spark):
    table = bars(spark, ("A", 0, 1.0), ("A", 30, None), ("A", 30, 1.0), ("A", 61, 1.0), ("B", 5, 1.0))
    assert sorted(collect(market.bar_gaps(table))) == [("A", 31, 1), ("B", None, 0)]


def test_quality(spark):
    table = bars(spark, ("A", 0, 1.0, 2.0, 1.0, 2.0, None, 0, 1), ("A", 0, 0.0, 2.0, 1.0, 2.5, None, None, 1),
                 ("A", 1, None, None, 3.0, 2.5, None, 5, 0))
    assert collect(market.bar_quality(table)) == [("A", 3, 1, 1, 2, 1)]


def test_sessions_are_days_on_which_anyone_traded(spark):
    table = bars(spark, ("A", 0, 1.0), ("A", 0, 2.0), ("A", 9, 1.0), ("B", 4, None), ("B", 12, 1.0), ("C", 5, 1.0))
    found = {r[0]: r[1:] for r in collect(market.missing_sessions(table))}
    assert found == {"A": (day(0), day(9), 4, 2, 2), "B": (day(4), day(12), 4, 2, 2), "C": (day(5), day(5), 1, 1, 0)}


def test_file_bars_win_as_a_whole_and_months_leave_nulls_out(spark):
    files = bars(spark, ("A", 0, None, 2.0, 1.0, 1.5, 9.0, 1, 2**62), ("A", 0, None, None, 9.0, 9.0, 9.0, 9, 9), ("A", 3, 2.0))
    feed = bars(spark, ("A", 0, 5.0, 5.0, 5.0, 5.0, 5.0, 5, 5), ("A", 2, 4.0, 5.0, 0.5, None, None, 5, 2**62), ("B", 40, 1.0))
    merged = market.merge_histories(files, feed)
    found = {(r.ticker, r.trade_date): (r.open, r.high, r.close, r.source) for r in merged.collect()}
    assert found == {("A", day(0)): (None, 2.0, 1.5, "files"), ("A", day(2)): (4.0, 5.0, None, "feed"),
                     ("A", day(3)): (None, None, 2.0, "files"), ("B", day(40)): (None, None, 1.0, "feed")}
    months = {r[0]: r[1:] for r in collect(market.monthly_bars(merged))}
    assert months["A"] == (day(0), 3, 4.0, 5.0, 0.5, 2.0, 9.0, 6, None)
    assert months["B"][0] == dt.date(2024, 2, 1)


def test_market_days_and_model(spark):
    closes = {"A": [10.0, 11.0, 9.0, 12.0], "B": [5.0, 5.5, 5.0, None], "C": [1.0, 1.0, 1.0, 1.0]}
    table = bars(spark, *[(t, n, c) for t, series in closes.items() for n, c in enumerate(series)], ("A", 0, 9.5))
    logs = {t: {n: math.log(b / a) for n, (a, b) in enumerate(zip(s, s[1:]), 1) if b} for t, s in closes.items()}
    mean = {n: sum(x) / len(x) for n in (1, 2, 3) if (x := [own[n] for own in logs.values() if n in own])}
    days = {r.trade_date: r for r in market.market_days(table).collect()}
    assert days[day(0)].market_return is None and days[day(0)].tickers == 3
    for n in (1, 2, 3):
        assert days[day(n)].market_return == pytest.approx(mean[n])
    assert (days[day(3)].returns, days[day(3)].risers, days[day(3)].fallers) == (2, 1, 0)
    model = {r.ticker: r for r in market.market_model(table).collect()}
    xs, ys = [mean[n] for n in logs["A"]], list(logs["A"].values())
    mx, my = sum(xs) / 3, sum(ys) / 3
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert (model["A"].beta, model["A"].alpha) == (pytest.approx(slope), pytest.approx(my - slope * mx))
    assert model["C"].r_squared is None and model["C"].beta == pytest.approx(0)


def test_lateness_in_exchange_time(spark):
    at = dt.datetime(2024, 12, 5, 10, 15, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 12, 6, 18, 30, tzinfo=dt.timezone.utc)
    rows = [("A", dt.date(2024, 12, 4), dt.date(2024, 12, 5), n, t) for n, t in ((2, at), (1, late), (3, late))]
    table = spark.createDataFrame(rows, "ticker string, trade_date date, session_date date, line_id long, received_at timestamp")
    assert collect(market.feed_lateness(table, 330)) == [("A", dt.date(2024, 12, 4), 0, 2)]
