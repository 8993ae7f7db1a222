"""Returns and selection rules on small made-up tables, and the shape of the plans."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from closeline.operators import panel as pan
from closeline.operators import returns as ret
from closeline.operators import selection as sel
from closeline.schemas import BARS, MANIFEST
from closeline.sources.tables import read_manifest_text
from support import collect, data_dir

INF = math.inf


def bars_of(spark, closes, ticker="A.N0000"):
    start = dt.date(2020, 1, 1)
    rows = [(ticker, start + dt.timedelta(days=i), None, None, None, c, None, None, None) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BARS)


def returns_of(spark, closes, fill=True):
    df = ret.with_returns(bars_of(spark, closes), fill=fill)
    return [(r.close, r.close_pct_return, r.close_log_return) for r in df.orderBy("trade_date").collect()]


def test_returns_table(spark):
    closes = [10.0, None, 12.0, 0.0, 0.0, 5.0, -5.0, -10.0]
    filled = returns_of(spark, closes)
    assert [r[1] for r in filled] == [None, 0.0, pytest.approx(0.2), -1.0, None, INF, -2.0, 1.0]
    unfilled = returns_of(spark, closes, fill=False)
    assert [r[1] for r in unfilled] == [None, None, None, -1.0, None, INF, -2.0, 1.0]
    logs = [r[2] for r in filled]
    assert logs[:7] == [None] * 7 and logs[7] == pytest.approx(math.log(2))


def test_negative_infinity_and_previous_close(spark):
    assert [r[1] for r in returns_of(spark, [0.0, -3.0])] == [None, -INF]
    assert [r[1] for r in returns_of(spark, [INF, INF, -INF])] == [None] * 3
    df = ret.with_previous_close(bars_of(spark, [1.0, None, 3.0]))
    assert [r.previous_close for r in df.orderBy("trade_date").collect()] == [None, 1.0, None]


def test_equal_dates_follow_the_tie_break(spark):
    day = dt.date(2020, 1, 1)
    rows = [
        ("A", day, 2.0, None, None, 20.0, None, None, None),
        ("A", day, None, None, None, 10.0, None, None, None),
        ("A", day, 1.0, None, None, 30.0, None, None, None),
    ]
    seq = ret.bar_sequence(spark.createDataFrame(rows, BARS))
    assert [(r.open, r.seq) for r in seq.orderBy("seq").collect()] == [(None, 1), (1.0, 2), (2.0, 3)]


def manifest_of(spark, rows):
    return spark.createDataFrame(
        [(f"T{i}", f"p{i}.json", s, n, a, b, 1) for i, (s, n, a, b) in enumerate(rows)], MANIFEST
    )


D = dt.date


def test_selection_bounds(spark):
    rows = [
        ("has_data", 100, D(2018, 1, 1), D(2019, 1, 1)),
        ("has_data", 99, D(2018, 1, 1), D(2019, 1, 1)),
        ("has_data", 100, D(2018, 1, 2), D(2020, 1, 1)),
        ("has_data", 100, D(2018, 1, 1), D(2018, 12, 31)),
        ("has_data", 100, None, None),
        ("has_data", 100, D(2018, 1, 1), None),
        ("empty_array", 0, None, None),
        ("HAS_DATA", 500, D(2010, 1, 1), D(2020, 1, 1)),
    ]
    manifest = manifest_of(spark, rows)
    flags = {r.ticker: r.include for r in sel.select_universe(manifest, 100, D(2018, 1, 1), 365).collect()}
    assert flags == {"T0": "yes", "T1": "no", "T2": "no", "T3": "no", "T4": "no", "T5": "yes"}
    open_start = {r.ticker: r.include for r in sel.select_universe(manifest, 100, None, 365).collect()}
    assert open_start["T4"] == "yes"
    defaults = {r.ticker: r.include for r in sel.select_universe(manifest).collect()}
    assert set(defaults.values()) == {"yes"}


def test_ranking_shares_ties(spark):
    rows = [("has_data", 5, None, None), ("has_data", 7, None, None), ("has_data", 5, None, None)]
    manifest = manifest_of(spark, rows).withColumn("ticker", F.lit("X"))
    ranked = sel.rank_universe(sel.select_universe(manifest))
    assert sorted((r.rows, r.rank) for r in ranked.collect()) == [(5, 2), (5, 2), (7, 1)]


def test_included_ignores_case_not_spaces(spark):
    universe = spark.createDataFrame(
        [("A", "a", 1, None, None, "YES"), ("B", "b", 1, None, None, " yes"), ("A", "c", 1, None, None, "no")],
        "ticker string, relative_path string, rows bigint, start_date date, end_date date, include string",
    )
    assert collect(pan.included_tickers(universe)) == [("A",)]


def test_returns_move_and_sort_the_rows_once(spark):
    bars = bars_of(spark, [1.0, 2.0, 3.0])
    df = ret.with_returns(bars)
    plan = df._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("Initial Plan")[-1]
    assert "Join" not in plan and plan.count("Exchange ") == 1 and plan.count("Sort ") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_returns_cross_year_boundaries(spark):
    rows = [
        ("A", dt.date(2019, 12, 30), None, None, None, 10.0, None, None, None),
        ("A", dt.date(2019, 12, 31), None, None, None, None, None, None, None),
        ("A", dt.date(2020, 1, 2), None, None, None, None, None, None, None),
        ("A", dt.date(2020, 1, 3), None, None, None, 12.0, None, None, None),
        ("A", dt.date(2021, 1, 3), None, None, None, 6.0, None, None, None),
    ]
    df = spark.createDataFrame(rows, BARS)
    got = [(r.close_pct_return, r.close_log_return) for r in ret.with_returns(df).orderBy("trade_date").collect()]
    assert got[0] == (None, None) and got[1] == (0.0, None) and got[2] == (0.0, None)
    assert got[3][0] == pytest.approx(0.2) and got[3][1] is None
    assert got[4][0] == pytest.approx(-0.5) and got[4][1] == pytest.approx(math.log(0.5))
    seq = [r.seq for r in ret.bar_sequence(df).orderBy("trade_date").collect()]
    assert seq == [1, 2, 3, 4, 5]
    prev = [r.previous_close for r in ret.with_previous_close(df).orderBy("trade_date").collect()]
    assert prev == [None, 10.0, None, None, 12.0]


def test_manifest_scan_prunes_columns(spark):
    df = sel.history_span(sel.read_manifest(read_manifest_text(spark, data_dir("sf0.001"))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,has_data)]" in plan
    assert "filesize_bytes" not in plan.split("ReadSchema:")[1].split("\n")[0]
