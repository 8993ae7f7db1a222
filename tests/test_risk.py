"""Risk, factor and co-movement reports against plain Python over small made-up histories."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from closeline.operators import comovement, risk
from closeline.schemas import BARS
from support import collect


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def closes(spark, series, volume=1):
    """Bars of {ticker: {day number: close}}."""
    rows = [(t, day(n), None, None, None, c, None, volume, None) for t, own in series.items() for n, c in own.items()]
    return spark.createDataFrame(rows, BARS)


def test_risk_report(spark):
    rng = random.Random(3)
    series = {f"T{i}": {n: rng.choice([None, 0.0, float("inf"), 4.0, 5.0, 5.0, 6.0, 7.5, 8.0]) for n in range(45)} for i in range(6)}
    series |= {"UP": {0: 1.0, 1: 2.0, 2: 2.0}, "ONE": {5: 3.0}, "NONE": {1: None, 2: 0.0}}
    found = {r[0]: r[1:] for r in collect(risk.risk_report(closes(spark, series)))}
    assert set(found) == set(series) - {"NONE"}
    for ticker, (returns, volatility, tail, drawdown, peak, trough, recovery) in found.items():
        own = list(series[ticker].values())
        logs = sorted(math.log(b / a) for a, b in zip(own, own[1:]) if a and b and math.isfinite(a) and math.isfinite(b))
        assert returns == len(logs)
        assert volatility == (pytest.approx(np.std(logs, ddof=1)) if len(logs) > 1 else None)
        assert tail == (pytest.approx(logs[math.ceil(len(logs) / 20) - 1]) if logs else None)
        usable = [(n, c) for n, c in series[ticker].items() if c and math.isfinite(c)]
        falls = [(c / max(x for m, x in usable if m <= n) - 1, n) for n, c in usable]
        least, at = min(falls)
        assert drawdown == pytest.approx(least)
        if least == 0:
            assert (peak, trough, recovery) == (None, None, None)
            continue
        top = max(c for n, c in usable if n <= at)
        later = [n for n, c in usable if n > at and c >= top]
        assert (peak, trough) == (day(max(n for n, c in usable if n < at and c == top)), day(at))
        assert recovery == (day(later[0]) if later else None)


def test_factor_returns(spark):
    rng = random.Random(4)
    months = [dt.date(2020 + n // 12, n % 12 + 1, 1) for n in range(20)]
    table = {(f"T{i}", n): (rng.choice([None, 0.0, *range(1, 9)]), rng.choice([None, 1.0, 2.0, 3.0]))
             for i in range(14) for n in range(20) if rng.random() < 0.9}
    rows = [(t, months[n], None if c is None else float(c), v) for (t, n), (c, v) in table.items()]
    frame = spark.createDataFrame(rows, "ticker string, month date, close double, turnover double")
    found = {r[0]: r[1:] for r in collect(risk.factor_returns(frame))}

    def close(t, n):
        return table.get((t, n), (None, None))[0] or None

    for n, month in enumerate(months):
        change = {t: close(t, n) / close(t, n - 1) - 1 for t in {t for t, _ in table} if close(t, n) and close(t, n - 1)}
        if not change:
            assert month not in found
            continue

        def ends(signal):
            ranked = [t for _, t in sorted((s, t) for t, s in signal.items() if s is not None)]
            k = 3 * len(ranked) // 10
            return np.mean([change[t] for t in ranked[-k:]]) - np.mean([change[t] for t in ranked[:k]]) if k else None

        growth = ends({t: close(t, n - 2) / close(t, n - 13) if close(t, n - 2) and close(t, n - 13) else None for t in change})
        traded = ends({t: table[t, n - 1][1] for t in change})
        tickers, market, momentum, illiquidity = found[month]
        assert (tickers, market) == (len(change), pytest.approx(np.mean(list(change.values()))))
        assert momentum == (None if growth is None else pytest.approx(growth, abs=1e-12))
        assert illiquidity == (None if traded is None else pytest.approx(-traded, abs=1e-12))


def walks(count, days, seed):
    rng = random.Random(seed)
    series = {}
    for i in range(count):
        price, own = 10.0, {}
        for n in range(days):
            price *= math.exp(rng.gauss(0, 0.02))
            own[n] = price if rng.random() < 0.9 else None
        series[f"T{i}"] = own
    return series | {"FLAT": {n: 2.0 for n in range(days)}, "SHORT": {3: 1.0, 4: 1.1}, "LONE": {90: 1.0, 91: 2.0}}


def log_returns(series):
    return {t: {n: math.log(own[n] / own[n - 1]) for n in own if own[n] and own.get(n - 1)} for t, own in series.items()}


@pytest.mark.parametrize("block", [3, 100])
def test_correlations_of_all_pairs(spark, block):
    series = walks(9, 40, 5)
    # Large moves on days of its own hide that this ticker hardly moves on the others'.
    series["JUMP"] = {n: 1 + 1e-7 * (n % 3) for n in range(40)} | {50: 1.0, 51: 1e6, 52: 1.0}
    logs = log_returns(series)
    found = {r[:2]: r[2:] for r in collect(comovement.return_correlations(closes(spark, series), block))}
    expected = {}
    for a, b in combinations(sorted(logs), 2):
        both = sorted(set(logs[a]) & set(logs[b]))
        if both:
            x, y = ([logs[t][n] for n in both] for t in (a, b))
            flat = np.ptp(x) <= 1e-12 or np.ptp(y) <= 1e-12
            expected[a, b] = (len(both), None if flat else pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9))
    assert found == expected


def test_common_factors(spark):
    series = walks(12, 30, 6)
    logs = {t: own for t, own in log_returns(series).items() if own and np.ptp(list(own.values())) > 1e-12}
    days = sorted({n for own in logs.values() for n in own})
    table = np.array([[(own[n] - np.mean(list(own.values()))) / np.std(list(own.values())) if n in own else 0 for n in days]
                      for own in logs.values()]).T
    left, sizes, _ = np.linalg.svd(table, full_matrices=False)
    found = {}
    for factor, date, score, explained in sorted(collect(comovement.common_factors(closes(spark, series)))):
        found.setdefault(factor, []).append((date, score))
        assert explained == pytest.approx(sizes[factor - 1] ** 2 / sum(map(len, logs.values())))
    assert sorted(found) == [1, 2, 3, 4, 5]
    for factor, rows in found.items():
        scores = left[:, factor - 1] * sizes[factor - 1]
        scores *= np.sign(scores[np.abs(scores).argmax()])
        assert [d for d, _ in rows] == [day(n) for n in days]
        assert [s for _, s in rows] == pytest.approx(list(scores), abs=1e-6)
    assert collect(comovement.common_factors(closes(spark, {"FLAT": {0: 1.0, 1: 1.0, 2: 1.0}}))) == []


def test_duplicate_histories(spark):
    rng = random.Random(7)
    series = {f"T{i}": {n: float(rng.randrange(1, 4)) for n in range(rng.randrange(1, 25))} for i in range(25)}
    series["copy"] = dict(series["T3"])
    series["part"] = {n: c for n, c in series["T4"].items() if n % 2} | {n: 9.0 for n in range(30, 34)}
    series["zero"], series["minus"], series["none"] = {1: 0.0}, {1: -0.0}, {1: None}
    expected = set()
    for a, b in combinations(sorted(set(series) - {"none"}), 2):
        shared = sum(series[b].get(n) == c for n, c in series[a].items())
        if shared and 2 * shared >= min(len(series[a]), len(series[b])):
            expected.add((a, b, len(series[a]), len(series[b]), shared))
    found = collect(comovement.duplicate_histories(closes(spark, series)))
    assert len(found) == len(set(found)) and set(found) == expected
    assert collect(comovement.duplicate_histories(closes(spark, series, volume=0))) == []
