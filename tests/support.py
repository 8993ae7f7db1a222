"""Helpers shared by the tests: reading test tables with pyarrow and comparing rows as
multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pyarrow.parquet as pq


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_rows(folder: str, table: str, columns: list[str]):
    """Rows of a test table as Python tuples, read with pyarrow."""
    t = pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=columns)
    cols = [[_naive_utc(v) for v in t.column(c).to_pylist()] for c in columns]
    return list(zip(*cols))


def _naive_utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        return ("float", float(f"{value:.12g}"))
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def as_multiset(rows) -> Counter:
    """Rows as a multiset, doubles compared to 12 significant digits."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def collect(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, label: str = ""):
    a, e = as_multiset(actual), as_multiset(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; missing {missing}; extra {extra}")
