from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from closeline.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def plain_hits(rows, k):
    """Each even id's best other rows by comparing all pairs in whole numbers."""
    whole = {}
    for vec_id, x, *_ in rows:
        if vec_id is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            whole[vec_id] = min(whole.get(vec_id, x), x)
    whole = {vec_id: [math.floor(64 * c) for c in x] for vec_id, x in whole.items()}
    found = set()
    for query in (vec_id for vec_id in whole if vec_id % 2 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[query], x)), vec_id) for vec_id, x in whole.items() if vec_id != query)
        found |= {(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scored[:k], 1)}
    return found


@pytest.fixture
def small_parts(monkeypatch):
    for name, size in {"SHARD_VECTORS": 90, "BLOCK_QUERIES": 40, "FIRST_VECTORS": 16, "PROBED_TERMS": 2}.items():
        monkeypatch.setattr(vector_search, name, size)


def test_hits_are_those_of_all_pairs(spark, small_parts):
    rng = random.Random(4)
    rows = [(n, [rng.gauss(0, 0.2) for _ in range(12)], n, "x") for n in range(300)]
    rows += [(n, rows[7][1], n, "x") for n in range(300, 420)]  # one very common vector: many ties
    rows += [(n, [0.0] * 12, n, "x") for n in range(420, 430)]
    rows += [(430, [0.5, -0.5], 1, "x"), (432, [], 1, "x"), (434, [1e9] * 12, 1, "x")]
    rows += [(436, None, 1, "x"), (438, [None] * 12, 1, "x"), (440, [math.nan] * 12, 1, "x"), (442, [math.inf], 1, "x")]
    rows += [(None, [0.1] * 12, 1, "x"), rows[10], (12, [9.0] * 12, 1, "x")]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0, 10)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_hits(rows, 10)


def test_few_rows_and_an_empty_table(spark):
    rows = [(0, [1.0], 1, "x"), (1, [0.5], 1, "x"), (3, [-0.01], 1, "x")]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0)
    assert {tuple(row) for row in found.collect()} == {(0, 1, 1, 2048), (0, 2, 3, -64)}
    assert vector_search.nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0).count() == 0
    assert vector_search.nearest_vectors(spark.createDataFrame(rows[:1], SCHEMA), F.col("vec_id") % 2 == 0).count() == 0
