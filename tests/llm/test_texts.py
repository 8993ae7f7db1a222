from __future__ import annotations

from pyspark.sql import functions as F

from closeline.llm.texts import sampled


def test_small_shares_do_not_round_to_nothing(spark):
    ids = spark.range(2_000_000).withColumnRenamed("id", "doc_id")
    counts = {share: ids.where(sampled("doc_id", F.lit(share), "seed")).count() for share in (1.0, 0.1, 5e-6, 0.0)}
    assert counts[1.0] == 2_000_000 and counts[0.0] == 0
    assert 195_000 < counts[0.1] < 205_000
    assert 1 <= counts[5e-6] <= 30
    # Smaller shares than a millionth take a part of the rows that a millionth takes.
    first = ids.where(F.pmod(F.xxhash64("doc_id", F.lit("seed")), F.lit(10**6)) == 0)
    assert ids.where(sampled("doc_id", F.lit(1e-6), "seed")).count() == first.count()
