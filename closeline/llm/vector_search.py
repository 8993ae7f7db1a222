"""Find the vectors with the highest inner products exactly, by term bounds.

Components are rounded down to whole steps, so scores are exact integers. Each dimension is
a term, and its postings are the components of all vectors of a shard. The bounds of a term
tell how much it can add to a query's score. Terms whose bounds together cannot lift a vector
above the query's current worst hit are non-essential: only the postings of the others are
traversed in full. The rest are probed for vectors that can still win, a few terms at a time.

Queries are scored in blocks against shards, all of bounded size, and the best hits of all
shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeline.llm.texts import read_texts

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
# Vectors scored in full before the bounds have a worst hit to compare with.
FIRST_VECTORS = 512
# Non-essential terms that are added between two looks at which vectors can still win.
PROBED_TERMS = 6


def top_hits(query: np.ndarray, postings: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the ``k`` best columns of ``postings``, ties to the smaller place.

    ``postings`` has one row for each term. The column ``own`` is no hit.
    """
    places, scores = np.empty(0, np.int64), np.empty(0, postings.dtype)
    most = np.maximum(query * postings.min(axis=1), query * postings.max(axis=1))
    order = np.argsort(-most)
    query, rest = query[order], np.append(np.cumsum(most[order][::-1])[::-1], 0)
    start, end, count = 0, FIRST_VECTORS, postings.shape[1]
    while start < count:
        worst = scores[-1] if len(scores) == k else -np.inf
        essential = next(iter(np.flatnonzero(rest <= worst)), len(query))
        found = query[:essential] @ postings[order[:essential], start:end]
        alive = np.arange(start, min(end, count))
        while True:
            wins = found > worst - rest[essential]
            alive, found = alive[wins], found[wins]
            if essential == len(query) or not len(alive):
                break
            more = slice(essential, essential + PROBED_TERMS)
            found = found + query[more] @ postings[order[more][:, None], alive]
            essential = min(essential + PROBED_TERMS, len(query))
        other = alive != own
        places, scores = np.append(places, alive[other]), np.append(scores, found[other])
        best = np.argsort(-scores, kind="stable")[:k]
        places, scores = places[best], scores[best]
        start, end = end, 2 * end
    return places, scores


def _whole_steps(vectors: pa.ChunkedArray, width: int, steps: int) -> np.ndarray:
    """One row for each vector with its components in whole steps; missing ones are 0."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(lengths), width))
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy().astype(float)
    return np.floor(steps * filled)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, steps: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest scores for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Scores are inner
    products of floor(``steps`` * x) over the components x. Ties go to the smaller ``vec_id``,
    and a query has fewer hits if there are fewer other rows. Rows without an id, and vectors
    that are null or hold a component that is null or not finite, take no part. Rows that share
    an id count once, with the least vector. A shorter vector counts as filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(steps * x.cast("double")) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite)
    count, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = -(-count // SHARD_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    dealt = F.xxhash64("vec_id")

    def own(parts: int) -> Column:
        return F.pmod(F.shiftright(dealt, 20), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    sharded = rows.select(each(blocks).alias("block"), own(shards).alias("shard"), "vec_id", "embedding")
    asked = rows.where(is_query).select(own(blocks).alias("block"), each(shards).alias("shard"), "vec_id", "embedding")

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        width = max(table["embedding"].combine_chunks().value_lengths().to_numpy().max(initial=0) for table in (queries, shard))
        left, right = (_whole_steps(table["embedding"], width, steps) for table in (queries, shard))
        # The smallest type that holds every sum of products exactly.
        largest = width * np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object
        if kind is object:
            left, right = (np.vectorize(int, otypes=[object])(x) for x in (left, right))
        left, right = left.astype(kind), np.ascontiguousarray(right.T.astype(kind))
        ids, asked = shard["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        places = np.searchsorted(ids, asked)
        owns = np.where(ids[np.minimum(places, len(ids) - 1)] == asked, places, -1) if len(ids) else places
        hits = [top_hits(query, right, own, k) for query, own in zip(left, owns, strict=True)] if len(ids) else []
        found = np.concatenate([places for places, _ in hits]) if hits else np.empty(0, np.int64)
        scores = [min(max(int(score), -(2**63)), 2**63 - 1) for _, scores in hits for score in scores]
        return pa.table({"query_id": np.repeat(asked[:len(hits)], [len(places) for places, _ in hits]).astype(np.int64),
                         "vec_id": ids[found].astype(np.int64), "score": pa.array(scores, pa.int64())})

    cells = asked.groupBy("block", "shard").cogroup(sharded.groupBy("block", "shard"))
    hits = cells.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best other vectors for each twentieth vector."""
    return nearest_vectors(read_texts(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
