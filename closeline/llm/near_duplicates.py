"""Group documents whose sets of word shingles overlap, by MinHash with tensored tables.

Table keys are made by combining every value of one small collection of hashes with every
value of another. So 8 + 8 values give 64 tables, for the price of 32 MinHashes.

Documents with equal sets are merged first. The others are then compared in three steps:

1. In each table, documents with the same key are linked to the one with the smallest id,
   if the MinHashes of both are alike at all. Chains of such links form clusters.
2. Within a cluster, all sets are compared exactly. Large clusters are compared block by
   block, each pair of blocks in a task of its own.
3. Documents linked by similar sets, directly or through others, form a component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.components import connected_components
from closeline.llm.texts import as_bytes, prepare, read_texts, slices

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Values in each of the two collections that table keys combine, and MinHashes in a value.
HALF_TABLES = 8
HASHES_PER_VALUE = 2
# Share of equal MinHashes that links two documents of a table into one cluster.
LIKELY = 0.4
# Most shingles, and documents, that a block of a large cluster holds, on average.
BLOCK_SHINGLES = 1_500_000
BLOCK_DOCUMENTS = 1_000
_HASHES = 2 * HALF_TABLES * HASHES_PER_VALUE
_KNOWN_WORDS = 500_000


class Shingler:
    """Turns texts into sorted arrays of 64-bit shingle hashes."""

    def __init__(self, words: int):
        rng = np.random.default_rng(7)
        self.factors = rng.integers(1 << 62, size=words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.known: dict[bytes, int] = {}

    def shingles(self, text: bytes) -> np.ndarray:
        """A text with fewer words than a shingle has is one shingle; without words it has none."""
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        known = self.known
        if len(known) > _KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(len(words), len(self.factors))
        total = np.full(len(words) - size + 1, size, np.uint64)
        for place in range(size):
            total += hashes[place:len(words) - size + 1 + place] * self.factors[place]
        total ^= total >> np.uint64(31)
        return np.unique(total * np.uint64(0x9E3779B97F4A7C15))


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """(node, text_key, size, set_a, set_b, hashes): each document's set size, set hash and MinHashes."""
    rows = documents.select(F.col("doc_id").alias("node"), F.xxhash64("text").alias("text_key"),
                            F.col("text").cast("string").alias("text"))

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        factors = np.random.default_rng(11).integers(1 << 62, size=(_HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in slices(batches, "text"):
            sizes, sets, hashes = [], [], []
            for text in as_bytes(batch, "text"):
                shingles = shingler.shingles(text)
                sizes.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles))
                hashes.append((shingles * factors >> np.uint64(32)).min(axis=1).astype(np.uint32).tobytes() if len(shingles) else b"")
            halves = np.frombuffer(b"".join(sets), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(halves[:, 0].copy()),
                 pa.array(halves[:, 1].copy()), pa.array(hashes, pa.binary())],
                ["node", "text_key", "size", "set_a", "set_b", "hashes"])

    kind = rows.schema["node"].dataType.simpleString()
    return rows.mapInArrow(sketched, f"node {kind}, text_key long, size long, set_a long, set_b long, hashes binary")


def _table_keys(sketches: DataFrame) -> DataFrame:
    """(key, node) for each combination of a value of either collection."""
    width = 4 * HASHES_PER_VALUE

    def values(first: int):
        return F.array(*[F.xxhash64(F.lit(i), F.substring("hashes", 1 + width * i, width)) for i in range(first, first + HALF_TABLES)])

    halves = sketches.select("node", values(0).alias("left"), values(HALF_TABLES).alias("right"))
    return halves.select("node", "right", F.explode("left").alias("a")).select("node", "a", F.explode("right").alias("b")).select(
        F.xxhash64("a", "b").alias("key"), "node")


def _likely_links(sketches: DataFrame) -> DataFrame:
    """(a, b): documents that share a table key with a smaller one and look alike."""
    keys = _table_keys(sketches)
    least = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most").select("key", "a")
    pairs = keys.join(least, "key").where("a < node").select("a", F.col("node").alias("b")).distinct()
    hashes = sketches.select("node", "hashes")
    pairs = pairs.join(hashes.toDF("a", "hashes_a"), "a").join(hashes.toDF("b", "hashes_b"), "b")

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, _HASHES)
                           for c in ("hashes_a", "hashes_b"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= LIKELY))

    return pairs.select("a", "b", "hashes_a", "hashes_b").mapInArrow(alike, "a long, b long")


def linked(rows: list[np.ndarray], columns: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set of ``rows`` and of ``columns`` share ``percent`` of their union."""
    sets = rows + columns
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, feature, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts > 1)
    place = np.full(len(counts), -1)
    place[shared] = np.arange(len(shared))
    column = place[feature]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, len(shared), 2048):
        low, high = np.searchsorted(column, [start, start + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held[:len(rows)] @ held[len(rows):].T
    union = sizes[:len(rows), None] + sizes[None, len(rows):] - common
    return 100 * common.astype(np.int64) >= percent * union.astype(np.int64)


def _forest(nodes: np.ndarray, sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each node of a task, and the smallest node that it reaches there. A task with two blocks
    compares only across them."""
    split = blocks != blocks[0]
    across = split.any()
    rows, columns = (np.flatnonzero(~split), np.flatnonzero(split)) if across else (np.arange(len(nodes)),) * 2
    near = linked([sets[i] for i in rows], [sets[i] for i in columns], percent)
    label, top = nodes.copy(), np.iinfo(np.int64).max
    while True:
        old = label.copy()
        label[rows] = np.minimum(label[rows], np.where(near, label[columns][None], top).min(axis=1))
        label[columns] = np.minimum(label[columns], np.where(near, label[rows][:, None], top).min(axis=0))
        if (label == old).all():
            return nodes, label


def _exact_links(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links that join all members of a cluster whose sets are similar."""
    sizes = members.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    members = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    texts = documents.select(F.col("doc_id").alias("node"), F.xxhash64("text").alias("text_key"), "text")
    texts = texts.join(members, ["node", "text_key"]).dropDuplicates(["node", "text_key"])
    # A block meets itself and every other one: tasks are pairs of blocks.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = texts.select("component", "node", "block", "text", other.alias("other"))
    tasks = tasks.select(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                         "node", "block", "text")
    tasks = tasks.repartition("task").sortWithinPartitions("task")

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        now, nodes, blocks, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            node, label = _forest(np.array(nodes), sets, np.array(blocks), percent)
            other = node != label
            return pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(label[other])], ["a", "b"])

        for batch in slices(batches, "text"):
            for task, node, block, text in zip(*(batch.column(c).to_pylist() for c in ("task", "node", "block")),
                                               as_bytes(batch, "text"), strict=True):
                if task != now and len(nodes) > 1:
                    yield links()
                if task != now:
                    now, nodes, blocks, sets = task, [], [], []
                nodes.append(node)
                blocks.append(block)
                sets.append(shingler.shingles(text))
        if len(nodes) > 1:
            yield links()

    return tasks.mapInArrow(compared, "a long, b long")


def group_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    ``component_id`` is the smallest id that a document reaches over links, its own included,
    and only the document with that id is kept. Texts without a word are linked with nothing.
    Rows that share an id count as one document. A row with a null id can't be named by others:
    its component is null and it is kept. Ids are whole numbers.
    """
    prepare(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = _sketches(documents, words).checkpoint()
    named = sketches.where("node is not null and size > 0")
    first = named.groupBy("set_a", "set_b").agg(F.min("node").alias("first"))
    distinct = named.join(first, ["set_a", "set_b"]).where("node = first").dropDuplicates(["node", "set_a", "set_b"]).drop("first")
    clusters = connected_components(_likely_links(distinct))
    members = distinct.join(clusters, "node").select("node", "text_key", "size", "component")
    # Copies take the component of their set's first document. Only ids with several texts link sets.
    several = named.groupBy("node").agg(F.min(F.struct("set_a", "set_b")).alias("low"), F.max(F.struct("set_a", "set_b")).alias("high"))
    bridges = named.join(several.where("low <> high").select("node"), "node").join(first, ["set_a", "set_b"])
    bridges = bridges.select(F.col("node").alias("a"), F.col("first").alias("b"))
    found = connected_components(_exact_links(documents, members, words, percent).union(bridges))
    sets = first.join(found.toDF("first", "component"), "first", "left")
    sets = sets.select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    result = sketches.join(sets, ["set_a", "set_b"], "left")
    # Texts without a word have equal sets but no component, and neither has a row without an id.
    component = F.when(F.col("node").isNotNull(), F.coalesce("component", "node"))
    return result.select(F.col("node").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"),
                         F.coalesce(F.col("node") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """The documents, unchanged, but for those that are near duplicates of one with a smaller id."""
    dropped = group_near_duplicates(documents, words, percent).where("not kept").select(F.col("doc_id").alias("__dropped"))
    return documents.join(dropped, documents["doc_id"].cast("long") == F.col("__dropped"), "left_anti")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate component, on shingles of four words."""
    return group_near_duplicates(read_texts(spark, folder, "documents"), words=4)
