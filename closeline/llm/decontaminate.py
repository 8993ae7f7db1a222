"""Find benchmark items in documents, allowing a few changed characters.

An item with a budget of k errors is cut into k + 1 pieces. Wherever the item occurs with
at most k errors, at least one piece is untouched. So an Aho-Corasick automaton looks for
all pieces exactly, and only around its hits is the edit distance computed, by Myers'
bit-parallel method. Short items count only where they stand unchanged as whole words.

Many items may open or end alike. Pieces are then cut from the part that is an item's own, so
that a common opening in a document doesn't call for a comparison with every such item.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.texts import prepare, read_texts, slices

# Errors allowed per character of an item.
ERROR_RATE = 0.05
# Items with fewer words and characters are found only unchanged and as whole words.
MIN_WORDS = 5
MIN_CHARS = 20
# A document is dropped for an item of MIN_WORDS words or so many characters. Shorter ones,
# such as a name or "yes", stand in many documents that never saw the benchmark.
TELLING_CHARS = 40
# Items that one scan of the documents looks for; more items take more scans.
ITEMS_PER_SCAN = 20_000
# Wording counts as common if more items than this share it.
SHARED_BY = 16
# Characters of the runs by which common wording is found, and the least length of a piece of an own part.
RUN_CHARS = 8
# Characters of scripts without spaces between words: Thai to Burmese, Khmer, Chinese and Japanese.
_UNSPACED = re.compile(r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normal(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def is_short(item: str) -> bool:
    return item.count(" ") + 1 < MIN_WORDS and len(item) < MIN_CHARS


def is_telling(item: str) -> bool:
    """Whether a document that holds the normal text ``item`` most likely has it from the benchmark.

    A character of a script without spaces says about as much as three others."""
    return item.count(" ") + 1 >= MIN_WORDS or len(item) + 2 * len(_UNSPACED.findall(item)) >= TELLING_CHARS


def _within_word(text: str, place: int) -> bool:
    """Whether ``place`` lies between two characters of one word."""
    around = text[place - 1:place + 1] if place else ""
    return len(around) == 2 and around.isalnum() and not _UNSPACED.search(around)


def edit_distance_within(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any part of ``text``."""
    if item in text:
        return 0
    size = len(item)
    places: dict[str, int] = defaultdict(int)
    for number, char in enumerate(item):
        places[char] |= 1 << number
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = full, 0, size
    least = size
    for char in text:
        match = places.get(char, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | ~(diagonal | plus) & full
        down = diagonal & plus
        distance += bool(up & top) - bool(down & top)
        up = up << 1 & full
        plus = down << 1 & full | ~(diagonal | up) & full
        minus = up & diagonal
        least = min(least, distance)
    return least


def own_parts(items: dict, error_rate: float) -> dict[str, tuple[int, int]]:
    """For texts that open or end as many others do: where the part between lies, if it is
    long enough to be cut into pieces."""
    texts = [text for text in set(items.values()) if not is_short(text)]
    runs = Counter(run for text in texts for run in {text[i:i + RUN_CHARS] for i in range(len(text) - RUN_CHARS + 1)})
    common = {run for run, count in runs.items() if count > SHARED_BY}
    parts = {}
    for text in texts if common else ():
        own = [i for i in range(len(text) - RUN_CHARS + 1) if text[i:i + RUN_CHARS] not in common]
        if own and (own[0], own[-1] + RUN_CHARS) != (0, len(text)):
            start, end = own[0], own[-1] + RUN_CHARS
            if end - start >= RUN_CHARS * (int(error_rate * len(text)) + 1):
                parts[text] = start, end
    return parts


class ItemFinder:
    """Looks for items, given as {id: normal text}, in normal texts. ``parts`` names the range of a
    text to cut pieces from, if that is not all of it."""

    def __init__(self, items: dict, error_rate: float, parts: dict[str, tuple[int, int]]):
        self.items = [(key, text, 0 if is_short(text) else int(error_rate * len(text))) for key, text in items.items()]
        self.short = [is_short(text) for text in items.values()]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            begin, stop = parts.get(text, (0, len(text)))
            cuts = [begin + (stop - begin) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The fewest errors with which each item in the text occurs, by item number."""
        found: dict[int, int] = {}
        tried = set()
        for last, places in self.automaton.iter(text):
            for number, end in places:
                start = last + 1 - end
                if found.get(number) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                _, item, budget = self.items[number]
                if self.short[number]:
                    if not _within_word(text, start) and not _within_word(text, last + 1):
                        found[number] = 0
                    continue
                errors = edit_distance_within(item, text[max(0, start - budget):start + len(item) + budget])
                if errors <= budget:
                    found[number] = min(errors, found.get(number, errors))
        return found


def _items_by_scan(benchmark: DataFrame, per_scan: int, wanted: Callable[[str], bool] = bool) -> Iterator[dict]:
    scans = -(-benchmark.count() // per_scan)
    for scan in range(scans):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan)
        items = {}
        for row in part.select(F.col("item_id").cast("string"), "text").distinct().collect():
            text = normal(row.text)
            if text and wanted(text):
                items[row.item_id, text] = text
        if items:
            yield items


def find_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               items_per_scan: int = ITEMS_PER_SCAN) -> DataFrame:
    """(doc_id, item_id, n_errors) for each benchmark item that a document holds.

    Case and white space don't count. Null texts hold nothing, and null or empty items are not
    looked for. Short items count only as whole words without an error. Each row of
    ``documents`` is searched by itself.
    """
    prepare(documents.sparkSession)
    rows = documents.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id string, n_errors int"
    result = None
    for items in _items_by_scan(benchmark, items_per_scan):
        parts = own_parts(items, error_rate)

        def found(batches: Iterable[pa.RecordBatch], items: dict = items, parts: dict = parts) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items, error_rate, parts)
            for batch in slices(batches, "text"):
                row, item, errors = [], [], []
                for number, text in enumerate(batch.column("text").to_pylist()):
                    for index, count in finder.find(normal(text)).items():
                        row.append(number)
                        item.append(finder.items[index][0][0])
                        errors.append(count)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())),
                    "item_id": pa.array(item, pa.string()), "n_errors": pa.array(errors, pa.int32())})

        part = rows.mapInArrow(found, schema)
        result = part if result is None else result.union(part)
    result = documents.sparkSession.createDataFrame([], schema) if result is None else result
    return result.withColumn("item_id", F.col("item_id").cast(benchmark.schema["item_id"].dataType))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                        items_per_scan: int = ITEMS_PER_SCAN) -> DataFrame:
    """The documents, unchanged, that hold no benchmark item long enough to be telling.

    Documents with a null or empty text stay."""
    prepare(documents.sparkSession)
    kept = documents
    for items in _items_by_scan(benchmark, items_per_scan, is_telling):
        parts = own_parts(items, error_rate)

        def clean(batches: Iterable[pa.RecordBatch], items: dict = items, parts: dict = parts) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items, error_rate, parts)
            for batch in slices(batches, "text"):
                yield batch.filter(pa.array([not finder.find(normal(text)) for text in batch.column("text").to_pylist()]))

        kept = kept.mapInArrow(clean, documents.schema)
    return kept


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in all documents."""
    return find_items(read_texts(spark, folder, "documents"), read_texts(spark, folder, "benchmark"))
