"""Align two tokenizers on a corpus and count which of their tokens go together.

Both tokenizers read the same bytes, so each token covers a range of them. Two tokens are
linked where their ranges overlap. Neither tokenizer joins a word with the space after it, so a
text falls into short segments that are encoded and aligned on their own, each different one
once for many texts.

An inverted index holds, for each linked pair of ids, a compressed bitmap of the documents of
a block that have it, and planes for links beyond the first: a document's further links, as a
binary number, set its bit in the planes of that number's digits. Blocks share no document, so
the bits of all of them add up to document and link counts. These return along the same
postings, which give each document the counts of its own links.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.texts import as_bytes, prepare, read_texts, slices
from closeline.operators.joins import checked_side
from closeline.session import run_dir

# Text and documents of one block of the index. Bitmaps number its documents with 16 bits.
BLOCK_BYTES = 6 << 20
BLOCK_DOCUMENTS = 1 << 16
# Segments that are encoded in one call.
JOINED_SEGMENTS = 500
# How byte-level vocabularies split texts before they merge bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it is visible."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(others)}


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level vocabulary (a .json file) and a piece model. Tasks open the files' contents themselves."""

    byte_vocabulary: dict[bytes, int]
    piece_model: bytes

    @cached_property
    def byte_level(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=self.byte_vocabulary, special_tokens={})

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def spelled(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes of each token id of both vocabularies."""
        first = [b""] * (max(self.byte_vocabulary.values()) + 1)
        for token, number in self.byte_vocabulary.items():
            first[number] = token
        model = self.pieces
        second = [bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
                  for number, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))]
        return first, second

    def __getstate__(self) -> dict:
        return {"byte_vocabulary": self.byte_vocabulary, "piece_model": self.piece_model}

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of texts that start with a space, which the piece model adds itself."""
        return [self.byte_level.encode_ordinary(text) for text in texts], self.pieces.encode([text[1:] for text in texts], num_threads=1)


def read_tokenizers(folder: str | None = None) -> TokenizerPair:
    """The byte-level and the piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        found = json.load(file)
    special = {token["content"] for token in found["added_tokens"]}
    letters = _byte_letters()
    vocabulary = {bytes(letters[x] for x in token): number for token, number in found["model"]["vocab"].items() if token not in special}
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return TokenizerPair(vocabulary, file.read())


def split_segments(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The segments of all texts, and how many each text has. A segment starts at a space after a visible character."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.zeros(len(data) + 1, bool)
    before, earlier = data[1:-1], data[:-2]
    # Wide spaces end with bytes that also end letters. The byte before tells most of them apart.
    wide = (before >= 128) & np.isin(earlier, [0xC2, 0x9A, 0x80, 0x81])
    starts[2:-1] = (data[2:] == ord(" ")) & (before > ord(" ")) & ~wide
    bounds = np.append(0, np.cumsum(lengths))
    starts[bounds[1:] - 1] = False  # a single space at the end stays with the word before it
    starts[bounds] = True
    offsets = np.flatnonzero(starts)
    segments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return segments, np.diff(np.searchsorted(offsets, bounds))


@dataclass
class Alignment:
    """What is known about each segment: counts, its groups as text, and the linked id pairs in order."""

    valid: np.ndarray
    counts: np.ndarray  # one row each for tokens of both vocabularies, groups and links
    groups: pa.Array
    pairs: np.ndarray


def align(segments: list[bytes], tokenizers: TokenizerPair) -> Alignment:
    """Encode each segment with both vocabularies and match their tokens by bytes.

    A segment is not valid if the bytes of either vocabulary's tokens differ from its own.
    """
    first, second = tokenizers.spelled
    # Spaces at a segment's end would join those of the next one.
    plain = np.fromiter((not s.decode()[-1].isspace() for s in segments), bool, len(segments))
    joined = [places for part in range(0, len(segments), JOINED_SEGMENTS)
              if len(places := part + np.flatnonzero(plain[part:part + JOINED_SEGMENTS]))]
    todo = [*joined, *np.flatnonzero(~plain)[:, None]]
    order, ids, valid = [], ([], []), np.ones(len(segments), bool)
    while todo:
        texts = [b"".join([segments[place] for place in places.tolist()]) for places in todo]
        again = []
        for places, text, *found in zip(todo, texts, *tokenizers.encode([text.decode() for text in texts]), strict=True):
            same = all(b"".join(map(spelled.__getitem__, tokens)) == text for spelled, tokens in zip((first, second), found))
            if same:
                order.append(places)
                for known, tokens in zip(ids, found):
                    known.append(np.array(tokens, np.int32))
            elif len(places) > 1:
                again += list(places[:, None])
            else:
                valid[places] = False
        todo = again
    order = np.concatenate(order) if order else np.empty(0, np.int64)
    lengths = np.fromiter(map(len, segments), np.int64, len(segments))[order]
    tokens = [np.concatenate(known) if known else np.empty(0, np.int32) for known in ids]
    ends = [np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled))[known]) for spelled, known in zip((first, second), tokens)]
    limits = np.cumsum(lengths)
    links, groups = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
    pairs = tokens[0][np.searchsorted(ends[0], links)].astype(np.int64) << 32 | tokens[1][np.searchsorted(ends[1], links)]
    per_segment = [np.searchsorted(x, limits, side="right") for x in (*ends, groups, links)]

    def listed(texts: pa.Array, past: np.ndarray, separator: str) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, past), pa.int32()), texts), separator)

    sides = [listed(pa.array(known).cast(pa.string()), np.searchsorted(end, groups, side="right"), ",") for known, end in zip(tokens, ends)]
    texts = listed(pc.binary_join_element_wise(*sides, "|"), per_segment[2], ";")
    # Back to the order in which the segments came; those that are not valid have nothing.
    place = np.full(len(segments), -1)
    place[order] = np.arange(len(order))
    counts = np.stack([np.diff(past, prepend=0) for past in per_segment])
    first_link = np.append(per_segment[3] - counts[3], 0)
    counts = np.where(place >= 0, counts[:, place] if len(order) else 0, 0)
    at = np.repeat(first_link[place], counts[3]) + _within(counts[3])
    return Alignment(valid, counts, texts.take(pa.array(place, mask=place < 0)), pairs[at])


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _bitmaps(pairs: np.ndarray, slots: np.ndarray, weight: int, documents: int) -> pa.RecordBatch:
    """(a, b, weight, dense, bitmap): the ``slots`` of each pair; both come sorted by pair, then slot.

    A bitmap is the list of its set bits, of 16 bits each, or all bits where that is shorter.
    """
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(np.append(starts, len(pairs)))
    dense = 16 * counts > documents
    flat = slots.astype(np.uint16)
    found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(2 * starts, 2 * len(flat)).astype(np.int32)), pa.py_buffer(flat)])
    bits = []
    for start, count in zip(starts[dense].tolist(), counts[dense].tolist(), strict=True):
        row = np.zeros(documents, bool)
        row[flat[start:start + count]] = True
        bits.append(np.packbits(row).tobytes())
    found = pc.replace_with_mask(found, pa.array(dense), pa.array(bits, pa.binary()))
    ids = pairs[starts]
    return pa.RecordBatch.from_arrays(
        [pa.array((ids >> 32).astype(np.int32)), pa.array((ids & 0xFFFFFFFF).astype(np.int32)),
         pa.array(np.full(len(ids), weight, np.int64)), pa.array(dense), found], ["a", "b", "weight", "dense", "bitmap"])


def _index_block(texts: list[bytes], tokenizers: TokenizerPair) -> tuple[dict[str, np.ndarray | list[str]], list[pa.RecordBatch]]:
    """The counts and groups of each text, and the postings of the pairs that they link."""
    counts, groups = np.zeros((4, len(texts)), np.int64), [""] * len(texts)
    held = np.flatnonzero([len(text) > 0 for text in texts])
    postings = []
    if len(held):
        segments, sizes = split_segments([b" " + texts[place] for place in held.tolist()])
        segments = segments.dictionary_encode()
        codes, known = segments.indices.to_numpy().astype(np.int64), align(segments.dictionary.to_pylist(), tokenizers)
        starts = np.cumsum(sizes) - sizes
        valid = np.logical_and.reduceat(known.valid[codes], starts)
        counts[:, held] = np.add.reduceat(known.counts[:, codes], starts, axis=1) * valid
        spelled = pa.ListArray.from_arrays(pa.array(np.append(starts, len(codes)), pa.int32()), known.groups.take(pa.array(codes)))
        for place, right, text in zip(held.tolist(), valid.tolist(), pc.binary_join(spelled, ";"), strict=True):
            if right:
                groups[place] = hashlib.sha256(text.as_buffer()).hexdigest()
        slots = np.repeat(held, sizes)
        kept = np.repeat(valid, sizes)
        codes, slots = codes[kept], slots[kept]
        links = known.counts[3]
        at = np.repeat((np.cumsum(links) - links)[codes], links[codes]) + _within(links[codes])
        names, number = np.unique(known.pairs, return_inverse=True)
        found, times = np.unique(number[at] << 16 | np.repeat(slots, links[codes]), return_counts=True)
        pairs, slots = names[found >> 16], found & 0xFFFF
        postings.append(_bitmaps(pairs, slots, 1, len(texts)))
        for plane in range(int(times.max(initial=1) - 1).bit_length()):
            bit = (times - 1 >> plane & 1).astype(bool)
            postings.append(_bitmaps(pairs[bit], slots[bit], 1 << plane, len(texts)))
    return dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts)) | {"groups_sha256": groups}, postings


def index_links(documents: DataFrame, tokenizers: TokenizerPair) -> tuple[DataFrame, DataFrame]:
    """The aligned documents of all blocks, and the postings of their linked pairs.

    Documents have ``block`` and ``slot``, their number in it. Postings have ``block``, ``a``, ``b``,
    ``weight``, ``dense`` and ``bitmap``: each set bit stands for ``weight`` links of a document.
    The rows of weight 1 that come first for a pair and block, with ``first``, hold each document once.
    """
    spark = documents.sparkSession
    prepare(spark)
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = ["n_a", "n_b", "n_groups", "n_links"]

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, block = [], 0, TaskContext.get().partitionId() << 32

        def rows() -> Iterator[pa.RecordBatch]:
            ids = pa.concat_arrays([batch.column("doc_id") for batch in held])
            found, postings = _index_block([text for batch in held for text in as_bytes(batch, "text")], tokenizers)
            blocks = lambda count: pa.array(np.full(count, block, np.int64))
            none = lambda count, field: pa.nulls(count, schema.field(field).type)
            columns = {"block": blocks(len(ids)), "doc_id": ids, "slot": pa.array(np.arange(len(ids)), pa.int32())}
            columns |= {name: pa.array(values) for name, values in found.items()}
            yield pa.RecordBatch.from_arrays([columns[name] if name in columns else none(len(ids), name) for name in schema.names], schema.names)
            for number, batch in enumerate(postings):
                columns = {"block": blocks(len(batch)), "first": pa.array(np.full(len(batch), number == 0))}
                columns |= dict(zip(batch.schema.names, batch.columns))
                yield pa.RecordBatch.from_arrays([columns[name] if name in columns else none(len(batch), name) for name in schema.names], schema.names)

        schema = None
        for batch in slices(batches, "text"):
            schema = schema or pa.schema(
                [("block", pa.int64()), ("doc_id", batch.schema.field("doc_id").type), ("slot", pa.int32()), *[(name, pa.int64()) for name in counted],
                 ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("weight", pa.int64()), ("first", pa.bool_()), ("dense", pa.bool_()), ("bitmap", pa.binary())])
            if held and (size > BLOCK_BYTES or sum(map(len, held)) + len(batch) > BLOCK_DOCUMENTS):
                yield from rows()
                held, size, block = [], 0, block + 1
            held.append(batch)
            size += batch.column("text").nbytes
        if held:
            yield from rows()

    kind = rows.schema["doc_id"].dataType.simpleString()
    folder = run_dir(spark, "token-links")
    rows.mapInArrow(indexed, f"block long, doc_id {kind}, slot int, {', '.join(f'{name} long' for name in counted)}, groups_sha256 string, "
                    "a int, b int, weight long, first boolean, dense boolean, bitmap binary").write.parquet(folder)
    aligned, postings = spark.read.parquet(folder), spark.read.parquet(folder)
    return (aligned.where("slot is not null").select("block", "slot", "doc_id", *counted, "groups_sha256"),
            postings.where("a is not null").select("block", "a", "b", "weight", "first", "dense", "bitmap"))


def count_pairs(postings: DataFrame) -> DataFrame:
    """(a, b, documents, links): in how many documents each pair of ids is linked, and how often."""
    bits = F.when(F.col("dense"), F.bitmap_count("bitmap")).otherwise(F.octet_length("bitmap") / 2).cast("long")
    return postings.groupBy("a", "b").agg(F.sum(F.when(F.col("first"), bits)).alias("documents"), F.sum(F.col("weight") * bits).alias("links"))


def align_tokens(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """One row for each document with its tokens, groups and links, and how usual the links are.

    A group is a shortest run of bytes that whole tokens of both vocabularies cover.
    ``count_sum`` adds up, over the document's links, how many links of the corpus hold the same
    pair of ids. ``n_best`` counts the links whose piece is linked with no other byte-level token
    more often. ``groups_sha256`` is the hash of the groups as text: ids joined by commas, both
    sides by a bar, groups by semicolons. Texts that are null, empty or not restored by both
    vocabularies have no tokens: zeros and an empty hash. Repeated rows are documents of their own.
    """
    found, postings = index_links(documents, tokenizers)
    folder = run_dir(documents.sparkSession, "token-pairs")
    count_pairs(postings).write.parquet(folder)
    pairs = documents.sparkSession.read.parquet(folder)
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    # Both vocabularies bound the pairs, so they are few, and the postings need not move to meet them.
    scores, _ = checked_side(pairs.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best")))
    scored = postings.join(scores, ["a", "b"]).select("block", "weight", "links", "best", "dense", "bitmap")

    def add_scores(documents: pa.Table, postings: pa.Table) -> pa.Table:
        sums = np.zeros((2, len(documents)), np.int64)
        values = np.stack([postings["best"].to_numpy().astype(np.int64), postings["links"].to_numpy()]) * postings["weight"].to_numpy()
        dense = postings["dense"].to_numpy()
        for place in np.flatnonzero(dense).tolist():
            bits = np.unpackbits(np.frombuffer(postings["bitmap"][place].as_buffer(), np.uint8), count=len(documents))
            sums += values[:, place, None] * bits
        lists = postings["bitmap"].filter(pa.array(~dense)).to_pylist()
        slots = np.frombuffer(b"".join(lists), np.uint16)
        counts = np.fromiter(map(len, lists), np.int64, len(lists)) // 2
        for total, value in zip(sums, values[:, ~dense]):
            np.add.at(total, slots, np.repeat(value, counts))
        place = documents["slot"].to_numpy()
        return documents.drop_columns(["block", "slot"]).append_column("n_best", pa.array(sums[0, place])).append_column("count_sum", pa.array(sums[1, place]))

    kind = found.schema["doc_id"].dataType.simpleString()
    aligned = found.groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(
        add_scores, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level tokens aligned with its pieces."""
    return align_tokens(read_texts(spark, folder, "documents"), read_tokenizers())
