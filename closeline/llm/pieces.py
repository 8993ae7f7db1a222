"""Encode texts into subword pieces and decode them, by the best-scoring segmentation.

The vocabulary comes from a SentencePiece model file. Its pieces write a space as a
marker; here they hold the space itself. A character without a piece is encoded as its
UTF-8 bytes, so decoding gives back every text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from closeline.llm.lattice import PieceLattice, PieceTrie
from closeline.llm.texts import as_bytes, prepare, read_texts, slices

SPACE_MARKER = "▁"
MODEL_NAME = "piece_bpe_32k.model"
# How far an unknown character scores below the rarest piece.
UNKNOWN_PENALTY = 10.0
# Words whose segmentation a task remembers before it starts afresh.
CACHED_WORDS = 250_000
# Text that is segmented at once; a lattice takes many times the memory of its words.
ENCODED_BYTES = 1 << 20
_WORD = re.compile(rb" *[^ ]+| +")


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


@dataclass
class Vocabulary:
    """Pieces by id: their bytes, log scores, trie, the ids that stand for single
    bytes, and what is put before each text."""

    pieces: list[bytes]
    log_scores: np.ndarray
    trie: PieceTrie
    byte_ids: np.ndarray
    prefix: bytes

    @property
    def unknown_score(self) -> float:
        return float(self.log_scores[np.isfinite(self.log_scores)].min()) - UNKNOWN_PENALTY

    def lattice(self, words: list[bytes]) -> PieceLattice:
        return PieceLattice(self.trie, self.log_scores, self.unknown_score, words)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model that has a piece for every byte.

    A unigram model brings log scores. Other models only rank their pieces; a piece of rank
    r then gets the log of a Zipf probability, 1 / r divided by the sum over all ranks.
    """
    from sentencepiece import sentencepiece_model_pb2 as format

    model = format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = format.ModelProto.SentencePiece
    pieces, scores = [], np.full(len(model.pieces), -np.inf)
    byte_ids, matched = np.full(256, -1, np.int32), {}
    for number, piece in enumerate(model.pieces):
        if piece.type == kinds.BYTE:
            byte = int(piece.piece[3:-1], 16)
            byte_ids[byte] = number
            pieces.append(bytes([byte]))
        elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
            text = piece.piece.replace(SPACE_MARKER, " ").encode()
            if b" " in text.lstrip(b" "):
                raise ValueError(f"piece {piece.piece!r} goes on past the end of a word")
            pieces.append(text)
            matched[text] = number
            scores[number] = piece.score
        else:
            pieces.append(b"")
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary has no byte fallback")
    if model.trainer_spec.model_type != format.TrainerSpec.UNIGRAM:
        ranked = np.flatnonzero(np.isfinite(scores))
        ranks = np.arange(1, len(ranked) + 1)
        scores[ranked] = -np.log(ranks) - np.log((1 / ranks).sum())
    return Vocabulary(pieces, scores, PieceTrie(matched), byte_ids,
                      b" " if model.normalizer_spec.add_dummy_prefix else b"")


class Encoder:
    """Encodes texts, remembering the words it has segmented."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's piece ids as 32-bit integers."""
        prefix = self.vocabulary.prefix
        split = [_WORD.findall(prefix + text) if text else [] for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        if new:
            self.known.update(zip(new, self._segment(new), strict=True))
        find = self.known.__getitem__
        return [b"".join(map(find, words)) for words in split]

    def _segment(self, words: list[bytes]) -> Iterator[bytes]:
        lattice = self.vocabulary.lattice(words)
        edge, word = lattice.best_paths()
        piece, start = lattice.piece[edge], lattice.start[edge]
        width = np.where(piece >= 0, 1, lattice.end[edge] - start)
        offset = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        piece, byte = np.repeat(piece, width), lattice.codes[np.repeat(start, width) + offset] - 1
        ids = np.where(piece >= 0, piece, self.vocabulary.byte_ids[byte]).astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(word, width, minlength=len(words)).astype(np.int64))
        low = 0
        for high in ends.tolist():
            yield ids[low:high]
            low = high


def _list_offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))


def encode(texts: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece_ids) of every row. A null text has null ids, an empty one has none.

    Rows are encoded one by one: repeated rows, repeated keys and null keys stay as they are,
    and other columns are not read.
    """
    prepare(texts.sparkSession)
    rows = texts.select(texts[key].alias("key"), texts[text].cast("string").alias("text"))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids = encoder.encode(as_bytes(batch, "text"))
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            lists = pa.ListArray.from_arrays(
                _list_offsets(lengths), values, mask=batch.column("text").is_null())
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists], [key, "piece_ids"])

    return rows.mapInArrow(encoded, f"`{key}` {rows.schema['key'].dataType.simpleString()}, piece_ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary, key: str = "doc_id") -> DataFrame:
    """(key, piece_ids, text) of every row of ``encoded``; null ids decode to a null text."""
    rows = encoded.select(encoded[key].alias("key"), "piece_ids")
    pieces, prefix = vocabulary.pieces, vocabulary.prefix

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.binary())
        for batch in batches:
            lists = batch.column("piece_ids")
            joined = table.take(lists.flatten())
            data = joined.buffers()[2] or pa.py_buffer(b"")
            ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1] if len(joined) else np.zeros(1, np.int32)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            offsets = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
            texts = pa.StringArray.from_buffers(len(lists), pa.py_buffer(offsets), data)
            texts = pc.utf8_slice_codeunits(texts, len(prefix))
            texts = pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), texts)
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists, texts], [key, "piece_ids", "text"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decoded, f"`{key}` {kind}, piece_ids array<int>, text string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and the text they decode to."""
    vocabulary = read_vocabulary(default_model())
    return decode(encode(read_texts(spark, folder, "documents"), vocabulary), vocabulary)
