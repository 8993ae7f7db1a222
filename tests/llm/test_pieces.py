from __future__ import annotations

import numpy as np
import pytest

from closeline.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(pieces.default_model())


TEXTS = [
    "Hello world", "", " ", "   ", "  two  spaces  ", "a\tb\nc\r\n", "naïve Ñandú ß", "日本語のテキスト 梦",
    "▁marker▁", "emoji \U0001F600\U0001F468‍\U0001F469", "\x00\x01 nul", "x" * 3000, "the " * 500,
    "ééé́ �", "unbelievably antidisestablishmentarianism",
]


def test_segmentation_equals_the_sentencepiece_library(vocabulary):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as format

    model = format.ModelProto()
    with open(pieces.default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = format.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.log_scores, strict=True):
        piece.score = float(score) if np.isfinite(score) else 0.0
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [text for text in TEXTS if "▁" not in text and "\x00" not in text]
    found = pieces.Encoder(vocabulary).encode([text.encode() for text in texts])
    for text, ids in zip(texts, found, strict=True):
        ids = np.frombuffer(ids, np.int32).tolist()
        expected = library.encode(text)
        scores = [sum(max(vocabulary.log_scores[i], vocabulary.unknown_score) for i in x) for x in (ids, expected)]
        assert ids == expected or scores[0] == pytest.approx(scores[1], abs=1e-4), text


def test_every_text_comes_back_and_nulls_stay_null(spark, vocabulary):
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)] + [(99, None, "x"), (None, "no id", "x"), (0, "twice", "x"), (0, "twice", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    result = pieces.decode(pieces.encode(table, vocabulary), vocabulary).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in result) == sorted((str(a), str(b)) for a, b, _ in rows)
    assert {r.doc_id: r.piece_ids for r in result}[99] is None
    assert {r.doc_id: r.piece_ids for r in result}[1] == []


def test_empty_table(spark, vocabulary):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode(pieces.encode(table, vocabulary), vocabulary).count() == 0
