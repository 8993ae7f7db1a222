from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from closeline.llm import lattice_score
from closeline.llm.pieces import default_model, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(default_model())


def every_segmentation(word, vocabulary):
    """The summed probability of all ways to cut a word into pieces, one by one."""
    ids = {piece: i for i, piece in enumerate(vocabulary.pieces) if np.isfinite(vocabulary.log_scores[i])}

    def total(rest):
        if not rest:
            return 1.0
        return sum(math.exp(vocabulary.log_scores[ids[rest[:n]]]) * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in ids)

    return total(word)


def test_likelihood_sums_over_all_segmentations(vocabulary):
    words = [b" the", b"nation", b" unbelievable", b"x", b"", " été".encode()]
    found = vocabulary.lattice(words).log_likelihoods()
    assert np.exp(found) == pytest.approx([every_segmentation(word, vocabulary) for word in words], rel=1e-9)


def plain_scores(counts, ends, vocabulary):
    """A function from a word to its log10 probability, from the training words' counts."""
    logs = {piece: vocabulary.log_scores[i] for i, piece in enumerate(vocabulary.pieces) if np.isfinite(vocabulary.log_scores[i])}

    def best(rest):
        if not rest:
            return 0.0, ()
        cuts = [(logs[rest[:n]], rest[:n], best(rest[n:])) for n in range(1, len(rest) + 1) if rest[:n] in logs]
        return max(((own + score, (piece, *pieces)) for own, piece, (score, pieces) in cuts), default=(-math.inf, ()))

    weights = {piece: lattice_score.PRIOR_PIECES * math.exp(score) for piece, score in logs.items()}
    for word in counts:
        for piece in best(b" " + word.encode())[1]:
            weights[piece] += 1
    whole, total, distinct = sum(weights.values()), sum(counts.values()) + ends, len(counts) + 1

    def spelled(rest):
        if not rest:
            return 1.0
        return sum(weights[rest[:n]] / whole * spelled(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in weights)

    def score(word):
        held = ends if word is None else counts[word] + distinct * spelled(b" " + word.encode())
        return math.log10(held / (total + distinct))

    return score


TEXTS = {1: "the cat the", 2: "The dog\tsat", 3: None, 4: "", 5: "unseen cat words", 7: "cat " * 20_000, 8: "É ▁"}


@pytest.mark.parametrize("block_bytes", [16 << 20, 8])
def test_counts_and_scores(spark, vocabulary, monkeypatch, block_bytes):
    monkeypatch.setattr(lattice_score, "BLOCK_BYTES", max(block_bytes, 4000))
    monkeypatch.setattr(lattice_score, "COUNTED_WORDS", block_bytes)
    monkeypatch.setattr(lattice_score, "BLOCKS_PER_ROW", block_bytes // 8)
    rows = [(i, text, 0.5) for i, text in TEXTS.items()] + [(None, "the cat", 0.5), (1, TEXTS[1], 0.5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score double")
    result = lattice_score.score_texts(table, F.coalesce("doc_id", F.lit(0)) != 5, vocabulary).collect()
    tokens = {i: [w.lower() for w in (text or "").split()] + [None] for i, text in [*TEXTS.items(), (None, "the cat")]}
    tokens[8] = ["É", "▁", None]
    counts = Counter(t for i, _, _ in rows if i != 5 for t in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    assert len(result) == len(rows)
    ends = counts[None]
    score = plain_scores(Counter({t: n for t, n in counts.items() if t is not None}), ends, vocabulary)
    for row in result:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert row.score == pytest.approx(sum(n * score(t) for t, n in Counter(own).items()))
    found = {row.doc_id: row.score for row in result}
    assert found[5] < found[None]


def test_long_unseen_words_score_by_their_length(spark, vocabulary):
    texts = ["the cat", *("\U0001F9FF" * length for length in (50, 100, 5000))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.score for row in lattice_score.score_texts(table, F.col("doc_id") == 0, vocabulary).collect()}
    assert found[1] < -310
    assert found[2] == pytest.approx(2 * found[1], rel=0.05)
    assert found[3] == pytest.approx(100 * found[1], rel=0.05)


def test_empty_table(spark, vocabulary):
    assert lattice_score.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True), vocabulary).count() == 0
