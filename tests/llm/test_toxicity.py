from __future__ import annotations

import random

import pytest

from closeline.llm import toxicity

# Made up for the test: harmless words and two insults.
PLAIN = ["table", "window", "river", "candle", "orange", "button", "garden", "letter", "simple", "morning"]
INSULTS = ["blockhead", "nitwit"]


def made_up_rows(seed, count):
    rng = random.Random(seed)
    for number in range(count):
        toxic = number % 3 == 0
        words = rng.choices(PLAIN, k=30)
        if toxic:
            words[rng.randrange(30)] = rng.choice(INSULTS)
        yield number, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*made_up_rows(1, 150), (900, None, 1), (901, "no label", None)]
    return toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


def scores(spark, model, rows):
    table = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, score string")
    return [(row.doc_id, row.score) for row in toxicity.score_toxicity(table, model).collect()]


def test_held_out_accuracy(spark, model):
    rows = list(made_up_rows(2, 90))
    found = dict(scores(spark, model, [row[:2] for row in rows]))
    assert sum((found[i] >= toxicity.TOXIC_SCORE) == bool(toxic) for i, _, toxic in rows) >= 88


def test_gaps_and_inserted_characters(spark, model):
    rows = enumerate(["you block-head", "you NIT.WIT!", "a b.l.o.c.k.h.e.a.d", "a blockxhead", "a morning river", "block the river"])
    found = dict(scores(spark, model, rows))
    assert min(found[i] for i in range(4)) > 0.5 > max(found[4], found[5])


def test_insults_with_spaces_between_their_letters(spark, model):
    rows = enumerate(["river n i t w i t table", "you are a b l o c k h e a d !", "you N i\nT. w i t", "ni tw it", "x " * 5000 + "n i t w i t",
                      "it is up to me", "a b c d e f g h i j k l m n o p q r s t u v w x y z", "r i v e r"])
    found = dict(scores(spark, model, rows))
    assert min(found[i] for i in range(5)) > 0.5 > max(found[i] for i in range(5, 8))


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (None, "nitwit"), (3, "river " * 50_000), (4, "é\U0001F600 \0"), (5, "nitwit"), (5, "nitwit")]
    found = scores(spark, model, rows)
    assert len(found) == len(rows) and all(0 <= score <= 1 for _, score in found)
    assert all(score > 0.5 for doc, score in found if doc in (None, 5))


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert scores(spark, toxicity.train(empty), [(1, "nitwit")])[0][1] < 0.5
    assert toxicity.score_toxicity(empty, toxicity.train(empty)).count() == 0
