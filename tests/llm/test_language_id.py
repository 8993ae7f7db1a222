from __future__ import annotations

import os
import random

import pytest
from closeline.llm import language_id

# Made up for the test: words joined from syllables that tell the languages apart.
SYLLABLES = {"aa": ["the", "ing", "wh", "ough", "nd"], "bb": ["sch", "ung", "ei", "tz", "über"], "cc": ["ção", "lh", "nh", "ões", "que"]}


def sentence(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def rows(count, seed):
    rng = random.Random(seed)
    return [(i, sentence(rng, lang), lang, "x") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=count))]


COLUMNS = "doc_id long, text string, lang string, lang_score string"


def test_held_out_accuracy(spark):
    model = language_id.train(spark.createDataFrame(rows(90, 1) + [(None, None, "aa", "x"), (7, "no label", None, "x")], COLUMNS))
    found = language_id.identify(spark.createDataFrame(rows(60, 2), COLUMNS), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 59
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_odd_texts_and_rejection(spark):
    model = language_id.train(spark.createDataFrame(rows(60, 1), COLUMNS))
    odd = [(1, None, None, None), (2, "", "aa", "x"), (3, "123 ½² !? 456", "aa", "x"), (None, "thewhing ndough", None, "x"),
           (5, "中文字符", None, "x"), (6, "the " * 50_000, "bb", "x"), (6, "the " * 50_000, "bb", "x")]
    table = spark.createDataFrame(odd, COLUMNS)
    found = {r.doc_id: r for r in language_id.identify(table, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert found[None].lang_pred == "aa"
    kept = language_id.keep_known_languages(table, model)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["6", "6", "None"]


# Made up for the test: letters of languages that the labelled documents don't have.
LETTERS = {"Cyrillic": "абвгдежзийклмнопрстуфхцчшщыьэюя", "Greek": "αβγδεζηθικλμνξοπρστυφχψω", "Polish": "aeioyzzwwkłśćęąsrcnmdjpż",
           "Finnish": "aaäiiekklttnnsuuöyvmjhpr"}


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")


def test_unlearned_languages_are_rejected_and_learned_ones_stay(spark, documents):
    rng, odd = random.Random(4), []
    for words in (100, 1000):
        for letters in LETTERS.values():
            syllables = ["".join(rng.choices(letters, k=rng.choice([1, 2, 3]))) for _ in range(60)]
            odd.append(" ".join("".join(rng.choices(syllables, k=rng.choice([1, 2, 3]))) for _ in range(words)))
        odd.append("".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(words)))
    model = language_id.train(documents)
    table = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    assert language_id.keep_known_languages(table, model).collect() == []
    assert language_id.keep_known_languages(documents, model).count() >= 0.995 * documents.count()
    short = documents.selectExpr("doc_id", "substr(text, 1, 40) text").where("text rlike '[a-z]{3}'")
    assert language_id.keep_known_languages(short, model).count() >= 0.98 * short.count()


def test_nothing_to_learn_from_and_empty_table(spark):
    empty = spark.createDataFrame([], COLUMNS)
    model = language_id.train(empty)
    assert language_id.identify(empty, model).count() == 0
    assert language_id.identify(spark.createDataFrame(rows(3, 1), COLUMNS), model).first().lang_pred == "und"
