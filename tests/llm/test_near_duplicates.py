from __future__ import annotations

import random

import pytest

from closeline.llm import near_duplicates
from closeline.llm.components import connected_components


def plain_groups(texts, words, percent):
    """Components by comparing every pair of documents."""
    sets = {}
    for doc, text in texts.items():
        w = [x for x in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()]
        sets[doc] = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group = {d: group[a] if g == group[b] else g for d, g in group.items()}
                    changed = True
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def made_up_texts():
    """Originals with copies that change more and more words, copies of copies, and odd texts."""
    rng = random.Random(2)
    texts = {0: None, 1: "", 2: "one two", 3: "One\ttwo", 4: "word", 5: " \n "}
    for _ in range(8):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([30, 120, 400]))]
        for copy in range(9):
            changed = base[:]
            for _ in range(len(base) * copy // 120):
                changed[rng.randrange(len(base))] = f"n{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(changed)
    return texts


@pytest.mark.parametrize("block", [1_000, 3])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    texts = made_up_texts()
    table = spark.createDataFrame([(d, t, 5, "x") for d, t in texts.items()], "doc_id long, text string, component long, node string")
    found = near_duplicates.group_near_duplicates(table, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(texts, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, "long " * 50_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "3", "None"]
    assert near_duplicates.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_an_id_link_their_groups(spark):
    first, second = "a b c d e f g", "t u v w x y z"
    rows = [(5, first), (5, second), (3, second), (4, first), (9, first), (2, "another text of a few words")]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(2, 2), (3, 3), (4, 3), (5, 3), (5, 3), (9, 3)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(50, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 40)}}
