from __future__ import annotations

import random

from closeline.llm.decontaminate import (
    ItemFinder,
    edit_distance_within,
    find_items,
    normal,
    own_parts,
    remove_contaminated,
)


def plain_distance(item, text):
    """Least edit distance of ``item`` to any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        item = "".join(rng.choices("ab c", k=rng.randrange(1, 12)))
        text = "".join(rng.choices("ab c", k=rng.randrange(0, 25)))
        assert edit_distance_within(item, text) == plain_distance(item, text), (item, text)


ITEMS = [(1, "What is the boiling point of water at sea level in degrees Celsius?"),
         (2, "Ñandú quickly jumped over the lazy sleeping dogs near Bilbao harbour."), (2, None), (None, ""), (4, "yes"),
         (5, "What is the boiling point of water at sea level in degrees Celsius?")]


def test_finds_changed_items_as_brute_force_does(spark):
    rng = random.Random(1)
    docs = [(0, None), (1, ""), (2, "nothing here"), (None, "x " * 30_000 + ITEMS[0][1].upper())]
    for i in range(3, 60):
        text = list(ITEMS[i % 2][1])
        for _ in range(rng.randrange(0, 7)):
            text[rng.randrange(len(text))] = rng.choice(["", "z", "zz"])
        docs.append((i, "before\n" + "".join(text).replace(" ", "  \n") + " after"))
    docs.append(docs[-1])
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = []
    for doc, text in docs:
        for item, wanted in ITEMS:
            wanted, held = normal(wanted), normal(text)
            if len(wanted) > 10 and (errors := plain_distance(wanted, held[-200:])) <= int(0.05 * len(wanted)):
                expected.append((doc, item, errors))
    for per_scan in (100, 2):
        found = [tuple(r) for r in find_items(table, bench, items_per_scan=per_scan).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
        kept = remove_contaminated(table, bench, items_per_scan=per_scan)
        assert kept.columns == table.columns
        bad = {doc for doc, _, _ in expected}
        assert sorted((str(r.doc_id) for r in kept.collect())) == sorted(str(d) for d, _ in docs if d not in bad)


def test_items_that_open_and_end_alike():
    rng = random.Random(8)
    opening, ending = "which of the following statements is the best answer to this question: ", " choose only one of them."
    items = {i: opening[:rng.randrange(60, 72)] + "".join(rng.choices("abcdefgh ", k=90)).strip() + ending for i in range(400)}
    items = {key: normal(text) for key, text in items.items()}
    parts = own_parts(items, 0.05)
    finder = ItemFinder(items, 0.05, parts)
    assert len(parts) == 400 and finder.find(opening * 20 + ending) == {}
    # No piece of the wording they share is looked for.
    assert not list(finder.automaton.iter(opening * 2 + ending))
    for number in range(0, 400, 7):
        text = list(items[number])
        for _ in range(rng.randrange(0, 12)):
            text[rng.randrange(len(text))] = rng.choice(["", "z", "zz"])
        text = opening + "".join(text) + ending
        errors = plain_distance(items[number], text)
        assert finder.find(text) == ({number: errors} if errors <= int(0.05 * len(items[number])) else {})


def test_items_without_spaces_and_short_items(spark):
    items = {1: "水在海平面的沸点是多少摄氏度，为什么？", 2: "น้ำเดือดที่อุณหภูมิกี่องศาเซลเซียส", 3: "Mount Everest", 4: "北京", 5: "international space station"}
    docs = {1: f"问题：{items[1]}答案", 2: f"ถาม{items[2]}ตอบ", 3: "On mount\nEverest.", 4: "我住在北京市", 5: "mount everests",
            6: "amount everest", 7: "mount everes", 8: "an international spce station", 9: "Everests, then Mount Everest"}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0), (8, 5, 1), (9, 3, 0)]
    assert sorted(map(tuple, find_items(table, bench).collect())) == expected
    assert sorted(row.doc_id for row in remove_contaminated(table, bench).collect()) == [3, 4, 5, 6, 7, 8, 9]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, bench).count() == 0
    assert remove_contaminated(spark.createDataFrame([(1, "a")], "doc_id long, text string"), bench).count() == 1


def test_batches_without_a_hit_between_others(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        texts = ["nothing", ITEMS[1][1], None, "nothing", ITEMS[1][1]]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        bench = spark.createDataFrame([ITEMS[1]], "item_id int, text string")
        found = find_items(docs, bench)
        assert sorted(map(tuple, found.collect())) == [(1, 2, 0), (4, 2, 0)]
        assert found.schema["item_id"].dataType == bench.schema["item_id"].dataType
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
