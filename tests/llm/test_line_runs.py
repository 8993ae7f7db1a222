from __future__ import annotations

import random

from closeline.llm.line_runs import remove_repeated_runs


def plain_dedup(texts, min_words):
    """Delete a line if any run of enough words around it occurs earlier, trying every run."""
    seen, result = set(), {}
    for doc, text in sorted(texts.items()):
        lines = text.split("\n")
        held = [i for i, line in enumerate(lines) if line.strip()]
        dead = set()
        for a in range(len(held)):
            for b in range(a + 1, len(held) + 1):
                run = tuple(lines[i].strip() for i in held[a:b])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        dead.update(held[a:b])
                    seen.add(run)
        result[doc] = "\n".join(line for i, line in enumerate(lines) if i not in dead)
    return result


def test_equals_trying_every_run(spark):
    rng = random.Random(5)
    lines = ["a b c", "d e", "f", "", "g h i j k l", "m n o p q r s t", "  ", "u v"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(0, 9))) for i in range(60)}
    table = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], "doc_id long, text string, runs long, first string")
    for min_words in (1, 5, 8, 12):
        result = remove_repeated_runs(table, min_words)
        assert result.columns == table.columns
        assert {r.doc_id: r.text for r in result.collect()} == plain_dedup(texts, min_words), min_words


def test_odd_rows(spark):
    run = "\n".join(["one two three four five six seven eight"] * 5)
    long = "\n".join(f"line {i} of a very long text" for i in range(20_000))
    rows = [(1, None), (2, ""), (3, run), (3, run), (None, run + "\nown"), (4, "own\n" + run), (5, long), (6, long + "\nlast")]
    result = remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {}
    for row in result:
        found.setdefault(row.doc_id, []).append(row.text)
    first = found[3][0]
    assert found[1] == [None] and found[2] == [""] and found[3] == [first] * 2 and first in run and first
    assert found[None] == ["own"] and found[4] == ["own"]
    assert found[5] == [long] and found[6] == ["last"]
    assert remove_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
