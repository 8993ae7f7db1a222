from __future__ import annotations

import random
import re
from collections import Counter

from closeline.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plain_collocations(rows, least, top):
    """All phrases counted one by one, scored with whole numbers of any size."""
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        known = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang or "und"] += len(words)
            known.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = set()
    for lang, known in counts.items():
        held = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        inside = {(q[i:j], b) for q, b in held.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q)}
        scored = []
        for p, a in held.items():
            if (p, a) not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (known[p[:k]] * known[p[k:]]), k, known[p[:k]], known[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return found


def made_up_rows():
    """Invented texts of few words, so that phrases repeat, with fixed phrases and odd rows."""
    rng = random.Random(6)
    words = ["der", "the", "Über", "über", "NEW", "York", "a", "b", "日本", "x\x00y", "\x1cz", "\xa0"]
    fixed = ["in the long run we", "new york", "a a a a a a", "per se"]
    rows = []
    for doc in range(300):
        text = "".join(rng.choice([*words, *fixed]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randrange(80)))
        rows.append((doc, text, rng.choice(["en", "de", None]), 1, "x"))
    rows += [rows[5]] * 40 + [(None, None, "en", 1, "x"), (900, "", "fr", 1, "x"), (901, " .,", "fr", 1, "x"), (902, "the " * 30_000, "en", 1, "x")]
    return rows


def test_collocations_are_those_of_plain_counts(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in [(2, 10_000), (20, 15)]:
        found = [tuple(row) for row in collocations.top_collocations(documents, top, least).collect()]
        expected = plain_collocations(rows, least, top)
        assert len(found) == len(expected) > 30
        assert set(found) == expected


def test_pairs_that_share_a_bit_only_cost_time(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PAIR_BITS", 32_768)
    rows = made_up_rows()
    found = collocations.top_collocations(spark.createDataFrame(rows, SCHEMA), 10_000, 5)
    assert {tuple(row) for row in found.collect()} == plain_collocations(rows, 5, 10_000)


def test_an_empty_table(spark):
    found = collocations.top_collocations(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert found.count() == 0
