from __future__ import annotations

import re

from closeline.llm.quality_rules import Measured, judge_quality, order_rules, too_short

GOOD = " ".join(f"word{i % 97}x{i}" for i in range(80))
TEXTS = [
    None, "", " \n\t ", "short text", GOOD, "spam " * 200, "one two three\n" * 30, GOOD + "\n" + GOOD,
    " ".join(f"### {i} $$$" for i in range(60)), "é " * 60, "a b c a b c d", "x" * 50_000, "a\u00a0b c\u2003d",
]


def plain_counts(text):
    """The counts as their definitions read, window by window."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), dup, len(repeated))


def plain_verdict(text):
    """Whether a text is kept, from the plain counts and the rules' definitions."""
    n, chars, symbols, dup, repeats = plain_counts(text)
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    letters = sum(not w.isascii() or bool(re.search("[A-Za-z]", w)) for w in words)
    return (n >= 50 and 2 * repeats <= n and 2 <= chars / n <= 20 and symbols <= n / 4
            and dup <= len(text.split("\n")) / 2 and letters >= n / 2 and len(set(words)) >= min(n, 1000) / 20)


def test_counts_and_verdicts(spark):
    rows = [(i, text, True) for i, text in enumerate(TEXTS)] + [(None, GOOD, True), (4, GOOD, True)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept boolean")
    result = judge_quality(documents, with_counts=True).collect()
    assert len(result) == len(rows)
    for row in result:
        text = GOOD if row.doc_id is None else TEXTS[row.doc_id]
        n, chars, symbols, dup, repeats = plain_counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n, chars, symbols, dup, repeats)
        assert row.base_failed == (n < 50 or 100 * repeats > 50 * n)
        assert row.kept == plain_verdict(text or "")
    kept = {row.doc_id for row in result if row.kept}
    assert {None, 4} <= kept and 8 not in kept
    assert sorted(judge_quality(documents).collect(), key=str) == sorted(((row.doc_id, row.kept) for row in result), key=str)


def test_rules_run_by_rejections_per_cost(spark):
    def never(doc):
        return False

    def always(doc):
        return True

    def slowly(doc):
        return sum(range(100_000)) > 0

    texts = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert order_rules(texts, [never, slowly, always]) == [always, slowly, never]
    assert order_rules(texts.limit(0), [never, always]) == [never, always]


def test_counts_are_made_on_first_use():
    doc = Measured("a b c")
    assert too_short(doc) and "n_repeat_words" not in vars(doc)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
