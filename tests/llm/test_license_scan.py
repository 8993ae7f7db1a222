from __future__ import annotations

import re

from closeline.llm.license_scan import NOTICES, scan_licenses, words_of

BASE = {n.label: n.wording for n in NOTICES if n.base}
TEXTS = [
    None, "", "Released under the MIT License.", "under the mit, license under the\nmit LICENSE; under the MIT license",
    "Apache License, Version 2.0 CC BY-NC 4.0", "mit mit the mit license", "cc by nc by nc cc by ncé cc by nc",
    "This work is licensed under the GNU General Public License version 3.", "GNU lesser license", "x " * 40_000 + "CC-BY-NC",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this program",
    *["(c) someone\n" + n.wording + " and more" for n in NOTICES],
    *[" ".join(n.wording.split()[1:-1]) for n in NOTICES],
]


def plain_labels(text):
    """Labels of all notices, trying every place of the text."""
    words = words_of((text or "").encode())
    found = set()
    for notice in NOTICES:
        wording, key = words_of(notice.wording.encode()), words_of(notice.key.encode())
        offset = next(i for i in range(len(wording)) if wording[i:i + len(key)] == key)
        for at in range(len(words)):
            same = sum(0 <= at - offset + i < len(words) and words[at - offset + i] == w for i, w in enumerate(wording))
            if words[at:at + len(key)] == key and same >= 0.8 * len(wording):
                found.add(notice.label)
    return ",".join(sorted(found))


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    joined = " " + " ".join(words) + " "
    places = {label: [joined[:m.start()].count(" ") for m in re.finditer(f"(?= {wording} )", joined)] for label, wording in BASE.items()}
    every = sorted(p for found in places.values() for p in found)
    return len(words), every, ",".join(sorted(label for label, found in places.items() if found))


def test_places_and_labels(spark):
    rows = [(i, text, 1) for i, text in enumerate(TEXTS)] + [(None, TEXTS[2], 1), (2, TEXTS[2], 1)]
    result = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert len(result) == len(rows)
    for row in result:
        n, places, labels = plain_scan(TEXTS[2 if row.doc_id is None else row.doc_id])
        assert (row.n_words, row.n_base, row.base_labels) == (n, len(places), labels)
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert set(labels.split(",")) - {""} <= set(row.labels.split(","))
        if row.n_words < 1000:
            assert row.labels == plain_labels(TEXTS[2 if row.doc_id is None else row.doc_id])
    found = {row.doc_id: row for row in result}
    assert found[7].labels == "gpl-3" and found[7].n_base == 0 and found[7].score == 1
    assert found[10].labels == "mit" and 0.8 <= found[10].score < 1
    assert found[8].labels == "" and found[8].score == 0


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
