"""Find licence notices with a positional index of their rarest words.

Each notice is indexed by the few words of its key phrase that the fewest documents hold,
with their places. A document looks up the licence words it has, rarest first. Each place
of such a word says where the notice would start, and the starts of a notice's words are
intersected. What is left must hold the key phrase word for word and enough of the whole
wording. A place that lacks one of the indexed words cannot hold the key phrase, so none is
missed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.texts import as_bytes, prepare, read_texts, slices

# Digits, letters and all characters beyond ASCII form words; A-Z are lower-cased.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


# Words by which the index knows a notice.
ANCHORS = 3


@dataclass(frozen=True)
class Notice:
    """A licence's wording. ``key`` must stand in it word for word; of all its words a share of
    at least ``NoticeIndex.min_match`` must match. ``base`` marks wordings to count by place."""

    label: str
    wording: str
    key: str
    base: bool = False


NOTICES = (
    Notice("mit", "under the mit license", "under the mit license", base=True),
    Notice("apache-2", "apache license version 2", "apache license version 2", base=True),
    Notice("cc-by-nc", "cc by nc", "cc by nc", base=True),
    Notice("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
           "to deal in the software without restriction"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies""",
           "distribute this software for any purpose with or without fee"),
    Notice("zlib", """
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions""",
           "alter it and redistribute it freely"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("bsd", """
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution""",
           "redistributions in binary form must reproduce the above copyright notice"),
    Notice("apache-2", """
        you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
           "apache org licenses license 2 0"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation""",
           "under the terms of the gnu general public license"),
    Notice("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "mozilla public license version 2", "mozilla public license version 2"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "subject to the terms of the mozilla public license v 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software released into the public domain"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike"),
    Notice("cc0", "cc0 1 0 universal", "cc0 1 0 universal"),
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class NoticeIndex:
    """Postings from words to the notices that they are rarest in, with each notice's anchors:
    its ``ANCHORS`` rarest key words and their places in the wording."""

    def __init__(self, notices: Iterable[Notice], documents_with: dict[bytes, int], min_match: float = 0.8):
        self.notices = [(notice, words_of(notice.wording.encode())) for notice in notices]
        self.min_match = min_match
        self.anchors: list[list[tuple[bytes, int]]] = []
        self.keys = []
        postings = defaultdict(list)
        for number, (notice, wording) in enumerate(self.notices):
            key = words_of(notice.key.encode())
            start = next(i for i in range(len(wording)) if wording[i:i + len(key)] == key)
            self.keys.append((start, key))
            rarest = sorted(range(len(key)), key=lambda i: (documents_with.get(key[i], 0), key[i], i))[:ANCHORS]
            self.anchors.append([(key[i], start + i) for i in rarest])
            postings[key[rarest[0]]].append(number)
        self.postings = dict(sorted(postings.items(), key=lambda item: (documents_with.get(item[0], 0), item[0])))
        self.vocabulary = {word for anchors in self.anchors for word, _ in anchors}

    def starts(self, places: dict[bytes, list[int]]) -> Iterator[tuple[int, int]]:
        """(notice, place of its first word) wherever all its anchors stand as in its wording."""
        for word, numbers in self.postings.items():
            for number in numbers if word in places else ():
                begins = None
                for anchor, offset in self.anchors[number]:
                    here = {at - offset for at in places.get(anchor, ())}
                    begins = here if begins is None else begins & here
                    if not begins:
                        break
                yield from ((number, begin) for begin in begins)

    def find(self, words: list[bytes]) -> list[tuple[Notice, int, float]]:
        """(notice, first word of its key phrase, share of the wording found)."""
        if self.postings.keys().isdisjoint(words):
            return []
        places = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.vocabulary:
                places[word].append(at)
        found = []
        for number, begin in self.starts(places):
            notice, wording = self.notices[number]
            key_start, key = self.keys[number]
            first = begin + key_start
            if first < 0 or words[first:first + len(key)] != key:
                continue
            same = sum(0 <= begin + i < len(words) and words[begin + i] == w for i, w in enumerate(wording))
            if same >= self.min_match * len(wording):
                found.append((notice, first, same / len(wording)))
        return found


def documents_with_words(texts: DataFrame, words: Iterable[bytes]) -> dict[bytes, int]:
    """In how many texts each of ``words`` stands."""
    wanted = frozenset(words)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches, "text"):
            for text in as_bytes(batch, "text"):
                counts.update(wanted.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    sums = texts.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in sums.collect()}


def scan_licenses(documents: DataFrame, notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """One row for each document with its licence labels and the places of base wordings.

    ``first_word`` and ``last_word`` are the smallest and largest start of a base wording, in
    words from 0, or null. ``score`` is the best share of a wording found. A null text is
    empty. Rows are scanned one by one, so repeated rows and null ids stay.
    """
    prepare(documents.sparkSession)
    notices = tuple(notices)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    vocabulary = {word for notice in notices for word in words_of(notice.key.encode())}
    index = NoticeIndex(notices, documents_with_words(rows, vocabulary))

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = []
            for text in as_bytes(batch, "text"):
                words = words_of(text)
                hits = index.find(words)
                base = [place for notice, place, _ in hits if notice.base]
                found.append((
                    len(words), len(base), min(base, default=None), max(base, default=None),
                    ",".join(sorted({notice.label for notice, _, _ in hits if notice.base})),
                    ",".join(sorted({notice.label for notice, _, _ in hits})),
                    max((share for _, _, share in hits), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            arrays = [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                           "base_labels string, labels string, score double")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(read_texts(spark, folder, "documents"))
