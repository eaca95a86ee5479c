"""Licences that texts carry, found by the rarest words of licence notices.

The index holds each notice's rarest words with their places in the notice, the rarity being
counted over all documents. Where such a word stands in a text, it proposes a place for the
notice; other words of the notice are then compared at their places relative to it, and the
notice counts if it agrees in enough of its weight and its mandatory phrases stand in full.
A notice puts in just as many words as it takes for no sufficient place to lack them all.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.inputs import read_documents, whole_texts
from pawprint.llm.plain_words import word_runs


class Notice(NamedTuple):
    """A licence's label, words that announce it, and the phrases among them that may not be missing."""

    label: str
    text: str
    phrases: tuple[str, ...]


# Phrases that name a licence by themselves and count at every place where they stand in full.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Opening or deciding sentences of common licences, and the lines by which files refer to them.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction", ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Notice("mit", "SPDX-License-Identifier: MIT", ("license identifier mit",)),
    Notice("mit", "This project is licensed under the terms of the MIT license", ("the terms of the mit license",)),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("for any purpose with or without fee is hereby granted",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("bsd", "Licensed under the BSD 3-Clause License", ("bsd 3 clause",)),
    Notice("bsd", "Licensed under the BSD 2-Clause License", ("bsd 2 clause",)),
    Notice("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", ("apache org licenses license 2 0",)),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2.0", ("license identifier apache 2 0",)),
    Notice("gpl-3", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Notice("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", ("gnu general public license", "version 3 of the license")),
    Notice("gpl-3", "SPDX-License-Identifier: GPL-3.0", ("license identifier gpl 3 0",)),
    Notice("gpl-2", "This work is licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    Notice("gpl-2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License", ("gnu general public license", "version 2 of the license")),
    Notice("gpl-2", "SPDX-License-Identifier: GPL-2.0", ("license identifier gpl 2 0",)),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", ("gnu lesser general public license",)),
    Notice("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", ("gnu affero general public license",)),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2 0",)),
    Notice("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", ("eclipse public license 2 0",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software released into the public domain",)),
    Notice("cc0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide", ("copyright and related and neighboring rights", "to the public domain")),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4 0",)),
    Notice("cc-by", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ("creative commons attribution sharealike",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ("creative commons attribution noncommercial",)),
)

# Share of a notice's weight that has to agree at a place.
LEAST_SHARE = 0.7

PLACES = "doc_id long, n_words long, places array<struct<label: string, start: long, length: int, share: double, named: boolean>>"


def _words(text: str) -> list[bytes]:
    return [w for _, _, run in word_runs(text.encode()) for w in run]


class NoticeIndex:
    """Rare words of notices with their places, for finding the notices in texts."""

    def __init__(self, phrases: dict[str, str], notices: Sequence[Notice], holders: dict[bytes, int], documents: int):
        """``holders`` counts the documents that hold each word."""
        self._notices = [(label, _words(text), [_words(text)], True) for text, label in phrases.items()]
        self._notices += [(n.label, _words(n.text), list(map(_words, n.phrases)), False) for n in notices]
        self._weight = {w: math.log((documents + 1) / (holders.get(w, 0) + 0.5)) for _, words, _, _ in self._notices for w in words}
        self._postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.longest = max((len(words) for _, words, _, _ in self._notices), default=0)
        for number, (_, words, _, named) in enumerate(self._notices):
            weights = [self._weight[w] for w in words]
            left, needed = sum(weights), (1 if named else LEAST_SHARE) * sum(weights)
            for place in sorted(range(len(words)), key=lambda k: (-weights[k], words[k], k)):
                self._postings[words[place]].append((number, place))
                left -= weights[place]
                if left < needed * (1 - 1e-9):
                    break

    def _share(self, number: int, start: int, words: list[bytes]) -> float:
        """How much of a notice agrees with ``words`` from ``start`` on; 0 without its mandatory phrases."""
        _, notice, phrases, named = self._notices[number]
        held = [0 <= start + k < len(words) and words[start + k] == w for k, w in enumerate(notice)]
        for phrase in phrases:
            places = [k for k in range(len(notice) - len(phrase) + 1) if notice[k : k + len(phrase)] == phrase]
            if not any(all(held[k : k + len(phrase)]) for k in places):
                return 0.0
        weights = [self._weight[w] for w in notice]
        return 1.0 if all(held) else sum(x for x, h in zip(weights, held) if h) / sum(weights)

    def find(self, text: bytes) -> tuple[int, list[dict]]:
        """The number of words in a text, and the places of notices, in order."""
        count, best = 0, {}
        for first, repeated, words in word_runs(text, self.longest):
            count += len(words) - repeated
            if self._postings.keys().isdisjoint(words):
                continue
            proposed = {(n, k - place) for k, w in enumerate(words) if w in self._postings for n, place in self._postings[w]}
            for number, start in proposed:
                share = self._share(number, start, words)
                if share >= LEAST_SHARE:
                    best[first + start, number] = max(share, best.get((first + start, number), 0.0))
        found = []
        for (start, number), share in sorted(best.items()):
            label, notice, _, named = self._notices[number]
            found.append({"label": label, "start": start, "length": len(notice), "share": share, "named": named})
        return count, found


def _word_holders(texts: DataFrame, vocabulary: frozenset[bytes]) -> tuple[dict[bytes, int], int]:
    """How many texts hold each word of the vocabulary, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders: Counter[bytes] = Counter()
        for batch in batches:
            holders[b""] += batch.num_rows
            for text in batch.column("text"):
                held: set[bytes] = set()
                for _, _, words in word_runs(text.as_py()):
                    held |= vocabulary.intersection(words)
                holders.update(held)
        yield pa.RecordBatch.from_arrays([pa.array(list(holders), pa.binary()), pa.array(list(holders.values()), pa.int64())], ["word", "n"])

    counted = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # One row for each word of the notices.
    found = {bytes(row["word"]): row["n"] for row in counted.collect()}
    return found, found.pop(b"", 0)


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` of every document.

    A place has the licence's ``label``, the number of its first word (from 0; negative if the
    text begins within the notice), the notice's ``length`` in words, the ``share`` of its weight
    that agrees, and whether it is one of ``phrases`` (``named``), which always agree in full.

    A null or empty text has no words and no places. Rows without a ``doc_id`` are left out,
    repeated rows are each searched, and other columns of ``docs`` are ignored.
    """
    texts = whole_texts(docs).select("doc_id", F.col("text").cast("binary").alias("text"))
    vocabulary = frozenset(w for text in [*phrases, *(n.text for n in notices)] for w in _words(text))
    index = NoticeIndex(phrases, notices, *_word_holders(texts, vocabulary))
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int32()), ("share", pa.float64()), ("named", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.find(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([p for _, p in found], kind)],
                ["doc_id", "n_words", "places"],
            )

    return texts.mapInArrow(find, PLACES)


def summarize_notices(found: DataFrame) -> DataFrame:
    """One row per document: how often and where licences are named, and all labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are those of the phrases that
    name a licence; ``labels`` takes in the notices too. ``score`` is the largest share that
    agrees at a place, 0 without one.
    """
    named = F.filter("places", lambda p: p["named"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p["start"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named or announced in all stored documents."""
    return summarize_notices(find_notices(read_documents(spark, source_dir)))
