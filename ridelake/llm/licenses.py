"""Find licence notices and licence names in documents.

Licence notices are short known texts. Their words form a positional index:
for every word, the notices and positions at which it stands. A document's
licence words of the highest inverse document frequency are looked up there,
which gives the place where a whole notice would have to start. At that place
all words of the notice are compared by position, and the notice counts only
if its mandatory phrase stands there in full and enough of the rest does.

Licence names ("mit license") are notices of two or three words that must
stand in full; every place of theirs is found.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrow import map_blocks
from ridelake.llm.words import ALPHANUMERIC, Words, hash_words, split_words

#: Licence names, searched at every place.
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Label, text of a notice, and the phrase that it must contain.
NOTICES = (
    ("mit", "Released under the MIT License", "mit license"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "permission is hereby granted free of charge",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "except in compliance with the license",
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
        "gnu general public license",
    ),
    (
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "gnu lesser general public license",
    ),
    (
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "gnu affero general public license",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "redistribution and use in source and binary forms",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "permission to use copy modify",
    ),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    (
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "creative commons attribution 4 0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
)

#: Words of a notice that are looked up, those of the highest IDF first.
LOOKED_UP = 4
#: Least IDF-weighted share of a notice's words that must stand in place.
LEAST_SHARE = 0.6
#: Score of a document that has a licence's name but no notice.
NAME_SCORE = 0.5

SCHEMA = (
    "doc long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def _words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text.lower())


@dataclass
class Template:
    label: str
    hashes: np.ndarray
    key: slice
    is_name: bool


def _templates() -> list[Template]:
    out = []
    for label, text, key in [*((k, v, v) for k, v in NAMES.items()), *NOTICES]:
        words, phrase = _words(text), _words(key)
        at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        out.append(Template(label, hash_words(words), slice(at, at + len(phrase)), text == key))
    return out


class LicenseIndex:
    """Positional index over the notices, weighted by inverse document frequencies."""

    def __init__(self, documents: int = 0, frequencies: dict[int, int] | None = None) -> None:
        self.templates = _templates()
        self.vocabulary = np.unique(np.concatenate([t.hashes for t in self.templates]))
        counts = np.zeros(len(self.vocabulary))
        for word, n in (frequencies or {}).items():
            counts[word] = n
        self.idf = np.log((documents + 1) / (counts + 1)) + 1e-3
        self.weights, postings = [], []
        for k, template in enumerate(self.templates):
            ids = np.searchsorted(self.vocabulary, template.hashes)
            self.weights.append(self.idf[ids] / self.idf[ids].sum())
            rarest = sorted(set(ids.tolist()), key=lambda w: (-self.idf[w], w))[: 1 if template.is_name else LOOKED_UP]
            postings += [(w, k, q) for q, w in enumerate(ids.tolist()) if w in rarest]
        self.postings = np.array(sorted(postings), dtype=np.int64)
        self.posted = np.searchsorted(self.postings[:, 0], np.arange(len(self.vocabulary) + 1))

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of licence words, and which words they are."""
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        places = np.flatnonzero(self.vocabulary[ids] == hashes)
        return places, ids[places]

    def find(self, words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each template: the texts that have it, its first word's place there, and the share of it found."""
        places, ids = self.lookup(words.hashes)
        texts = np.searchsorted(words.first, places, side="right") - 1
        times = self.posted[ids + 1] - self.posted[ids]
        which = np.repeat(np.arange(len(places)), times)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + self.posted[ids][which]
        kind, position = self.postings[rows, 1], self.postings[rows, 2]
        found = []
        for k, template in enumerate(self.templates):
            mine = kind == k
            pairs = np.unique(np.stack([texts[which[mine]], places[which[mine]] - position[mine]]), axis=1)
            text, start = pairs
            at = start[:, None] + np.arange(len(template.hashes))
            inside = (at >= words.first[text][:, None]) & (at < words.first[text + 1][:, None])
            same = inside & (words.hashes[np.where(inside, at, 0)] == template.hashes)
            share = same @ self.weights[k]
            good = same[:, template.key].all(axis=1) & (share >= (1 - 1e-9 if template.is_name else LEAST_SHARE))
            found.append((text[good], start[good], np.minimum(share[good], 1.0)))
        return found

    def report(self, ids: pa.Array, texts: pa.Array) -> dict:
        """The columns of ``scan_licenses`` for a block of texts."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        n = len(texts)
        count, score = np.zeros(n, dtype=np.int64), np.zeros(n)
        first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        named: list[set[str]] = [set() for _ in range(n)]
        labels: list[set[str]] = [set() for _ in range(n)]
        if len(words.hashes):
            for template, (text, start, share) in zip(self.templates, self.find(words), strict=True):
                for t in np.unique(text).tolist():
                    labels[t].add(template.label)
                    if template.is_name:
                        named[t].add(template.label)
                if template.is_name:
                    np.add.at(count, text, 1)
                    np.minimum.at(first, text, start - words.first[text])
                    np.maximum.at(last, text, start - words.first[text])
                np.maximum.at(score, text, NAME_SCORE if template.is_name else share)
        none = count == 0
        return {
            "doc": ids,
            "n_words": np.diff(words.first),
            "n_base": count,
            "first_word": pa.array(first, mask=none),
            "last_word": pa.array(last, mask=none),
            "base_labels": [",".join(sorted(x)) for x in named],
            "labels": [",".join(sorted(x)) for x in labels],
            "score": np.round(score, 6),
        }


def licence_word_frequencies(documents: DataFrame, text: str = "text") -> tuple[int, dict[int, int]]:
    """The number of documents, and how many of them have each word of the notices.

    One row per word of the notices reaches the driver, whatever the input.
    """
    index = LicenseIndex()

    def count(block: pa.RecordBatch) -> dict:
        words = split_words(block.column(0), ALPHANUMERIC, lower=True)
        places, ids = index.lookup(words.hashes) if len(words.hashes) else (np.zeros(0, int), np.zeros(0, int))
        texts = np.searchsorted(words.first, places, side="right") - 1
        seen = np.unique(texts * len(index.vocabulary) + ids) % len(index.vocabulary)
        counts = np.append(np.bincount(seen, minlength=len(index.vocabulary)), len(block))
        return {"word": np.arange(-1, len(counts) - 1)[np.r_[1 : len(counts), 0]], "n": counts}

    rows = map_blocks(documents.select(text), text, count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    counts = {word: n for word, n in rows}
    return counts.pop(-1, 0), counts


def scan_licenses(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence names and notices of every document, one row per input row.

    Columns: the id under its own name; ``n_words``; ``n_base``, the places of
    licence names, with ``first_word`` and ``last_word`` the smallest and
    largest word number at which one starts (NULL without any);
    ``base_labels`` of the names and ``labels`` of names and notices, sorted
    and comma-joined; ``score``, the largest IDF-weighted share of a notice
    found, or 0.5 for a name alone. A NULL or empty text has no words and
    score 0. Repeated rows are reported each; other columns are ignored.
    """
    index = LicenseIndex(*licence_word_frequencies(documents, text))
    rows = documents.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    out = map_blocks(rows, "text", lambda b: index.report(b.column(0), b.column(1)), SCHEMA)
    return out.withColumnRenamed("doc", doc)
