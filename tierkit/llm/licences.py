"""Licence notices in texts: a passage classifier, confirmed against templates.

Lines are cut into clauses. A passage is one clause or several neighbours without
a blank line between, since notices are wrapped, set in comments, or end a long
line of prose. Each licence family has its own chances of single words and word
pairs, from public notices; ordinary text has those counted over the whole corpus.
A passage's family is the one that makes its words likeliest. It counts when the
passage is likely enough to be a notice at all, and when no other family has a
template more like it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.llm.learning import sigmoid
from tierkit.llm.words import chunks, mix, split_words

# Short public notices of common licence families.
NOTICES = {
    "agpl": ("Licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation."),
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    "bsd": ("Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
                                           "International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                                                 "Attribution-NonCommercial 4.0 International License."),
    "cc-by-nd": ("Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons "
                                                 "Attribution-NoDerivatives 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                                                 "Attribution-ShareAlike 4.0 International License."),
    "cc0": ("Released under CC0 1.0.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work."),
    "epl": ("Licensed under the Eclipse Public License, version 2.0.",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation."),
    "isc": ("Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted."),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation."),
    "mit": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    "mpl": ("Licensed under the Mozilla Public License, version 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License."),
}
FAMILIES = tuple(NOTICES)
BUCKETS = 1 << 14
# Share of a notice's words that are expected to differ from the templates.
OWN_WORDS = 0.3
MIN_LIKENESS = 0.6
# Chance that a passage is a notice before its words are seen. Ordinary text makes
# a passage look more than 1 / PRIOR times likelier as a notice at most this often.
PRIOR = 0.001
# From each clause on, passages end with the clause that completes so many words.
PASSAGE_WORDS = (1, 8, 16, 24, 32, 48)
# Blanks and comment marks around a line.
_MARKS = b" \t\r\v\f/*#;%-<!>|"
_CLAUSE_END = r"(?<=[.,;:!?])\s+"
_PUNCTUATION = b".,;:!?()\"'"


def _bare(text: bytes) -> bytes:
    return text.lower().translate(None, _PUNCTUATION)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _units(paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word pairs of each paragraph, and the paragraph of each hash."""
    words = split_words([_bare(p) for p in paragraphs])
    of = words.text_of_word()
    pair = of[1:] == of[:-1]
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[pair]
    return np.concatenate((words.hashes, pairs)), np.concatenate((of, of[1:][pair]))


def count_units(texts: DataFrame) -> np.ndarray:
    """How many words and word pairs of all rows of ``texts`` fall to each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(BUCKETS, np.int64)
        for b in batches:
            for _, chunk in chunks(list(b["text"])):
                n += np.bincount(_buckets(_units(chunk)[0]), minlength=BUCKETS)
        held = np.flatnonzero(n)
        yield pd.DataFrame({"bucket": held, "n": n[held]})

    found = (texts.select(F.col("text").cast("binary")).mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def family_weights(counts: np.ndarray) -> np.ndarray:
    """How much likelier each family makes a word or pair of each bucket than ordinary text does, as a logarithm.

    A word and the pair it is in tell much the same, so each counts half.
    """
    ordinary = (counts + 1) / (counts.sum() + BUCKETS)
    families = np.zeros((BUCKETS, len(FAMILIES)))
    for k, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            units = _buckets(_units([notice.encode()])[0])
            families[:, k] += np.bincount(units, minlength=BUCKETS) / len(units) / len(NOTICES[family])
    return np.log((1 - OWN_WORDS) * families / ordinary[:, None] + OWN_WORDS) / 2


def _passages(lines: list[bytes], paragraphs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First clause, end clause and family scores of every passage; ``paragraphs`` has each clause's paragraph, in order.

    A passage's score is the sum of the weights of its words and pairs, taken from sums up to each word.
    """
    words = split_words([_bare(x) for x in lines])
    of, bounds = paragraphs[words.text_of_word()], words.bounds
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
    none = np.zeros((1, weights.shape[1]))
    singles = np.concatenate((none, np.cumsum(weights[_buckets(words.hashes)], axis=0)))
    doubles = np.concatenate((none, np.cumsum(
        weights[_buckets(pairs)] * (of[1:] == of[:-1])[:, None], axis=0)))
    last = np.searchsorted(paragraphs, paragraphs, "right")
    firsts, ends, before = [], [], np.arange(len(lines))
    for size in PASSAGE_WORDS:
        end = np.minimum(np.searchsorted(bounds, bounds[:-1] + size), last)
        new = np.flatnonzero(end > before)
        firsts.append(new)
        ends.append(end[new])
        before = end
    first, end = np.concatenate(firsts), np.concatenate(ends)
    a, b = bounds[first], bounds[end]
    return first, end, singles[b] - singles[a] + doubles[np.maximum(b - 1, a)] - doubles[a]


def notice_probability(scores: np.ndarray) -> float:
    """The chance that a passage with these family scores is a notice of any family."""
    odds = np.logaddexp.reduce(scores) - np.log(len(scores)) + np.log(PRIOR / (1 - PRIOR))
    return float(sigmoid(odds))


@lru_cache
def _templates(family: str) -> list[frozenset[int]]:
    return [frozenset(_units([n.encode()])[0].tolist()) for n in NOTICES[family]]


def template_likeness(passage: bytes, family: str) -> float:
    """The largest share of a template's words and pairs that the passage holds."""
    own = set(_units([passage])[0].tolist())
    return max(len(own & t) / len(t) for t in _templates(family))


def nearest_family(passage: bytes, family: str) -> float:
    """The passage's likeness to ``family``, or 0 when a template of another family is more like it."""
    likeness = {f: template_likeness(passage, f) for f in FAMILIES}
    return likeness[family] if likeness[family] == max(likeness.values()) else 0.0


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_paragraphs, notices) of every row; each notice is (paragraph, family, probability, likeness).

    Paragraphs are lines with a word, counted from 0; a notice over several lines
    has the number of its first. Of passages that overlap, the one most like a
    template counts, or else the shortest. A text that is null,
    empty or without notices has an empty list. What ordinary text looks like
    is counted over all rows first.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    weights = family_weights(count_units(texts))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple[bytes, str], float] = {}
        clause_end = re.compile(_CLAUSE_END.encode())
        for b in batches:
            sizes: list[int] = []
            found: list[list[tuple]] = []
            for _, chunk in chunks(list(b["text"])):
                lines, places, paragraphs, paragraph = [], [], [], 0
                for text in chunk:
                    n = 0
                    paragraph += 1
                    for line in text.split(b"\n"):
                        bare = line.strip(_MARKS)
                        if bare:
                            clauses = clause_end.split(bare)
                            lines += clauses
                            places += [(len(found), n)] * len(clauses)
                            paragraphs += [paragraph] * len(clauses)
                        else:
                            paragraph += 1
                        n += bool(bare or line.split())
                    sizes.append(n)
                    found.append([])
                if not lines:
                    continue
                first, end, scores = _passages(lines, np.array(paragraphs), weights)
                hits = []
                # The mean over the families reaches the bound only where the largest does.
                for c in np.flatnonzero(scores.max(axis=1) >= np.log((1 - PRIOR) / PRIOR)):
                    probability = notice_probability(scores[c])
                    if probability < 0.5:
                        continue
                    passage, family = b" ".join(lines[first[c]:end[c]]), FAMILIES[int(scores[c].argmax())]
                    if (passage, family) not in known:
                        if len(known) > 50_000:
                            known.clear()
                        known[passage, family] = nearest_family(passage, family)
                    if known[passage, family] >= MIN_LIKENESS:
                        hits.append((-known[passage, family], len(passage), int(first[c]), int(end[c]), family,
                                     probability))
                taken = np.zeros(len(lines), bool)
                for likeness, _, i, j, family, probability in sorted(hits):
                    if not taken[i:j].any():
                        taken[i:j] = True
                        row, n = places[i]
                        found[row].append((n, family, probability, -likeness))
            yield pd.DataFrame({"id": b["id"], "n_paragraphs": sizes, "notices": [sorted(f) for f in found]})

    kind = texts.schema["id"].dataType.simpleString()
    notice = "array<struct<paragraph: int, family: string, probability: double, likeness: double>>"
    return texts.mapInPandas(scan, f"id {kind}, n_paragraphs long, notices {notice}").withColumnRenamed("id", key)
