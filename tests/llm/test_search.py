"""Ranked search against plain scoring of every text. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tierkit.llm.search import search

DOCS = "doc_id long, text string, key string, item string, score string, rank string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def score_all(docs, items, k):
    """Every text scored for every item by the stated formula."""
    held = [(d, Counter(terms(t))) for d, t, *_ in docs]
    n_texts = sum(bool(c) for _, c in held)
    n_terms = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for name, text in set(items):
        scored = []
        for d, c in held:
            m = 75 + 25 * sum(c.values()) * n_texts // max(n_terms, 1)
            s = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1)))
                    * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if s > 0:
                scored.append((-s, d is None, d))
        scored.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(name, i + 1, d, -s) for i, (s, _, d) in enumerate(scored[:k])]
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x) for x in r))


def made_up(rng):
    vocabulary = [f"t{i}" for i in range(60)] + ["Größe", "größe", "x-y", "it's", "42", "A"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 50))) for _ in range(700)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, texts[3]) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, texts[5]), docs[9], docs[9], (2003, "t1 t2 " * 40_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 25)))) for i in range(25)]
    items += [(90, texts[3]), (91, None), (92, ""), (93, "nowhere"), (94, "t1 T1 t1"), (0, "t5 t6"), items[1]]
    return [(*d, "a", "b", "c", "d") for d in docs], items


def test_ranks_equal_a_full_scoring(spark):
    docs, items = made_up(random.Random(8))
    found = search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert ordered(found.collect()) == ordered(score_all(docs, items, 20))


def test_blocks_of_queries_give_the_same_ranks(spark, monkeypatch):
    docs, items = made_up(random.Random(9))
    monkeypatch.setattr("tierkit.llm.search.QUERY_BYTES", 1500)
    found = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert ordered(found.collect()) == ordered(score_all(docs, items, 3))


def test_empty_tables_find_nothing(spark):
    docs, items = made_up(random.Random(1))
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
