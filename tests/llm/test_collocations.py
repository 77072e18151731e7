"""Collocations against a plain recount. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tierkit.llm.collocations import QuotientFilter, mine_phrases, permute, word_ids

COLUMNS = "doc_id long, text string, lang string, words string, id string, n string"


def recount(rows, least, longest=4, top=2000, percent=80):
    """The same phrases from plain counts of every run of words."""
    found = []
    for lang in sorted({r[2] or "und" for r in rows}):
        f = Counter()
        for _, text, of, *_ in rows:
            if (of or "und") != lang:
                continue
            lowered = (text or "").encode().lower().decode()
            for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
                words = tuple(re.findall(r"[^\x20\x09]+", piece))
                f.update(words[i:i + k] for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        total = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {}
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i:i + k]] = max(covered.get(p[i:i + k], 0), a)
        scored = []
        for p, a in often.items():
            if 100 * covered.get(p, 0) >= percent * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return found


def mined(df):
    return sorted(tuple(r) for r in df.collect())


def made_up_rows(rng, n):
    vocabulary = [f"w{i}" for i in range(25)] + ["Ärger", "ärger", "x.y", "A"]
    texts = []
    for _ in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.5:
            words[len(words) // 2:0] = ["fixed", "phrase", "of", "five", "words"]
        texts.append("".join(w + rng.choice([" ", "  ", "\t", " ", " ", ", ", "\n"]) for w in words))
    rows = [(i, t, rng.choice(["xx", "xx", "yy", None, "und"]), "a", "b", "c") for i, t in enumerate(texts)]
    return rows + [(None, None, "xx", "a", "b", "c"), (7, "", "zz", "a", "b", "c"), rows[0], rows[0],
                   (8, "long word " * 5000, "long", "a", "b", "c"), (9, "Again again AGAIN " * 20, "yy", "a", "b", "c")]


def test_phrases_equal_a_recount(spark):
    rows = made_up_rows(random.Random(2), 120)
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    for least, top in ((3, 2000), (6, 7)):
        assert mined(mine_phrases(docs, least=least, top=top)) == sorted(recount(rows, least, top=top))


def test_empty_table_gives_no_phrases(spark):
    assert mined(mine_phrases(spark.createDataFrame([], COLUMNS))) == []


def test_filters_keep_every_entry_through_packing_and_merging():
    rng = np.random.default_rng(4)
    for width, n in ((1, 900), (2, 5000), (4, 3)):
        phrases = rng.integers(0, 1 << 63, (width, n // 3 + 1), np.uint64)[:, rng.integers(0, n // 3 + 1, n)]
        want = Counter(map(tuple, phrases.T.tolist()))
        parts = [QuotientFilter(permute(phrases[:, i::3])) for i in range(3)]
        rows = [QuotientFilter.unpacked(width, 5, row) for part in parts for row in part.packed(5)]
        whole = QuotientFilter.merged(rows)
        assert dict(zip(map(tuple, permute(whole.entries).T.tolist()), whole.counts.tolist())) == want


def test_entries_with_equal_first_numbers_stay_apart():
    entries = np.array([[5, 5, 5, 1], [2, 1, 2, 9]], np.uint64)
    held = QuotientFilter(entries)
    assert held.entries.T.tolist() == [[1, 9], [5, 1], [5, 2]] and held.counts.tolist() == [1, 1, 2]


def test_each_salt_gives_other_ids():
    at = np.array([0, 4]), np.array([3, 7])
    first, second = (word_ids(b"one two", *at, salt) for salt in (0, 1))
    assert not set(first.tolist()) & set(second.tolist())
