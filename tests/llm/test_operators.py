"""Corpus operators on small tables, against brute force where a result is exact.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import textwrap
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierkit.llm import fertility
from tierkit.llm.jaccard import count_sketch, may_link, similar_classes
from tierkit.llm.jobs import vocabulary_path
from tierkit.llm.licences import NOTICES, count_units, scan_licences
from tierkit.llm.markov import Chain, most_frequent, score_texts
from tierkit.llm.mixing import fit_rates, mix, rate_after
from tierkit.llm.packing import optimal_widths, pack, padding
from tierkit.llm.phrases import edit_response, fingerprint
from tierkit.llm.sharding import shard_manifest
from tierkit.llm.toxicity import Entry, LexiconAutomaton, context_score, fit_toxicity, quoted
from tierkit.llm.words import split_words
from tierkit.llm.wrappers import extract_articles

DOCS = "doc_id long, text string, lang string, n_tokens string, shares string, name string"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "vit", "") for c in ("a", "es", "um", "o")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    """Documents with three columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", "a", "b", "c") for i, t in rows], DOCS)


def odd_rows():
    """Copies, near copies, short, blank, empty, null and long texts, a null and a repeated key."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(5, 90)) for _ in range(40)]
    near = []
    for t in texts[:12]:
        for _ in range(3):
            words = t.split()
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    rows = list(enumerate(texts + near + texts[:3] + ["", None, " \n\t", "one", "ONE", "one two", prose(rng, 30_000)]))
    return rows + [(None, texts[0]), rows[4], rows[4]]


def brute_classes(rows):
    sets = []
    for _, t in rows:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    label = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = label[a], label[b]
            label = [new if x == old else x for x in label]
    return Counter((i, len(sets[k]), min((rows[j][0] for j in range(len(rows))
                                          if label[j] == label[k] and rows[j][0] is not None), default=None)
                    if sets[k] else i) for k, (i, _) in enumerate(rows))


def test_similar_classes_equal_brute_force(spark):
    rows = odd_rows()
    got = Counter(tuple(r) for r in similar_classes(table(spark, rows)).collect())
    assert got == brute_classes(rows)


def test_one_of_each_class_stays_where_ids_are_null_or_repeated(spark):
    from corpus_pipeline import drop_copies
    rng = random.Random(12)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(None, a), (None, a + " more"), (None, a), (None, b), (7, c), (7, c + " more"), (7, d), (3, d + " more"), (None, c)]
    got = Counter((r.doc_id, r.text.removesuffix(" more")) for r in drop_copies(spark, table(spark, rows), "").collect())
    assert got == Counter([(None, a), (None, b), (7, c), (3, d)])


def test_words_are_runs_between_ascii_blanks():
    texts = [b"", b"a\x0bb\x0c c", "é x y".encode(), b" \n "]
    words = split_words(texts)
    assert [words.word(i) for i in range(len(words.starts))] == [w for t in texts for w in t.split()]
    assert list(words.bounds) == [0, 0, 3, 5, 5]


def test_shards_move_only_into_the_new_one_and_follow_weights(spark):
    df = spark.range(6_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    weights = {0: 1.0, 1: 2.0, 2: 0.0}
    rows = shard_manifest(df, weights, weights | {3: 1.0}).collect()
    counts = Counter(r.shard for r in rows)
    assert set(counts) == {0, 1} and abs(counts[1] / 6_000 - 2 / 3) < 0.03
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert {r["size"] for r in rows} == {18}


def test_widths_pad_least():
    rng = random.Random(1)
    for _ in range(100):
        lengths = sorted(rng.sample(range(50), rng.randint(1, 8)))
        counts, k = [rng.randint(1, 9) for _ in lengths], rng.randint(1, 4)
        best = min(padding([*cut, lengths[-1]], lengths, counts)
                   for n in range(k) for cut in itertools.combinations(lengths[:-1], min(n, len(lengths) - 1)))
        assert padding(optimal_widths(lengths, counts, k), lengths, counts) == best


def test_batches_keep_every_row_within_the_budget(spark):
    rows = odd_rows()
    got = pack(table(spark, rows), 4, 200).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    for (_, width, _), batch in itertools.groupby(sorted(got, key=lambda r: (r.bucket, r.width, r.batch)),
                                                  lambda r: (r.bucket, r.width, r.batch)):
        n = len(list(batch))
        assert n == 1 or n * width <= 200


def test_automaton_allows_edits_by_length():
    found = LexiconAutomaton([Entry("grumble", False, 1.0), Entry("nix", False, 1.0), Entry("snarl", True, 1.0)])
    assert found.match("grumble") == (0, 0) and found.match("grunble") == (1, 0) and found.match("gumble") == (1, 0)
    assert found.match("grrumble") == (1, 0) and found.match("grxxble") is None
    assert found.match("nix") == (0, 1) and found.match("nax") is None
    assert found.match("snarling") == (0, 2) and found.match("snurling") == (1, 2)


def test_quotation_counts_less_than_address():
    quoted = 'they wrote "grumble" on it'.encode().split()
    told = b"you are a grumble today".split()
    assert context_score(quoted, 2) < context_score(b"what a grumble it is".split(), 2) < context_score(told, 3)


def test_only_the_two_marks_of_one_quotation_quote():
    around = {"it doesn’t help you grumble and it won’t end": False, '"first" then grumble then "last"': False,
              "he wrote “what a grumble it is” today": True, "„das grumble“ steht da": True, "un « grumble » de plus": True,
              "the ‘old grumble’, again": True, '("grumble").': True, '"open grumble without an end': False}
    for text, want in around.items():
        words = text.encode().split()
        assert quoted(words, next(i for i, w in enumerate(words) if b"grumble" in w)) == want, text


def test_matches_equal_edit_distances():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(8)
    entries = [Entry("".join(rng.choice("abc") for _ in range(n)), False, 1.0) for n in (3, 4, 5, 6, 7, 8, 9, 10, 12)]
    found = LexiconAutomaton(entries)
    for _ in range(3_000):
        word = list(rng.choice(entries).text)
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(word) + 1)
            word[i:i + rng.randrange(2)] = rng.choice(("", "a", "b", "c", "d"))
        near = [(distance(e.text, "".join(word)), i) for i, e in enumerate(entries)]
        assert found.match("".join(word)) == min((n for n in near if n[0] <= entries[n[1]].edits), default=None)


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        words = prose(rng, 40).split()
        if bad:
            words[3], words[20] = "grumblewort", "snarlfish"
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    labels.append((None, None))
    docs = table(spark, rows + [(900, ""), (901, None), (902, prose(rng, 30) + " grumblewert snarlfihs")])
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int").filter("doc_id < 300"))
    score = {r[0]: r[1] for r in docs.select("doc_id", model.score(F.col("text"))).collect()}
    assert all((score[i] >= 0.5) == bool(y) for i, y in labels[300:400])
    assert score[900] == score[901] < 0.5 <= score[902]


def test_fingerprints_answer_to_edits(spark):
    rows = [(i, t) for i, t in odd_rows()[:90] if t and len(t) > 200][:20] + [(500, None), (501, "")]
    got = {r.doc_id: r for r in edit_response(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1]):
        t, half = t or "", len(t or "") // 2
        edited = t[:len(t) - half] + (after or "")[:half]
        from hashlib import sha256
        assert got[i].edited_sha256 == sha256(edited.encode()).hexdigest() and got[i].n_chars == len(t)
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    same = table(spark, [(1, "abc abc"), (2, "abc abc")]).select(fingerprint(F.col("text"))).distinct()
    assert same.count() == 1


def test_language_model_base_is_exact_and_model_beats_it(spark):
    rng = random.Random(8)
    halves = [WORDS[:30], WORDS[30:]]
    rows = [(i, " ".join(rng.choice(halves[i % 2]) for _ in range(60))) for i in range(200)] + [(990, None), (991, "new")]
    got = {r.doc_id: r for r in score_texts(table(spark, rows), "doc_id % 5 <> 1 AND doc_id < 900").collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 and i < 900 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(ws)
        assert got[i].n_known == sum(counts[w] > 0 for w in ws) and got[i].train_tokens == total
    held_out = [r for r in got.values() if not r.trained and r.doc_id < 900]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(2)
    start, moves, emits = rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(5), 3).T
    symbols, bounds = np.array([1, 4, 0, 2, 2, 3, 1]), np.array([0, 4, 5, 7])
    got = Chain(start, moves, emits).forward(symbols, bounds)[0]
    for text, lo, hi in zip(got, bounds, bounds[1:]):
        total = 0.0
        for path in itertools.product(range(3), repeat=int(hi - lo)):
            p = start[path[0]] * math.prod(moves[a, b] for a, b in itertools.pairwise(path))
            total += p * math.prod(emits[x, k] for x, k in zip(symbols[lo:hi], path))
        assert abs(text - math.log(total)) < 1e-5


def test_most_frequent_words_break_ties_by_hash(spark):
    counts = spark.range(2_000).select(F.col("id").alias("word"), F.when(F.col("id") < 50, 9).otherwise(1).alias("n"))
    top = most_frequent(counts, 400)
    assert set(range(50)) <= set(top["word"]) and 300 < len(top) < 500
    assert len(most_frequent(counts, 5_000)) == 2_000 and most_frequent(counts.limit(0), 10).empty


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(int(n), [float(p), float(1 - p)]) for n, p in zip(rng.integers(1, 500, 300), rng.random(300))]
    df = spark.createDataFrame(rows, "n_tokens long, shares array<double>")
    steps = fit_rates(df, {0: 0.7, 1: 0.3})
    rates = [r[0] for r in df.select(rate_after(steps, F.col("shares"))).collect()]
    total = sum(n for n, _ in rows)
    assert min(rates) >= 0
    assert sum(r * n * p[0] for r, (n, p) in zip(rates, rows)) / total == pytest.approx(0.7, abs=1e-3)
    assert sum(r * n * p[1] for r, (n, p) in zip(rates, rows)) / total == pytest.approx(0.3, abs=1e-3)


def test_notices_are_found_and_prose_is_not(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 30) + "\n" + prose(rng, 8)) for i in range(60)]
    rows += [(100 + k, f"{prose(rng, 20)}\n\n{n[0]}") for k, n in enumerate(NOTICES.values())] + [(200, None), (201, "")]
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in scan_licences(table(spark, rows)).collect()}
    assert {k: v for k, v in got.items() if v} == {100 + k: [(1, f)] for k, f in enumerate(NOTICES)}


def test_ordinary_text_is_counted_over_all_rows(spark):
    rows = [(i, f"{i} b\nc") for i in range(6000)] + [(7000, None), (7001, " ")]
    # Three words and two pairs of each text.
    assert count_units(table(spark, rows)).sum() == 6000 * 5


def test_wrapped_notices_in_comments_are_found(spark):
    notices = {
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met:",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
               "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
               "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
               "copies of the Software",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
               "(at your option) any later version."}
    rng = random.Random(4)
    rows = [(i, prose(rng, 30) + "\n" + prose(rng, 8)) for i in range(60)]
    want = {}
    for width, mark in itertools.product((50, 72), ("", "# ", " * ", "// ")):
        for family, notice in notices.items():
            want[100 + len(want)] = [(1, family)]
            lines = "\n".join(mark + x for x in textwrap.wrap(notice, width))
            rows.append((99 + len(want), f"{prose(rng, 20)}\n\n{lines}\n\n{prose(rng, 20)}"))
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in scan_licences(table(spark, rows)).collect()}
    assert {k: v for k, v in got.items() if v} == want


def test_notices_are_told_from_their_nearest_relatives(spark):
    notices = {
        "lgpl": "You may copy this library under the terms of the GNU Lesser General Public License, version 3 or later.",
        "agpl": "You may copy this server under the terms of the GNU Affero General Public License, version 3 or later.",
        "gpl": "Our work is licensed under the GNU General Public License, version 3 or later.",
        "epl": "All files here are licensed under the Eclipse Public License, version 2.0 only.",
        "mpl": "All files here are licensed under the Mozilla Public License, version 2.0 only.",
        "apache-2.0": "All files here are licensed under the Apache License, Version 2.0 only.",
        "isc": "The code was released under the ISC License.", "mit": "The code was released under the MIT License.",
        "cc-by": "The photos are licensed under CC BY 4.0.", "cc-by-sa": "The photos are licensed under CC BY-SA 4.0.",
        "cc-by-nd": "The photos are licensed under CC BY-ND 4.0.", "cc0": "The photos are released under CC0 1.0."}
    rng = random.Random(6)
    rows = [(i, prose(rng, 30) + ". " + prose(rng, 8)) for i in range(60)]
    # Each notice ends a long line of prose.
    rows += [(100 + k, f"{prose(rng, 40)}, {prose(rng, 20)}. {notice}") for k, notice in enumerate(notices.values())]
    got = {r.doc_id: [n.family for n in r.notices] for r in scan_licences(table(spark, rows)).collect()}
    assert {k: v for k, v in got.items() if v} == {100 + k: [f] for k, f in enumerate(notices)}


def test_articles_come_without_their_surroundings(spark):
    page = ('<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav><a href="/">Home</a></nav>'
            '<div class="cookie notice">We use cookies</div><article><h1>A &amp; B</h1><p>One <b>bo</b>ld\n word.<p>Two&nbsp;x'
            '<div class="comments"><p>First!</p></div></article><aside>More</aside><footer>End</footer></body></html>')
    plain = "<body><div class=menu><a href=/>Home</a></div><div><p>Just text</p></div></body>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, plain), (4, "x", ""),
            (1, "http://a.example/1", page)]
    got = sorted(tuple(r) for r in extract_articles(spark.createDataFrame(
        rows, "page_id long, url string, html string")).select("page_id", "text", "n_chars").collect())
    assert got == [(1, "A & B One bold word. Two x", 26)] * 2 + [(2, "", 0), (3, "Just text", 9), (4, "", 0)]


def articles(spark, *pages, host="h.example"):
    rows = [(i, f"http://{host}/{i}", p) for i, p in enumerate(pages)]
    got = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_pages_of_one_host_may_differ_in_layout(spark):
    assert articles(spark, "<body><p>Top</p><article><p>New text</p></article></body>",
                    "<body><div class=old><p>Old text</p></div></body>") == ["New text", "Old text"]


def test_names_of_whole_page_elements_reject_nothing(spark):
    text, more = "A long enough story. " * 5, "Somebody answers it at length. " * 9
    assert articles(
        spark, f"<body class='single-post has-sidebar'><article class='post has-comments'><p>{text}</p></article></body>",
        f"<body><div class=with-sidebar><p>{text}</p><div class=comments><p>{more}</p></div></div></body>",
        f"<body><p>{text}</p><div class=comments><p>{more}</p></div></body>") == [text.strip()] * 3


def test_texts_that_repeat_on_all_pages_of_a_host_are_left_out(spark):
    rng = random.Random(9)
    texts = [prose(rng, 30) for _ in range(8)]
    page = "<body><div class=x1>Open daily until nine</div><div class=x2><h2>Part</h2><p>{}</p></div></body>"
    assert articles(spark, *[page.format(t) for t in texts]) == texts
    # Copies of one page do not show what its template is.
    assert articles(spark, *[page.format(texts[0])] * 8) == [f"Open daily until nine Part {texts[0]}"] * 8


def test_links_inside_an_article_stay(spark):
    refs = "<p>Prose</p><ul><li><a href=/1>First source</a></li></ul>"
    menu = "<div class=x1><a href=/>Home</a> <a href=/{0}>Page {0}</a></div>"
    assert articles(spark, f"<body>{menu.format(1)}<article>{refs}</article></body>",
                    f"<body>{menu.format(2)}<div class=x2><p>Some <a href=/>link left open</p><p>More prose</p></div></body>",
                    f"<body>{menu.format(3)}<div class=x2><p>A whole paragraph of prose</p><p><a href=/>Link</a></p></div></body>",
                    ) == ["Prose First source", "Some link left open More prose", "A whole paragraph of prose Link"]


def test_quality_measures_equal_their_definitions(spark):
    from tierkit.llm.fertility import apply_quality_rules
    rows = odd_rows() + [(700, "a b c a b c\nx #$\nx #$\n\n é|<"), (701, "w " * 60)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in apply_quality_rules(table(spark, rows), path).collect())
    want = Counter()
    for i, t in rows:
        words = [w.decode() for w in (t or "").encode().split()]
        threes = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(threes)
        covered = {k + j for k, w in enumerate(threes) if often[w] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.encode().split()]
        want[i, len(words), sum(map(len, words)), sum((t or "").count(c) for c in "#*$%&|<>"),
             len(lines) - len(set(lines)), len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words)] += 1
    assert got == want


def test_copied_texts_set_no_band_and_small_groups_have_one(spark):
    from tierkit.llm.fertility import apply_quality_rules
    rng = random.Random(6)
    common = "the house of water and people with some other small number that they would never find again".split()

    def text(share, n=80):
        return " ".join(rng.choice(common) if rng.random() < share else rng.choice(WORDS) for _ in range(n))

    clean = [text(i / 150) for i in range(150)]
    copied = text(0).split()
    near = [" ".join(copied[:i % 80] + [f"new{i}"] + copied[i % 80 + 1:]) for i in range(300)]
    # Made up: text as a wrong encoding would leave it.
    broken = " ".join("".join(chr(rng.randrange(0x1400, 0x1600)) for _ in range(4)) for _ in range(60))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for copies in [" ".join(copied)] * 300, near:
        rows = [(i, t, "xx") for i, t in enumerate(clean)] + [(1000, t, "xx") for t in copies]
        rows += [(2000, text(0.5, 20_000), "xx"), (2001, text(0.5), "yy"), (3000, broken, "xx"), (3001, broken, "yy")]
        got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), path).collect()
        assert {r.doc_id for r in got if not r.kept} == {3000, 3001}


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert similar_classes(docs).count() == pack(docs, 4, 10).count() == edit_response(docs).count() == 0
    assert score_texts(docs, "true").count() == scan_licences(docs).count() == 0
    assert docs.select(fit_toxicity(docs, labels).score(F.col("text"))).count() == 0
    assert mix(docs, np.zeros((515, 2)), {0: 0.5, 1: 0.5}).count() == 0
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(3)
    ruled_out = 0
    for _ in range(400):
        a = rng.integers(0, 1 << 63, int(rng.integers(1, 3000)), np.uint64)
        b = np.concatenate((a[int(len(a) * rng.uniform(0, 0.3)):], rng.integers(0, 1 << 63, int(rng.integers(0, 300)), np.uint64)))
        common = len(np.intersect1d(a, b))
        linked = 100 * common >= 80 * (len(a) + len(b) - common)
        assert may_link(count_sketch(a), count_sketch(b)) or not linked
        other = rng.integers(0, 1 << 63, len(a), np.uint64)
        ruled_out += not may_link(count_sketch(a), count_sketch(other))
    assert ruled_out > 380


def test_a_full_cache_of_word_tokens_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(fertility, "_CACHE_WORDS", 10)
    vocabulary = fertility.WordTokens(vocabulary_path())
    encoding, encoded = vocabulary.encoding, []
    vocabulary.encoding = SimpleNamespace(encode_ordinary=lambda t: encoded.append(t) or encoding.encode_ordinary(t))
    for i in range(200):
        for word in ("common", f"rare{i}"):
            tokens = np.frombuffer(vocabulary(word.encode()), np.int32)
            assert list(tokens) == encoding.encode_ordinary(f" {word}")
    assert encoded.count(" common") == 1
    assert len(vocabulary.known) + len(vocabulary.earlier) <= 20


def test_measuring_texts_takes_little_memory_beside_them():
    rng = random.Random(3)
    texts = [prose(rng, 300).encode() for _ in range(2_000)]
    vocabulary = fertility.WordTokens(vocabulary_path())
    tracemalloc.start()
    try:
        fertility.measure_texts(texts, vocabulary)
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
