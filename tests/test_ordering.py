"""Global positions and ranks do not depend on how rows are split."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tierkit.operators.ordering import global_positions, global_rank, top_k_per_group


def _rows(n, seed=7):
    rng = random.Random(seed)
    # Many ties in the first key and one hot cohort holding most rows.
    return [(rng.choice(["L", "L", "L", "R"]), rng.randint(0, 5), f"k{i:04d}", rng.choice([None, 1, 2]))
            for i in range(n)]


def test_positions_match_a_plain_sort_for_any_range_count(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "cohort string, score int, key string, extra int").repartition(5)
    want = {}
    for cohort in ("L", "R"):
        ordered = sorted((r for r in rows if r[0] == cohort), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered, start=1):
            want[(cohort, r[2])] = i
    for n_ranges in (1, 3, 16):
        got = global_positions(df, ["score", "key"], partition_by=["cohort"], n_ranges=n_ranges)
        assert {(r.cohort, r.key): r.position for r in got.collect()} == want


def test_rank_shares_ties_and_skips(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", 1), ("e", 7)], "k string, v int")
    got = {r.k: r.rank for r in global_rank(df, "v", ["k"]).collect()}
    assert got == {"b": 1, "e": 1, "a": 3, "c": 3, "d": 5}


def test_top_k_keeps_ties_when_asked(spark):
    df = spark.createDataFrame([("g", "a", 3), ("g", "b", 3), ("g", "c", 1), ("h", "d", 2)],
                               "g string, k string, v int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 1, ties=True)
                 .select("g", "k", "place").collect())
    assert got == [("g", "a", 1), ("g", "b", 1), ("h", "d", 1)]
