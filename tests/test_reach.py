"""Reach jobs against their reference SQL, and on small hand-built rows."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from conftest import assert_same, data_dir
from pyspark.sql import functions as F

from tierkit.operators.reach import connected_components, one_hop_reach, transitive_reach
from tierkit.plans import reach

CASES = [
    ("class_reach", reach.CLASS_REACH_SQL),
    ("weapon_coverage", reach.WEAPON_COVERAGE_SQL),
    ("class_reach_counts", reach.CLASS_REACH_COUNTS_SQL),
    ("weapon_rank_reach", reach.WEAPON_RANK_REACH_SQL),
    ("weapon_coverage_by_route", reach.WEAPON_COVERAGE_BY_ROUTE_SQL),
    ("class_reach_closure", reach.CLASS_REACH_CLOSURE_SQL),
    ("class_line_components", reach.CLASS_LINE_COMPONENTS_SQL),
    ("class_pair_overlap", reach.CLASS_PAIR_OVERLAP_SQL),
    ("gender_eligible_reach", reach.GENDER_ELIGIBLE_REACH_SQL),
    ("class_weapon_coverage_by_gender", reach.CLASS_WEAPON_COVERAGE_BY_GENDER_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same(getattr(reach, name)(spark, d), d, sql)


def test_one_hop_worked_example(spark):
    members = spark.createDataFrame(
        [("e1", "A"), ("e1", "B"), ("e2", "B"), ("e3", "C"), ("e3", "C")], "char_id string, class_name string")
    edges = spark.createDataFrame(
        [("A", "X"), ("B", "X"), ("B", "Y")], "base_class string, promoted_class string")
    got = sorted(tuple(r) for r in one_hop_reach(members, edges).collect())
    assert got == [("e1", "A"), ("e1", "B"), ("e1", "X"), ("e1", "Y"),
                   ("e2", "B"), ("e2", "X"), ("e2", "Y"), ("e3", "C")]


def test_closure_follows_chains_and_cycles(spark):
    members = spark.createDataFrame([("e1", "A"), ("e2", "Q")], "char_id string, class_name string")
    edges = spark.createDataFrame(
        [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C")], "base_class string, promoted_class string")
    got = sorted(tuple(r) for r in transitive_reach(members, edges).collect())
    assert got == [("e1", "A", 0), ("e1", "B", 1), ("e1", "C", 1), ("e2", "Q", 0)]


def test_components_of_a_path_and_an_island(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdez"], "node string")
    links = spark.createDataFrame([("e", "d"), ("d", "c"), ("b", "a")], "a string, b string")
    got = sorted(tuple(r) for r in connected_components(nodes, links).collect())
    assert got == [("a", "a"), ("b", "a"), ("c", "c"), ("d", "c"), ("e", "c"), ("z", "z")]


def test_team_odds_are_exact(spark):
    d = data_dir("sf0.001")
    users = {(r.route, r.weapon_type): r.n_characters for r in reach.weapon_coverage_by_route(spark, d).collect()}
    got = reach.route_team_weapon_odds(spark, d).collect()
    assert len(got) == 16 * len(users)
    for r in got:
        n, m, k = r.n_characters, users[r.route, r.weapon_type], r.team_size
        teams, able = math.comb(n, k), math.comb(n, k) - math.comb(n - m, k)
        fits = teams < 10 ** 38
        assert r.n_users == m and r.n_teams == (teams if fits else None) and r.n_able_teams == (able if fits else None)
        assert (r.chance is None) if k > n else math.isclose(r.chance, able / teams, rel_tol=1e-9)


def test_component_rounds_over_few_links_store_one_file_each(spark):
    nodes = spark.range(40).withColumnRenamed("id", "node")
    links = spark.range(39).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    earlier = set(root.glob("rdd-*"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.component for r in connected_components(nodes, links).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(len(list(d.glob("part-*"))) for d in set(root.glob("rdd-*")) - earlier)
    assert got == {0}
    # The links themselves are stored once, before their number is known.
    assert len(files) > 2 and files[:-1] == [1] * (len(files) - 1)
