"""Path guides, total gains, smallest teams and access counts against plain statements of the same."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from conftest import assert_same, data_dir
from tierkit.plans import guides, reach, teams
from tierkit.sources.specs import STATS
from tierkit.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, folder):
    d = data_dir(folder)
    assert_same(guides.promotion_guide(spark, d), d, guides.PROMOTION_GUIDE_SQL)
    assert_same(reach.weapon_access_rollup(spark, d), d, reach.WEAPON_ACCESS_ROLLUP_SQL)


def test_total_gains_match_exact_fractions(spark):
    rng = random.Random(6)
    cases = [(n, [rng.choice([0, 20, 35, 50, 100]) for _ in STATS]) for n in (0, 1, 1, 3, 6)] + [(1, [50] * 8)]
    df = spark.createDataFrame([(n, [p / 100 for p in q]) for n, q in cases], "n int, q array<double>")
    got = df.select("n", "q", guides.gain_odds("n", "q").alias("odds")).collect()
    for r in got:
        want = [Fraction(1)]
        for p in r.q * r.n:
            p = Fraction(round(p * 100), 100)
            want = [a * (1 - p) + b * p for a, b in zip([*want, 0], [0, *want])]
        assert len(want) == len(r.odds.probability) == 8 * r.n + 1
        assert all(abs(a - float(b)) < 1e-12 for a, b in zip(r.odds.probability, want))
        assert all(abs(a - float(sum(want[k:]))) < 1e-12 for k, a in enumerate(r.odds.at_least))
    assert got[-1].odds.probability[4] == 70 / 256


def brute_team(n_types, people):
    for size in range(n_types + 1):
        full = [t for t in combinations(people, size) if set().union(*(people[p] for p in t)) == set(range(n_types))]
        if full:
            return size, len(full), set(full)
    return None, 0, None


def test_smallest_teams_equal_a_search_of_all_teams():
    rng = random.Random(5)
    for _ in range(60):
        n_types = rng.randint(0, 5)
        people = {f"c{i}": {t for t in range(n_types) if rng.random() < 0.35} for i in range(rng.randint(0, 9))}
        groups = {}
        for name, types in people.items():
            mask = sum(1 << t for t in types)
            groups[mask] = (groups.get(mask, (0, ""))[0] + 1, name)
        size, count, members = teams.smallest_cover(n_types, groups)
        want_size, want_count, full = brute_team(n_types, people)
        assert (size, count) == (want_size, want_count)
        assert members is None if full is None else tuple(sorted(members)) in {tuple(sorted(t)) for t in full}


def test_route_teams_bring_every_weapon_type(spark):
    d = data_dir("odd")
    types = {r[0] for r in read_table(spark, d, "weapon_types").select("weapon_type").collect()}
    brought = read_table(spark, d, "starting_stats").join(read_table(spark, d, "class_weapons"), "class_name").collect()
    rows = teams.smallest_full_team(spark, d).collect()
    assert [r.route for r in rows] == ["dawn", "dusk", "twilight"]
    for r in rows:
        on_route = [b for b in brought if b[f"in_{r.route}"]]
        if r.members is None:
            assert not types <= {b.weapon_type for b in on_route} and r.n_teams == 0
        else:
            assert len(set(r.members)) == r.team_size and r.n_teams > 0
            assert types <= {b.weapon_type for b in on_route if b.char_id in r.members}
