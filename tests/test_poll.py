"""Published-poll jobs against their reference SQL, plus worked examples."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same, data_dir, duck
from tierkit.plans import poll

CASES = [
    ("cohort_positions", poll.COHORT_POSITIONS_SQL),
    ("poll_pairing", poll.POLL_PAIRING_SQL),
    ("poll_pairing_by_game", poll.POLL_PAIRING_BY_GAME_SQL),
    ("poll_standings_top_k", poll.POLL_STANDINGS_TOP_K_SQL),
    ("name_collisions", poll.NAME_COLLISIONS_SQL),
    ("cohort_flag_audit", poll.COHORT_FLAG_AUDIT_SQL),
    ("ranking_vote_disagreements", poll.RANKING_VOTE_DISAGREEMENTS_SQL),
    ("poll_vote_totals_by_game", poll.POLL_VOTE_TOTALS_BY_GAME_SQL),
    ("game_pair_counts", poll.GAME_PAIR_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same(getattr(poll, name)(spark, d), d, sql)


def test_pairing_worked_example(spark, tmp_path):
    # Made-up entries in rank order: a left, b right, c both, d left, e neither, f left.
    votes = spark.createDataFrame(
        [(i + 1, n, "G", 100 - i) for i, n in enumerate("abcdef")],
        "ranking int, char_id string, game string, votes int")
    flags = spark.createDataFrame(
        [("a", "G", True, False), ("b", "G", False, True), ("c", "G", True, True),
         ("d", "G", True, False), ("e", "G", False, False), ("f", "G", True, False)],
        "char_id string, game string, is_male boolean, is_female boolean")
    votes.write.parquet(str(tmp_path / "poll_votes.parquet"))
    flags.write.parquet(str(tmp_path / "poll_flags.parquet"))
    got = sorted(tuple(r) for r in poll.poll_pairing(spark, str(tmp_path)).collect())
    assert got == [(1, "a", "G", "b", "G"), (2, "d", "G", None, None), (3, "f", "G", None, None)]


def test_vote_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    got = {r.game: r for r in poll.approx_vote_quantiles(spark, d).collect()}
    con = duck(d)
    rows = con.execute("SELECT game, list_sort(list(votes)) FROM (SELECT DISTINCT char_id, game, votes "
                       "FROM poll_votes WHERE votes IS NOT NULL) GROUP BY game").fetchall()
    assert len(rows) == len(got)
    for game, values in rows:
        n = len(values)
        assert got[game].n_entries == n
        for q, est in ((0.5, got[game].votes_p50), (0.9, got[game].votes_p90)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(values) if v == est]
            assert ok and min(abs(p - target) for p in ok) <= 0.01 * n


def test_totals_when_every_vote_is_missing(spark, tmp_path):
    # Made-up standings whose votes are all null: shares are null, not an error.
    spark.createDataFrame([(1, "a", "G", None), (2, "b", "H", None)],
                          "ranking int, char_id string, game string, votes int") \
        .write.parquet(str(tmp_path / "poll_votes.parquet"))
    got = sorted(tuple(r) for r in poll.poll_vote_totals_by_game(spark, str(tmp_path)).collect())
    assert got == [("G", 1, 0, 1, None, None), ("H", 1, 0, 1, None, None)]
