"""Ballot-log jobs against their reference SQL, and bounds for the estimates."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same, data_dir, duck, spark_rows
from tierkit.operators import ballots as rules
from tierkit.operators.ballots import counted_ballots
from tierkit.plans import ballots

CASES = [
    ("ballot_tally", ballots.BALLOT_TALLY_SQL),
    ("hourly_ballot_counts", ballots.HOURLY_BALLOT_COUNTS_SQL),
    ("daily_sliding_counts", ballots.DAILY_SLIDING_COUNTS_SQL),
    ("voter_sessions", ballots.VOTER_SESSIONS_SQL),
    ("approx_top_entries", ballots.APPROX_TOP_ENTRIES_SQL),
    ("channel_mix", ballots.CHANNEL_MIX_SQL),
    ("live_standings", ballots.LIVE_STANDINGS_SQL),
    ("rank_movement", ballots.RANK_MOVEMENT_SQL),
    ("top_voters", ballots.TOP_VOTERS_SQL),
    ("duplicate_ballot_report", ballots.DUPLICATE_BALLOT_REPORT_SQL),
    ("late_ballot_report", ballots.LATE_BALLOT_REPORT_SQL),
    ("ballot_quarantine", ballots.BALLOT_QUARANTINE_SQL),
    ("voter_entry_loyalty", ballots.VOTER_ENTRY_LOYALTY_SQL),
    ("daily_poll_leaders", ballots.DAILY_POLL_LEADERS_SQL),
    ("ballot_name_repair", ballots.BALLOT_NAME_REPAIR_SQL),
    ("lead_by_chance", ballots.LEAD_BY_CHANCE_SQL),
    ("publish_poll_round", ballots.PUBLISH_POLL_ROUND_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same(getattr(ballots, name)(spark, d), d, sql)


def test_distinct_voter_estimate_within_five_percent(spark):
    d = data_dir("sf0.01")
    got = {r.game: r for r in ballots.approx_distinct_voters(spark, d).collect()}
    exact = duck(d).execute(f"WITH {ballots.COUNTED_CTE} SELECT game, count(*), count(DISTINCT voter_id) "
                            "FROM counted GROUP BY game").fetchall()
    assert len(exact) == len(got)
    for game, n, voters in exact:
        assert got[game].n_ballots == n
        assert abs(got[game].voters_estimate - voters) <= 0.05 * voters


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 5, 10, 0)
    rows = [(1, t0, "a", "G"), (1, t0 + dt.timedelta(minutes=30), "b", "G"),
            (1, t0 + dt.timedelta(minutes=30), "a", "G"), (1, t0 + dt.timedelta(minutes=61), "a", "G"),
            (1, t0 + dt.timedelta(minutes=200), "a", "G"), (2, t0, "a", "G")]
    df = spark.createDataFrame(rows, "voter_id long, cast_at timestamp, char_id string, game string")
    for bucket in (60, 3600, 86400):
        got = spark_rows(ballots.sessions(df, bucket_seconds=bucket))
        # 30 minutes apart continues a session; 31 minutes apart starts a new one.
        assert got == [(1, t0, t0 + dt.timedelta(minutes=30), 3, 2),
                       (1, t0 + dt.timedelta(minutes=61), t0 + dt.timedelta(minutes=61), 1, 1),
                       (1, t0 + dt.timedelta(minutes=200), t0 + dt.timedelta(minutes=200), 1, 1),
                       (2, t0, t0, 1, 1)], bucket


def test_quarantine_splits_every_row_once(spark, scratch):
    d = data_dir("odd")
    raw = spark.read.parquet(f"{d}/poll_ballots.parquet")
    votes = spark.read.parquet(f"{d}/poll_votes.parquet")
    countable_path, quarantine_path = ballots.split_ballots(raw, votes, scratch)
    countable = spark.read.parquet(countable_path)
    quarantine = spark.read.parquet(quarantine_path)
    assert countable.count() + quarantine.count() == raw.count()
    assert countable.select("ballot_id").distinct().count() == countable.count()
    counted = counted_ballots(raw, votes)
    assert spark_rows(countable) == spark_rows(counted.select(*countable.columns))


def test_tasks_follow_the_number_of_ballots(spark, monkeypatch):
    monkeypatch.setattr(rules, "BALLOTS_PER_TASK", 20, raising=False)
    monkeypatch.setattr(rules, "BROADCAST_ROW_LIMIT", 0, raising=False)
    entries = spark.range(50).selectExpr("concat('c', id) AS char_id", "'G' AS game")
    log = spark.range(2000).selectExpr("id % 1500 AS ballot_id", "concat('c', id % 1500 % 60) AS char_id", "'G' AS game",
                                       "timestamp '2026-03-05 10:00:00' AS cast_at")
    counted = counted_ballots(log, entries, ["char_id"])
    assert counted.rdd.getNumPartitions() == 100
    assert sorted(map(tuple, counted.collect())) == [(i, f"c{i % 60}") for i in range(1500) if i % 60 < 50]
