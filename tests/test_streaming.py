"""Streaming jobs on small ballot files built by the test, including a restart."""

from __future__ import annotations

import datetime as dt

from conftest import spark_rows
from tierkit.streaming import ballots as streams

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 10, 12, 0, tzinfo=UTC)
SCHEMA = ("ballot_id long, voter_id long, char_id string, game string, "
          "cast_at timestamp, received_at timestamp, channel string")


def _ballot(i, voter, who, minutes, delay_minutes=1, game="G"):
    cast = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    received = (cast or T0) + dt.timedelta(minutes=delay_minutes)
    return (i, voter, who, game, cast, received, "web")


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _votes(spark):
    return spark.createDataFrame([(1, "a", "G", 10), (2, "b", "G", 5)],
                                 "ranking int, char_id string, game string, votes int")


def test_ingest_survives_restart_without_repeats(spark, scratch):
    src, table, cp = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    first = [_ballot(1, 7, "a", 0), _ballot(2, 7, "b", 5), _ballot(2, 7, "b", 5)]
    # A repeat of ballot 1 arrives after the restart, with odd rows: unknown
    # entry, no cast time, null voter.
    second = [_ballot(1, 7, "a", 0), _ballot(3, None, "zz", 10), _ballot(4, 8, "a", None)]
    _write(spark, first, src)
    streams.ingest_ballots(spark, src, table, cp, files_per_batch=1)
    _write(spark, second, src)
    got = streams.ingest_ballots(spark, src, table, cp, files_per_batch=1)
    assert sorted(r.ballot_id for r in got.collect()) == [1, 2, 3, 4]


def test_tally_counts_each_ballot_once_across_batches(spark, scratch):
    src, table, cp = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    _write(spark, [_ballot(1, 7, "a", 0), _ballot(2, 7, "a", 5), _ballot(3, None, "a", 6)], src)
    streams.tally_stream(spark, src, _votes(spark), table, cp, files_per_batch=1)
    # Repeats of ballots 1 and 2, a ballot cast before the round, a late arrival that still counts.
    _write(spark, [_ballot(1, 7, "a", 0), _ballot(2, 7, "a", 5),
                   (9, 8, "b", "G", dt.datetime(2026, 3, 1, tzinfo=UTC), T0, "app"),
                   _ballot(10, 8, "b", 30, delay_minutes=3 * 24 * 60)], src)
    got = spark_rows(streams.tally_stream(spark, src, _votes(spark), table, cp, files_per_batch=1))
    assert got == [("a", "G", 3, 1), ("b", "G", 1, 1)]


def test_hourly_stream_drops_ballots_over_an_hour_late(spark, scratch):
    src, table, cp = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    _write(spark, [_ballot(1, 7, "a", 0), _ballot(2, 7, "a", 10, delay_minutes=61),
                   _ballot(3, 7, "b", 70), _ballot(3, 7, "b", 70)], src)
    _write(spark, [_ballot(4, 7, "a", 300), _ballot(5, 7, "zz", 600)], src)
    got = spark_rows(streams.hourly_counts_stream(spark, src, _votes(spark), f"{table}", cp,
                                                  files_per_batch=1))
    hour = T0.replace(tzinfo=None)
    assert got == [("G", hour, 1), ("G", hour + dt.timedelta(hours=1), 1),
                   ("G", hour + dt.timedelta(hours=5), 1)]


def test_hourly_stream_counts_the_last_hours_of_a_log(spark, scratch):
    src, table, cp = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    _write(spark, [_ballot(1, 7, "a", 0), _ballot(2, 8, "a", 5), _ballot(3, 7, "b", 70), _ballot(4, 9, "b", 75)], src)
    got = spark_rows(streams.hourly_counts_stream(spark, src, _votes(spark), table, cp))
    hour = T0.replace(tzinfo=None)
    assert got == [("G", hour, 2), ("G", hour + dt.timedelta(hours=1), 2)]


def test_hourly_stream_survives_a_fast_client_clock_and_a_restart(spark, scratch):
    src, table, cp = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    ahead = (1, 7, "a", "G", T0 + dt.timedelta(days=5), T0, "web")
    _write(spark, [ahead, _ballot(2, 7, "a", 10)], src)
    streams.hourly_counts_stream(spark, src, _votes(spark), table, cp)
    _write(spark, [_ballot(2, 7, "a", 10), _ballot(3, 7, "a", 20), _ballot(4, 7, "b", 130)], src)
    got = spark_rows(streams.hourly_counts_stream(spark, src, _votes(spark), table, cp))
    hour = T0.replace(tzinfo=None)
    assert got == [("G", hour, 2), ("G", hour + dt.timedelta(hours=2), 1), ("G", hour + dt.timedelta(days=5), 1)]


def test_pairing_follows_the_live_tally_through_restarts(spark, scratch):
    src, store, cp = f"{scratch}/in", f"{scratch}/store", f"{scratch}/cp"
    votes = spark.createDataFrame([(i, c, "G", 0) for i, c in enumerate("abcxy")], "ranking int, char_id string, game string, votes int")
    cohorts = spark.createDataFrame([(c, "G", "left" if c in "abc" else "right") for c in "abcxy"],
                                    "char_id string, game string, cohort string")

    def pairs():
        rows = streams.pairing_stream(spark, src, votes, cohorts, store, cp, files_per_batch=1).orderBy("position").collect()
        return [(r.left_char_id, r.left_ballots, r.right_char_id, r.right_ballots) for r in rows]

    _write(spark, [_ballot(1, 7, "b", 0), _ballot(2, 7, "y", 1), _ballot(2, 7, "y", 1)], src)
    assert pairs() == [("b", 1, "y", 1), ("a", 0, "x", 0), ("c", 0, None, None)]
    _write(spark, [_ballot(1, 7, "b", 0), _ballot(3, 8, "c", 5), _ballot(4, 8, "c", 5), _ballot(5, 8, "zz", 5)], src)
    _write(spark, [_ballot(6, None, "x", 9), _ballot(7, 1, "x", 9, delay_minutes=9000), _ballot(8, 1, "a", None)], src)
    assert pairs() == [("c", 2, "x", 2), ("b", 1, "y", 1), ("a", 0, None, None)]
    # The checkpoint is lost after a batch was published: the batch is read again and adds nothing.
    cp = f"{scratch}/cp2"
    assert pairs() == [("c", 2, "x", 2), ("b", 1, "y", 1), ("a", 0, None, None)]
