"""Jobs over the raw ballot log of the current poll round.

Counting rules live in ``tierkit.operators.ballots``: one row per ballot_id,
a published entry, a cast time inside the round. Every job here starts from
those counted ballots, or from the raw log where it audits delivery itself.
"""

from __future__ import annotations

import datetime as dt
from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierkit.operators.ballots import (BALLOT_COLUMNS, ENTRY, ROUND_CLOSES, ballot_reasons, counted_ballots,
                                       in_round, known_entries, normalise_channel, one_per_ballot, spelling)
from tierkit.functions.probability import log_upper_tail
from tierkit.functions.time import hour_start
from tierkit.operators.joins import bounded_broadcast
from tierkit.operators.ordering import global_positions, global_rank, top_k_per_group
from tierkit.session import work_dir
from tierkit.sources.csv_io import write_csv
from tierkit.sources.store import replace_table
from tierkit.sources.tables import read_table

HOUR_SECONDS = 3600


def _counted(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return counted_ballots(read_table(spark, data_dir, "poll_ballots"),
                           read_table(spark, data_dir, "poll_votes"), list(columns))


def tally(counted: DataFrame) -> DataFrame:
    """(char_id, game, n_ballots, n_voters) per entry with counted ballots."""
    return counted.groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("n_ballots"),
                                       F.count_distinct("voter_id").alias("n_voters"))


def ballot_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ballots and distinct voters of each entry."""
    return tally(_counted(spark, data_dir, "char_id", "game", "voter_id"))


def hourly_ballot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ballots and voters per game and hour of casting."""
    return (_counted(spark, data_dir, "game", "cast_at", "voter_id")
            .groupBy("game", hour_start(F.col("cast_at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_ballots"),
                 F.count_distinct("voter_id").alias("n_voters")))


def daily_sliding_counts(spark: SparkSession, data_dir: str, width_hours: int = 24) -> DataFrame:
    """Counted ballots per game in windows of ``width_hours`` sliding by one hour.

    Ballots are first counted per game and hour; each hourly count then
    joins the ``width_hours`` windows that contain it. The fan-out works on
    hourly counts, never on single ballots.
    """
    hourly = (_counted(spark, data_dir, "game", "cast_at")
              .groupBy("game", hour_start(F.col("cast_at")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    back = F.explode(F.sequence(F.lit(0), F.lit(width_hours - 1))).alias("back")
    spread = hourly.select("game", "hour_start", "n", back).select(
        "game", "n",
        F.timestamp_seconds(F.unix_seconds("hour_start") - F.col("back") * HOUR_SECONDS)
        .alias("window_start"))
    return (spread.groupBy("game", "window_start").agg(F.sum("n").alias("n_ballots"))
            .select("game", "window_start",
                    F.timestamp_seconds(F.unix_seconds("window_start") + width_hours * HOUR_SECONDS)
                    .alias("window_end"),
                    F.col("n_ballots").cast("bigint")))


def sessions(ballots: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Sessions of each voter: runs of ballots at most ``gap_seconds`` apart.

    A voter's ballots are cut into time buckets so that no window holds more
    than one voter-bucket of rows, however many ballots one voter casts. The
    last cast time of the voter's previous bucket links the buckets, and the
    count of session starts in earlier buckets numbers sessions across them.
    """
    micros = F.unix_micros("cast_at")
    b = ballots.select("voter_id", "cast_at", "char_id", "game",
                       (micros - F.pmod(micros, F.lit(bucket_seconds * 1_000_000))).alias("bucket"))
    by_voter = Window.partitionBy("voter_id").orderBy("bucket")
    buckets = (b.groupBy("voter_id", "bucket").agg(F.max("cast_at").alias("last_cast"))
               .withColumn("prev_last", F.lag("last_cast").over(by_voter)))
    in_bucket = Window.partitionBy("voter_id", "bucket").orderBy("cast_at")
    prev = F.coalesce(F.lag("cast_at").over(in_bucket), F.col("prev_last"))
    gap = F.unix_micros("cast_at") - F.unix_micros(F.col("_prev"))
    flagged = (b.join(buckets.select("voter_id", "bucket", "prev_last"), ["voter_id", "bucket"])
               .withColumn("_prev", prev)
               .withColumn("_start", F.when(F.col("_prev").isNull() | (gap > gap_seconds * 1_000_000), 1)
                           .otherwise(0))
               # Range frame: ballots cast at the same instant share a number.
               .withColumn("_local", F.sum("_start").over(in_bucket)))
    starts = (flagged.groupBy("voter_id", "bucket").agg(F.sum("_start").alias("_starts"))
              .withColumn("_before", F.coalesce(
                  F.sum("_starts").over(by_voter.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    numbered = (flagged.join(starts.select("voter_id", "bucket", "_before"), ["voter_id", "bucket"])
                .withColumn("session_no", F.col("_before") + F.col("_local")))
    return (numbered.groupBy("voter_id", "session_no")
            .agg(F.min("cast_at").alias("session_start"), F.max("cast_at").alias("session_end"),
                 F.count(F.lit(1)).alias("n_ballots"),
                 F.count_distinct("char_id", "game").alias("n_entries"))
            .select("voter_id", "session_start", "session_end", "n_ballots", "n_entries"))


def voter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each voter's counted ballots grouped into sessions split by 30 idle minutes."""
    return sessions(_counted(spark, data_dir, "voter_id", "cast_at", "char_id", "game")
                    .filter(F.col("voter_id").isNotNull()))


def approx_distinct_voters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Counted ballots and an estimate of distinct voters per game (HyperLogLog++)."""
    return (_counted(spark, data_dir, "game", "voter_id").groupBy("game")
            .agg(F.count(F.lit(1)).alias("n_ballots"),
                 F.approx_count_distinct("voter_id", rsd).cast("double").alias("voters_estimate")))


def approx_top_entries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k entries with most counted ballots.

    Counting per entry is a map-side combined aggregation whose output is one
    row per entry, and the top k are taken per partition before merging, so
    exact counts cost no more than a sketch here and carry no error.
    """
    counts = _counted(spark, data_dir, *ENTRY).groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("n_estimate"))
    top = counts.orderBy(F.col("n_estimate").desc(), "char_id", "game").limit(k)
    place = F.row_number().over(Window.orderBy(F.col("n_estimate").desc(), "char_id", "game"))
    return top.select(place.cast("int").alias("place"), "char_id", "game", "n_estimate")


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ballots per game and normalised channel, with the channel's share of the game."""
    per = (_counted(spark, data_dir, "game", "channel")
           .groupBy("game", normalise_channel(F.col("channel")).alias("channel"))
           .agg(F.count(F.lit(1)).alias("n_ballots")))
    return per.withColumn("share", F.try_divide(F.col("n_ballots"), F.sum("n_ballots").over(
        Window.partitionBy("game"))).cast("double"))


def live_standings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top k entries of each game by counted ballots; ties share a rank."""
    t = tally(_counted(spark, data_dir, "char_id", "game", "voter_id"))
    ranked = top_k_per_group(t, ["game"], [F.col("n_ballots").desc()], k, out="rank", ties=True)
    return ranked.select("game", F.col("rank").cast("int"), "char_id", "n_ballots")


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published ranking against the rank by counted ballots over the whole poll."""
    votes = read_table(spark, data_dir, "poll_votes")
    published = votes.groupBy(*ENTRY).agg(F.first("ranking").alias("published_ranking"))
    counts = (counted_ballots(read_table(spark, data_dir, "poll_ballots"), votes, ENTRY)
              .groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("n_ballots")))
    joined = (published.join(counts, ENTRY, "left")
              .withColumn("n_ballots", F.coalesce(F.col("n_ballots"), F.lit(0)).cast("bigint")))
    ranked = global_rank(joined, "n_ballots", ["char_id", "game"], out="new_rank")
    return ranked.select("char_id", "game", "published_ranking", "n_ballots",
                         F.col("new_rank").cast("bigint"),
                         (F.col("published_ranking") - F.col("new_rank")).cast("bigint").alias("change"))


def top_voters(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k voters with the most counted ballots."""
    per = (_counted(spark, data_dir, "voter_id", "char_id", "game").filter(F.col("voter_id").isNotNull())
           .groupBy("voter_id").agg(F.count(F.lit(1)).alias("n_ballots"),
                                    F.count_distinct("char_id", "game").alias("n_entries")))
    top = per.orderBy(F.col("n_ballots").desc(), "voter_id").limit(k)
    position = F.row_number().over(Window.orderBy(F.col("n_ballots").desc(), "voter_id"))
    return top.select(position.cast("int").alias("position"), "voter_id", "n_ballots", "n_entries")


def voter_entry_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each voter's most-chosen entry and its share of the voter's counted ballots."""
    per = (_counted(spark, data_dir, "voter_id", *ENTRY).filter(F.col("voter_id").isNotNull())
           .groupBy("voter_id", *ENTRY).agg(F.count(F.lit(1)).alias("n")))
    top = F.min(F.struct((-F.col("n")).alias("less"), *ENTRY))
    return (per.groupBy("voter_id").agg(F.sum("n").alias("n_ballots"), F.count(F.lit(1)).alias("n_entries"),
                                        top.alias("top"))
            .select("voter_id", "n_ballots", "n_entries", F.col("top.char_id").alias("top_char_id"),
                    F.col("top.game").alias("top_game"), (-F.col("top.less")).alias("n_top"),
                    (-F.col("top.less") / F.col("n_ballots")).alias("share")))


def daily_poll_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading entry of each game on each day of the round, its margin, and changes of the lead.

    Ballots are counted per entry and day; an entry's running total holds
    until the day of its next ballot, so an entry never has more rows than
    the round has days.
    """
    last = F.lit((ROUND_CLOSES - dt.timedelta(seconds=1)).date())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("cast_at") / 86400).cast("int"))
    entry_days = Window.partitionBy("game", "char_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(entry_days), 1), last)
    totals = (_counted(spark, data_dir, *ENTRY, "cast_at")
              .groupBy("game", "char_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
              .select("game", "char_id", F.sum("n").over(entry_days).alias("n"), "day", until.alias("until"))
              .select("game", "char_id", "n", F.explode(F.sequence("day", "until")).alias("day")))
    first_two = top_k_per_group(totals, ["game", "day"], [F.col("n").desc(), F.col("char_id")], 2, out="place")
    leads = F.col("place") == 1
    leaders = first_two.groupBy("game", "day").agg(
        F.max(F.when(leads, F.col("char_id"))).alias("char_id"), F.max("n").alias("n_ballots"),
        (F.max("n") - F.coalesce(F.max(F.when(~leads, F.col("n"))), F.lit(0))).alias("margin"))
    before = F.lag("char_id").over(Window.partitionBy("game").orderBy("day"))
    return leaders.withColumn("lead_changed", F.coalesce(before != F.col("char_id"), F.lit(False)))


def alike_entries(names: DataFrame, entries: DataFrame) -> DataFrame:
    """``names`` with ``n_matches``, the entries that differ only in case or outer spaces, and ``entry`` if it is one."""
    alike = [spelling(F.col(c)).alias(f"_{c}") for c in ENTRY]
    meant = entries.groupBy(*alike).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*ENTRY)).alias("_entry"))
    return (names.select("*", *alike).join(meant, [f"_{c}" for c in ENTRY], "left")
            .select(*names.columns, F.coalesce("n", F.lit(0)).alias("n_matches"),
                    F.when(F.col("n") == 1, F.col("_entry")).alias("entry")))


def ballot_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown entry names of ballots, with the entry that differs only in case or outer spaces.

    Names are counted before they are looked up. A name like several entries,
    or like none, stays unresolved.
    """
    entries = known_entries(read_table(spark, data_dir, "poll_votes"))
    lost = (read_table(spark, data_dir, "poll_ballots").select("ballot_id", *ENTRY).distinct()
            .groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("n_ballots"))
            .join(entries, ENTRY, "left_anti"))
    return alike_entries(lost, entries).select(*ENTRY, "n_ballots", "n_matches", F.col("entry.char_id").alias("entry_char_id"),
                                               F.col("entry.game").alias("entry_game"))


def publish_poll_round(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next published standings from the raw ballot log, misspelt entry names repaired.

    Stores the standings as a table and as CSV, and the ballots that don't count
    with the reason: 'unknown_entry', 'no_cast_time' or 'outside_window'. Names are
    looked up once each, not once a ballot.
    """
    out = out_dir or work_dir(spark, "poll-round")
    entries = known_entries(read_table(spark, data_dir, "poll_votes"))
    ballots = read_table(spark, data_dir, "poll_ballots").select(*BALLOT_COLUMNS)
    names = ballots.select(*ENTRY).distinct()
    exact = names.join(entries, ENTRY, "left_semi").withColumn("entry", F.struct(*ENTRY))
    repaired = alike_entries(names.join(entries, ENTRY, "left_anti"), entries).filter("entry IS NOT NULL")
    meaning = bounded_broadcast(exact.unionByName(repaired.drop("n_matches")).checkpoint())
    reason = (F.when(F.col("entry").isNull(), F.lit("unknown_entry"))
              .when(F.col("cast_at").isNull(), F.lit("no_cast_time"))
              .when(~in_round(F.col("cast_at")), F.lit("outside_window")))
    judged = ballots.join(meaning, ENTRY, "left").withColumn("reason", reason)
    uncounted = judged.filter("reason IS NOT NULL").select(*BALLOT_COLUMNS, "reason")
    replace_table(one_per_ballot(uncounted, ballots), f"{out}/uncounted")
    votes = (one_per_ballot(judged.filter("reason IS NULL").select("ballot_id", "entry.*"), ballots)
             .groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("votes")))
    standings = global_positions(entries.join(votes, ENTRY, "left").withColumn("votes", F.coalesce("votes", F.lit(0))),
                                 [F.desc("votes"), *ENTRY], out="ranking")
    replace_table(standings.select(F.col("ranking").cast("int"), *ENTRY, F.col("votes").cast("int")), f"{out}/standings")
    stored = spark.read.parquet(f"{out}/standings")
    write_csv(stored, f"{out}/standings_csv")
    return stored


def duplicate_ballot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballot ids delivered more than once, with the number of distinct versions."""
    ballots = read_table(spark, data_dir, "poll_ballots")
    return (ballots.groupBy("ballot_id")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.count_distinct(F.struct(*[c for c in BALLOT_COLUMNS if c != "ballot_id"]))
                 .alias("n_distinct"),
                 F.min("received_at").alias("first_received"))
            .filter(F.col("n_copies") >= 2))


def late_ballot_report(spark: SparkSession, data_dir: str, late_seconds: int = 600,
                       closes: dt.datetime = ROUND_CLOSES) -> DataFrame:
    """Per game: ballots, late arrivals, arrivals after closing and the worst delay."""
    ballots = (read_table(spark, data_dir, "poll_ballots").filter(F.col("cast_at").isNotNull())
               .select("ballot_id", "game", "cast_at", "received_at").distinct())
    delay_us = F.unix_micros("received_at") - F.unix_micros("cast_at")
    return (ballots.withColumn("_delay", delay_us).groupBy("game").agg(
        F.count(F.lit(1)).alias("n_ballots"),
        F.count(F.when(F.col("_delay") > late_seconds * 1_000_000, 1)).alias("n_late"),
        F.count(F.when(F.col("received_at") >= F.lit(closes), 1)).alias("n_after_close"),
        # Whole seconds, truncated toward zero.
        (F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


def split_ballots(ballots: DataFrame, votes: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write countable ballots and the quarantine (with reasons) as two tables.

    Returns the two table paths. Every input row lands in exactly one.
    """
    reasons = ballot_reasons(ballots, votes).checkpoint()
    countable_path, quarantine_path = f"{out_dir}/countable", f"{out_dir}/quarantine"
    reasons.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(countable_path)
    reasons.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return countable_path, quarantine_path


def ballot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw log into countable ballots and a quarantine; return the quarantine."""
    out = work_dir(spark, "ballot-quarantine")
    _, quarantine_path = split_ballots(read_table(spark, data_dir, "poll_ballots"),
                                       read_table(spark, data_dir, "poll_votes"), out)
    return spark.read.parquet(quarantine_path)


def lead_by_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each entry's lead over the next of its game would be if ballots were tosses between the two.

    The chance is given as a logarithm, since large leads are less likely than
    any double above 0.
    """
    counts = (_counted(spark, data_dir, *ENTRY).groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("n_ballots")))
    placed = global_positions(counts, [F.desc("n_ballots"), "char_id"], partition_by=["game"])
    following = placed.select("game", (F.col("position") - 1).alias("position"), F.col("char_id").alias("next_char_id"),
                              F.col("n_ballots").alias("next_ballots"))
    chance = log_upper_tail(F.col("n_ballots") + F.col("next_ballots"), F.col("n_ballots"), F.lit(0.5)) / log(10)
    return (placed.join(following, ["game", "position"])
            .select(*ENTRY, "n_ballots", "next_char_id", "next_ballots", chance.alias("log10_chance")))


# Reference SQL (DuckDB dialect) stating what each job returns, over the
# tables registered as views under their own names.

COUNTED_CTE = """
counted AS (
    SELECT DISTINCT ON (ballot_id) * FROM poll_ballots b
    WHERE cast_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
      AND cast_at < TIMESTAMPTZ '2026-03-23 00:00:00+00'
      AND EXISTS (SELECT 1 FROM poll_votes v WHERE v.char_id = b.char_id AND v.game = b.game)
)"""

BALLOT_TALLY_SQL = f"""
WITH {COUNTED_CTE}
SELECT char_id, game, count(*) AS n_ballots, count(DISTINCT voter_id) AS n_voters
FROM counted GROUP BY char_id, game
"""

HOURLY_BALLOT_COUNTS_SQL = f"""
WITH {COUNTED_CTE}
SELECT game, date_trunc('hour', cast_at) AS hour_start, count(*) AS n_ballots,
       count(DISTINCT voter_id) AS n_voters
FROM counted GROUP BY game, hour_start
"""

DAILY_SLIDING_COUNTS_SQL = f"""
WITH {COUNTED_CTE},
w AS (SELECT game, date_trunc('hour', cast_at) - to_hours(r.b) AS window_start
      FROM counted CROSS JOIN range(0, 24) r(b))
SELECT game, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_ballots
FROM w GROUP BY game, window_start
"""

VOTER_SESSIONS_SQL = f"""
WITH {COUNTED_CTE},
v AS (SELECT voter_id, cast_at, char_id, game FROM counted WHERE voter_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(cast_at) OVER w IS NULL
                       OR cast_at - lag(cast_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM v WINDOW w AS (PARTITION BY voter_id ORDER BY cast_at)),
n AS (SELECT *, sum(s) OVER (PARTITION BY voter_id ORDER BY cast_at
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT voter_id, min(cast_at) AS session_start, max(cast_at) AS session_end,
       count(*) AS n_ballots, count(DISTINCT (char_id, game)) AS n_entries
FROM n GROUP BY voter_id, sid
"""

APPROX_TOP_ENTRIES_SQL = f"""
WITH {COUNTED_CTE},
c AS (SELECT char_id, game, count(*) AS n FROM counted GROUP BY char_id, game)
SELECT CAST(row_number() OVER (ORDER BY n DESC, char_id, game) AS INTEGER) AS place,
       char_id, game, n AS n_estimate
FROM c ORDER BY n DESC, char_id, game LIMIT 10
"""

CHANNEL_MIX_SQL = f"""
WITH {COUNTED_CTE},
c AS (SELECT game, coalesce(lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')), 'unknown') AS channel
      FROM counted)
SELECT game, channel, count(*) AS n_ballots,
       count(*) / sum(count(*)) OVER (PARTITION BY game) AS share
FROM c GROUP BY game, channel
"""

LIVE_STANDINGS_SQL = f"""
WITH {COUNTED_CTE},
t AS (SELECT char_id, game, count(*) AS n_ballots FROM counted GROUP BY char_id, game),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY game ORDER BY n_ballots DESC) AS INTEGER) AS rank FROM t)
SELECT game, rank, char_id, n_ballots FROM r WHERE rank <= 10
"""

RANK_MOVEMENT_SQL = f"""
WITH {COUNTED_CTE},
t AS (SELECT char_id, game, count(*) AS n FROM counted GROUP BY char_id, game),
e AS (SELECT char_id, game, min(ranking) AS published_ranking FROM poll_votes GROUP BY char_id, game),
j AS (SELECT e.*, coalesce(t.n, 0) AS n_ballots FROM e LEFT JOIN t ON t.char_id = e.char_id AND t.game = e.game),
r AS (SELECT *, rank() OVER (ORDER BY n_ballots DESC) AS new_rank FROM j)
SELECT char_id, game, published_ranking, n_ballots, new_rank, published_ranking - new_rank AS change FROM r
"""

TOP_VOTERS_SQL = f"""
WITH {COUNTED_CTE},
v AS (SELECT voter_id, count(*) AS n_ballots, count(DISTINCT (char_id, game)) AS n_entries
      FROM counted WHERE voter_id IS NOT NULL GROUP BY voter_id)
SELECT CAST(row_number() OVER (ORDER BY n_ballots DESC, voter_id) AS INTEGER) AS position,
       voter_id, n_ballots, n_entries
FROM v ORDER BY n_ballots DESC, voter_id LIMIT 100
"""

DUPLICATE_BALLOT_REPORT_SQL = """
SELECT ballot_id, count(*) AS n_copies,
       count(DISTINCT (voter_id, char_id, game, cast_at, received_at, channel)) AS n_distinct,
       min(received_at) AS first_received
FROM poll_ballots GROUP BY ballot_id HAVING count(*) >= 2
"""

LATE_BALLOT_REPORT_SQL = """
WITH b AS (SELECT DISTINCT ON (ballot_id) * FROM poll_ballots WHERE cast_at IS NOT NULL)
SELECT game, count(*) AS n_ballots,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(cast_at) > 600000000) AS n_late,
       count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00') AS n_after_close,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(cast_at)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM b GROUP BY game
"""

BALLOT_QUARANTINE_SQL = """
WITH e AS (SELECT DISTINCT char_id, game FROM poll_votes),
r AS (SELECT b.*, row_number() OVER (PARTITION BY b.ballot_id) AS copy_no, e.char_id IS NOT NULL AS known
      FROM poll_ballots b LEFT JOIN e ON e.char_id = b.char_id AND e.game = b.game),
q AS (SELECT ballot_id, voter_id, char_id, game, cast_at, received_at, channel,
             CASE WHEN copy_no > 1 THEN 'repeat'
                  WHEN NOT known THEN 'unknown_entry'
                  WHEN cast_at IS NULL THEN 'no_cast_time'
                  WHEN cast_at < TIMESTAMPTZ '2026-03-02 00:00:00+00'
                    OR cast_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00' THEN 'outside_window' END AS reason
      FROM r)
SELECT * FROM q WHERE reason IS NOT NULL
"""

VOTER_ENTRY_LOYALTY_SQL = f"""
WITH {COUNTED_CTE},
e AS (SELECT voter_id, char_id, game, count(*) AS n FROM counted WHERE voter_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(n) OVER v AS total, count(*) OVER v AS entries,
             row_number() OVER (PARTITION BY voter_id ORDER BY n DESC, char_id, game) AS place
      FROM e WINDOW v AS (PARTITION BY voter_id))
SELECT voter_id, total AS n_ballots, entries AS n_entries, char_id AS top_char_id, game AS top_game,
       n AS n_top, n / total AS share
FROM r WHERE place = 1
"""

DAILY_POLL_LEADERS_SQL = f"""
WITH {COUNTED_CTE},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-02', DATE '2026-03-23', INTERVAL 1 DAY) t(d)),
t AS (SELECT game, day, char_id, count(*) AS n
      FROM counted JOIN days ON CAST(cast_at AT TIME ZONE 'UTC' AS DATE) <= day GROUP BY ALL),
r AS (SELECT *, row_number() OVER w AS place, lead(n, 1, 0) OVER w AS second
      FROM t WINDOW w AS (PARTITION BY game, day ORDER BY n DESC, char_id))
SELECT game, day, char_id, n AS n_ballots, n - second AS margin,
       coalesce(char_id <> lag(char_id) OVER (PARTITION BY game ORDER BY day), false) AS lead_changed
FROM r WHERE place = 1
"""

BALLOT_NAME_REPAIR_SQL = r"""
WITH v AS (SELECT DISTINCT char_id, game FROM poll_votes),
l AS (SELECT char_id, game, count(DISTINCT ballot_id) AS n_ballots FROM poll_ballots b
      WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.char_id = b.char_id AND v.game = b.game) GROUP BY ALL)
SELECT l.char_id, l.game, any_value(l.n_ballots) AS n_ballots, count(v.char_id) AS n_matches,
       CASE WHEN count(v.char_id) = 1 THEN min(v.char_id) END AS entry_char_id,
       CASE WHEN count(v.char_id) = 1 THEN min(v.game) END AS entry_game
FROM l LEFT JOIN v ON lower(regexp_replace(v.char_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
                    = lower(regexp_replace(l.char_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
                  AND lower(regexp_replace(v.game, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
                    = lower(regexp_replace(l.game, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
GROUP BY l.char_id, l.game
"""

LEAD_BY_CHANCE_SQL = f"""
WITH {COUNTED_CTE},
t AS (SELECT char_id, game, count(*) AS a FROM counted GROUP BY char_id, game),
o AS (SELECT *, lead(char_id) OVER w AS next_char_id, lead(a) OVER w AS b
      FROM t WINDOW w AS (PARTITION BY game ORDER BY a DESC, char_id)),
terms AS (SELECT o.*, lgamma(a + b + 1) - lgamma(a + k.i + 1) - lgamma(b - k.i + 1) + (a + b) * ln(0.5) AS term
          FROM o, unnest(range(0, b + 1)) AS k(i) WHERE b IS NOT NULL)
SELECT char_id, game, a AS n_ballots, next_char_id, b AS next_ballots,
       (max(term) + ln(sum(exp(term - (lgamma(a + b + 1) - lgamma(a + 1) - lgamma(b + 1) + (a + b) * ln(0.5)))))) / ln(10)
           AS log10_chance
FROM terms GROUP BY char_id, game, a, next_char_id, b
"""

PUBLISH_POLL_ROUND_SQL = f"""
WITH repair AS ({BALLOT_NAME_REPAIR_SQL}),
v AS (SELECT DISTINCT char_id, game FROM poll_votes),
b AS (SELECT DISTINCT ON (ballot_id) * FROM poll_ballots
      WHERE cast_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND cast_at < TIMESTAMPTZ '2026-03-23 00:00:00+00'),
meant AS (SELECT coalesce(v.char_id, r.entry_char_id) AS char_id, coalesce(v.game, r.entry_game) AS game
          FROM b LEFT JOIN v ON v.char_id = b.char_id AND v.game = b.game
          LEFT JOIN repair r ON r.char_id = b.char_id AND r.game = b.game),
n AS (SELECT char_id, game, count(*) AS votes FROM meant GROUP BY char_id, game)
SELECT CAST(row_number() OVER (ORDER BY coalesce(n.votes, 0) DESC, v.char_id, v.game) AS INTEGER) AS ranking,
       v.char_id, v.game, CAST(coalesce(n.votes, 0) AS INTEGER) AS votes
FROM v LEFT JOIN n ON n.char_id = v.char_id AND n.game = v.game
"""
