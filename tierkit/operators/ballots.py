"""Which raw ballots count, and why the others do not.

A ballot counts once per ballot_id, when it names a published entry
byte-exact and was cast inside the round. Rows are filtered and checked
against the entries before the one shuffle that removes repeated deliveries,
so that shuffle moves only rows that can count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierkit.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, has_at_most
from tierkit.session import checkpoint_root

UTC = dt.timezone.utc
# The current round opened and closed at these instants (UTC).
ROUND_OPENS = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC)
ROUND_CLOSES = dt.datetime(2026, 3, 23, 0, 0, 0, tzinfo=UTC)

BALLOT_COLUMNS = ["ballot_id", "voter_id", "char_id", "game", "cast_at", "received_at", "channel"]
ENTRY = ["char_id", "game"]
# Ballots that one task compares for repeated deliveries: some 100 MB of them.
BALLOTS_PER_TASK = 500_000


def in_round(cast_at: Column, opens: dt.datetime = ROUND_OPENS,
             closes: dt.datetime = ROUND_CLOSES) -> Column:
    """Cast inside [opens, closes); false for a null cast time."""
    return cast_at.isNotNull() & (cast_at >= F.lit(opens)) & (cast_at < F.lit(closes))


def known_entries(votes: DataFrame) -> DataFrame:
    """Distinct (char_id, game) of the published standings."""
    return votes.select(*ENTRY).distinct()


def one_per_ballot(rows: DataFrame, ballots: DataFrame) -> DataFrame:
    """The distinct ``rows``, which come from ``ballots`` and have its ballot_id.

    The number of tasks follows the number of ballots, so a task's memory does
    not grow with the log.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-ballots.count() // BALLOTS_PER_TASK))
    return rows.repartition(tasks, "ballot_id").distinct()


def counted_ballots(ballots: DataFrame, votes: DataFrame, columns: list[str] | None = None,
                    opens: dt.datetime = ROUND_OPENS, closes: dt.datetime = ROUND_CLOSES) -> DataFrame:
    """One row per ballot_id that names a known entry and was cast in the round.

    ``columns`` are the ballot columns the caller needs (all by default);
    ballot_id is always kept. The time filter reaches the Parquet scan; the
    entry check is a semi join against the entries, broadcast when proven
    small, else hashed in parts, so that no task sorts or holds ballots for it;
    only then are repeated deliveries removed. They are dealt out by
    ballot_id, so when the entry check has to shuffle, adaptive execution may
    split the ballots of a favourite entry. Copies of a ballot are
    identical, so a hash ``distinct`` over the kept columns leaves exactly
    one row per ballot_id (``duplicate_ballot_report`` shows whether the
    log keeps that promise).
    """
    keep = list(dict.fromkeys(["ballot_id", *(columns or BALLOT_COLUMNS)]))
    valid = ballots.filter(in_round(F.col("cast_at"), opens, closes))
    entries = votes.select(*ENTRY)
    entries = F.broadcast(entries) if has_at_most(entries, BROADCAST_ROW_LIMIT) else entries.hint("shuffle_hash")
    valid = valid.join(entries, ENTRY, "left_semi")
    return one_per_ballot(valid.select(*keep), ballots)


def normalise_channel(channel: Column) -> Column:
    """Channel name trimmed of surrounding white space and lower-cased; null is 'unknown'."""
    trimmed = F.regexp_replace(channel, r"^\s+|\s+$", "")
    return F.coalesce(F.lower(trimmed), F.lit("unknown"))


def spelling(name: Column) -> Column:
    """A name without white space at its ends, in lower case."""
    return F.lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def ballot_reasons(ballots: DataFrame, votes: DataFrame, opens: dt.datetime = ROUND_OPENS,
                   closes: dt.datetime = ROUND_CLOSES) -> DataFrame:
    """Every input row with ``reason``: null when it counts, else the first failing rule.

    Rules in order: 'repeat' (another copy of the ballot_id is kept),
    'unknown_entry', 'no_cast_time', 'outside_window'. Copies of a ballot_id
    are numbered within their (small) group, so exactly one copy is kept. The
    distinct entries are stored first: with no aggregate left beside the join,
    adaptive execution can split a favourite entry there.
    """
    checkpoint_root(votes.sparkSession)
    marked = bounded_broadcast(known_entries(votes).withColumn("_known", F.lit(True)).checkpoint())
    copy_no = F.row_number().over(
        Window.partitionBy("ballot_id").orderBy(*[F.col(c).asc_nulls_first() for c in BALLOT_COLUMNS]))
    cast_at = F.col("cast_at")
    reason = (F.when(F.col("_copy") > 1, F.lit("repeat"))
              .when(F.col("_known").isNull(), F.lit("unknown_entry"))
              .when(cast_at.isNull(), F.lit("no_cast_time"))
              .when(~in_round(cast_at, opens, closes), F.lit("outside_window")))
    return (ballots.select(*BALLOT_COLUMNS)
            .join(marked, ENTRY, "left")
            .withColumn("_copy", copy_no)
            .withColumn("reason", reason)
            .select(*BALLOT_COLUMNS, "reason"))
