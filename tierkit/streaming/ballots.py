"""Structured Streaming jobs over a folder of arriving ballot files.

Each job reads the folder as a file stream with the declared ballot schema,
keeps its progress and state in a checkpoint folder, and can be stopped and
restarted at any point: a restart resumes from the last committed batch, so
no ballot is lost and none is counted twice.

* ``ingest_ballots`` appends each ballot_id once to a stored ballots table.
* ``tally_stream`` keeps the per-entry tally of counted ballots current.
* ``pairing_stream`` keeps the two cohorts paired by their counted ballots.
* ``hourly_counts_stream`` counts ballots per game and casting hour, with an
  allowed lateness of one hour that bounds its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierkit.functions.time import hour_start
from tierkit.operators.ballots import ENTRY, in_round, known_entries
from tierkit.operators.ordering import global_positions
from tierkit.sources.snapshots import Snapshot, fresh_folder, publish_snapshot, read_snapshot
from tierkit.sources.specs import POLL_BALLOTS
from tierkit.sources.store import replace_table


def ballot_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The ballot files under ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(POLL_BALLOTS.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_ballots(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Append every ballot_id once to the Parquet table at ``table_dir``; return that table.

    Repeated deliveries are dropped by a deduplication keyed on ballot_id
    whose state lives in the checkpoint; the file sink commits each batch
    exactly once. Values are stored unchanged and nothing is dropped for
    lateness or validity. Processes what is in the folder, then stops.
    """
    deduped = ballot_stream(spark, source_dir, files_per_batch).dropDuplicates(["ballot_id"])
    query = (deduped.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(table_dir))
    _run(query)
    return spark.read.parquet(table_dir)


def tally_stream(spark: SparkSession, source_dir: str, votes: DataFrame, table_dir: str,
                 checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep (char_id, game, n_ballots, n_voters) of counted ballots current at ``table_dir``.

    Ballots cast in the round are joined to the static published entries,
    deduplicated by ballot_id across batches, and counted per entry and
    voter in streaming state. After each batch the per-entry tally is
    rebuilt from that state and replaces the table, so a replayed batch
    writes the same table. Late arrivals still count.
    """
    entries = known_entries(votes)
    counted = (ballot_stream(spark, source_dir, files_per_batch)
               .filter(in_round(F.col("cast_at")))
               .join(entries, ENTRY, "left_semi")
               .dropDuplicates(["ballot_id"]))
    per_voter = counted.groupBy("char_id", "game", "voter_id").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        tally = batch.groupBy(*ENTRY).agg(F.sum("n").cast("bigint").alias("n_ballots"),
                                          F.count("voter_id").alias("n_voters"))
        replace_table(tally, table_dir)

    query = (per_voter.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(table_dir)


def hourly_counts_stream(spark: SparkSession, source_dir: str, votes: DataFrame, table_dir: str,
                         checkpoint_dir: str, lateness_seconds: int = 3600,
                         files_per_batch: int | None = None) -> DataFrame:
    """(game, hour_start, n_ballots) per casting hour over all ballots that have arrived.

    Counted ballots that arrive more than ``lateness_seconds`` after casting
    never count. The watermark follows the server's arrival clock and only
    bounds how long ballot ids are remembered, so neither a client clock that
    runs ahead nor the end of the log can cost an hour its ballots. Each batch
    stores its counts under its own id; a replayed batch replaces them.
    """
    on_time = F.unix_micros("received_at") - F.unix_micros("cast_at") <= lateness_seconds * 1_000_000
    counted = (ballot_stream(spark, source_dir, files_per_batch)
               .withWatermark("received_at", f"{lateness_seconds} seconds")
               .filter(in_round(F.col("cast_at")) & on_time)
               .join(known_entries(votes), ENTRY, "left_semi")
               .dropDuplicatesWithinWatermark(["ballot_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("game", hour_start(F.col("cast_at")).alias("hour_start"))
         .agg(F.count(F.lit(1)).alias("n_ballots"))
         .write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}"))

    query = (counted.writeStream.foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _run(query)
    return (spark.read.parquet(table_dir).groupBy("game", "hour_start")
            .agg(F.sum("n_ballots").alias("n_ballots")))


def pair_by_ballots(cohorts: DataFrame, counts: DataFrame) -> DataFrame:
    """The k-th left entry by counted ballots beside the k-th right one; surplus right entries dropped.

    ``cohorts`` are distinct (char_id, game, cohort); entries without a row in ``counts`` have 0.
    """
    entries = cohorts.join(counts, ENTRY, "left").withColumn("n_ballots", F.coalesce("n_ballots", F.lit(0)))
    placed = global_positions(entries, [F.desc("n_ballots"), *ENTRY], partition_by=["cohort"])

    def side(cohort: str) -> DataFrame:
        return placed.filter(F.col("cohort") == cohort).select(
            F.col("position").cast("long").alias("position"), *[F.col(c).alias(f"{cohort}_{c}") for c in ENTRY],
            F.col("n_ballots").alias(f"{cohort}_ballots"))

    return side("left").join(side("right"), "position", "left")


def pairing_stream(spark: SparkSession, source_dir: str, votes: DataFrame, cohorts: DataFrame, store: str,
                   checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the pairing of ``pair_by_ballots`` current in ``store`` while ballots arrive.

    Each batch adds its own ballots to the stored count of each entry and pairs
    the entries anew, so its work follows the new ballots and the number of
    entries, not the ballots counted before. Counts and pairing switch together;
    a batch that is replayed after a stop finds its number there and adds nothing.
    """
    counted = (ballot_stream(spark, source_dir, files_per_batch).filter(in_round(F.col("cast_at")))
               .join(known_entries(votes), ENTRY, "left_semi").dropDuplicates(["ballot_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = read_snapshot(spark, store)
        if before.deliveries and int(before.deliveries[0]) >= batch_id:
            # Its ballots count already, but the stream has to remember their ids.
            batch.write.format("noop").mode("overwrite").save()
            return
        counts = batch.groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("n_ballots"))
        if before.tables:
            counts = (counts.unionByName(spark.read.parquet(before.tables["counts"]))
                      .groupBy(*ENTRY).agg(F.sum("n_ballots").alias("n_ballots")))
        after = Snapshot({name: fresh_folder(store, name) for name in ("counts", "pairing")}, [str(batch_id)])
        counts.write.parquet(after.tables["counts"])
        pair_by_ballots(cohorts, spark.read.parquet(after.tables["counts"])).write.parquet(after.tables["pairing"])
        publish_snapshot(spark, store, after)

    _run(counted.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    return spark.read.parquet(read_snapshot(spark, store).tables["pairing"])
