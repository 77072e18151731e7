"""Positions and ranks over a whole table, and top-k per group.

A window without partitioning, or partitioned by a column of two or three
values, moves its rows into one or a few tasks. ``global_positions`` instead
splits the sorted key space into ranges of about equal size, numbers rows
within each range and adds the count of the ranges before it, so every range
is numbered by its own task; the offsets, one row per range, are broadcast
back to the ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierkit.operators.joins import bounded_broadcast
from tierkit.session import checkpoint_root

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_positions(df: DataFrame, order: Sequence[ColumnLike],
                     partition_by: Sequence[str] = (), out: str = "position",
                     n_ranges: int | None = None) -> DataFrame:
    """``df`` with ``out``: 1, 2, 3, ... in ``order`` within each ``partition_by`` group.

    The order must be total (end it with a unique key) for the numbering to
    be unique. ``partition_by`` is meant for few, possibly huge groups, such
    as two cohorts; many small groups are better served by a plain window.

    Rows are range-partitioned on the group and order keys, sorted within
    each range, and given a sequence number; that numbering is checkpointed
    so a recomputed task cannot see different range bounds. A small table of
    per-range counts then gives each range its starting offset.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_by] + [_col(c) for c in order]
    ranged = (df.repartitionByRange(n_ranges, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint())
    counts = (ranged.groupBy("_range", *partition_by)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    before = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Renamed so the join back to ``ranged`` is not an ambiguous self-join.
    keys_out = ["_range", *partition_by]
    offsets = offsets.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(keys_out)],
                             "_offset", "_first")
    offsets = bounded_broadcast(offsets)
    cond = None
    for i, c in enumerate(keys_out):
        term = F.col(c).eqNullSafe(F.col(f"_o{i}"))
        cond = term if cond is None else cond & term
    return (ranged.join(offsets, cond)
            .withColumn(out, F.col("_offset") + F.col("_seq") - F.col("_first") + 1)
            .select(*df.columns, out))


def global_rank(df: DataFrame, value: str, tiebreak: Sequence[ColumnLike],
                descending: bool = True, out: str = "rank") -> DataFrame:
    """``df`` with ``out``: 1 plus the number of rows with a better ``value``.

    Ties share a rank and the next rank is skipped. Nulls rank last.
    """
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    positioned = global_positions(df, [key, *tiebreak], out="_pos")
    first = (positioned.groupBy(value).agg(F.min("_pos").alias(out))
             .withColumnRenamed(value, "_value"))
    first = bounded_broadcast(first)
    return (positioned.join(first, F.col(value).eqNullSafe(F.col("_value")))
            .select(*df.columns, out))


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order: Sequence[ColumnLike],
                    k: int, out: str = "place", ties: bool = False) -> DataFrame:
    """Rows placed 1..k within each group by ``order``.

    With ``ties`` rows of equal order share a place and may exceed k rows.
    The filter on the window's number lets Spark cut each group to k rows in
    every map task before the shuffle, so a hot group sends at most k rows
    per task.
    """
    w = Window.partitionBy(*group_by).orderBy(*[_col(c) for c in order])
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(out, fn.over(w)).filter(F.col(out) <= k)
