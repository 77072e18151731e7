"""Gapless numbers within a few, possibly huge groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Numbers of equal rows are made in blocks of so many.
BLOCK = 4_096


def number_within(df: DataFrame, group: str, out: str, cells: int | None = None) -> DataFrame:
    """``df`` with ``out`` counting 0, 1, 2, ... within each ``group``, fixed by the rows' values.

    Meant for narrow rows. Equal rows are first counted, then each group is cut
    into ``cells`` by a hash of the row. Every cell is numbered by its own
    task and starts after the cells before it, so no group gathers in one task.
    A row repeated many times is one row until the end, where it is written out
    block by block.
    """
    cells = cells or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_cell", F.pmod(F.xxhash64(*df.columns), F.lit(cells))))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_part"))
              .agg(F.sum("_copies").alias("_rows"))
              .select("_group", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    upto = (Window.partitionBy(group, "_cell").orderBy(*df.columns)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (rows.withColumn("_end", F.sum("_copies").over(upto))
                .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_part"))))
    last = F.col("_start") + F.col("_end") - 1
    blocks = numbered.select(*df.columns, last.alias("_last"),
                             F.explode(F.sequence(last - F.col("_copies") + 1, last, F.lit(BLOCK))).alias("_block"))
    return blocks.select(*df.columns, F.explode(F.sequence("_block", F.least("_last", F.col("_block") + BLOCK - 1))).alias(out))
