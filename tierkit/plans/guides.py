"""What a player can expect before choosing: the best path per level, and the odds of a total gain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierkit.functions.probability import clamp_rate
from tierkit.operators.projection import (STAGE_LEVELS, START_KEY, open_classes, paths_with_stats,
                                          starts_with_rates, starts_with_sheets)
from tierkit.plans.projection import OPEN_CTE
from tierkit.sources.specs import STATS
from tierkit.sources.tables import read_tables

ODDS = T.StructType([T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("probability", "at_least")])


def path_ranges(class_sets: DataFrame, paths: DataFrame, levels: int = STAGE_LEVELS) -> DataFrame:
    """(classes, stat, level_from, level_to, class1, class2): the best path out of each set of open classes.

    A character's own values and rates add the same to every path at a given
    level, so the best path follows from the classes alone. For each first class
    only its best path per level is kept, and a set takes the best of its classes.
    """
    level = F.explode(F.sequence(F.lit(1), F.lit(levels))).alias("level")
    gain = (F.col("b1") + F.col("b2")) * 100 + F.col("g1") * (levels - F.col("level")) + F.col("g2") * levels
    best = F.min(F.struct((-gain).alias("loss"), F.col("m2").alias("cap2"), "class1", "class2")).alias("best")
    per_class = (paths.select("*", level).filter(gain.isNotNull()).groupBy(F.col("class1").alias("open_class"), "stat", "level")
                 .agg(best))
    chosen = (class_sets.withColumn("open_class", F.explode("classes")).join(per_class, "open_class")
              .groupBy("classes", "stat", "level").agg(F.min("best").alias("best")))
    upward = Window.partitionBy("classes", "stat").orderBy("level")
    path = F.struct("best.class1", "best.class2")
    runs = chosen.withColumn("path", path).withColumn(
        "starts", (~F.col("path").eqNullSafe(F.lag("path").over(upward))).cast("int"))
    return (runs.withColumn("run", F.sum("starts").over(upward)).groupBy("classes", "stat", "run", "path")
            .agg(F.min("level").alias("level_from"), F.max("level").alias("level_to"))
            .select("classes", "stat", "level_from", "level_to", "path.class1", "path.class2"))


def promotion_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best promotion path of each character and stat at every level, as ranges of levels.

    Characters are brought down to the distinct sets of classes open to them;
    no starting row ever meets the paths.
    """
    starting, rates, class_stats, promotions, reclasses = read_tables(
        spark, data_dir, "starting_stats", "character_stats", "class_stats", "class_promotions", "reclasses")
    # Expected values are null, and no path is best, where one of these is missing.
    known = F.col("start_value").isNotNull() & F.col("base0").isNotNull() & F.col("c_growth").isNotNull()
    wanted = starts_with_rates(starting, rates, class_stats).filter(known).select("char_id", "start_class", "stat").distinct()
    sets = (open_classes(starting, reclasses).groupBy("char_id", "start_class")
            .agg(F.array_sort(F.collect_set("open_class")).alias("classes")))
    ranges = path_ranges(sets.select("classes").distinct(), paths_with_stats(promotions, class_stats))
    return (wanted.join(sets, ["char_id", "start_class"]).join(ranges, ["classes", "stat"])
            .select("char_id", "start_class", "stat", "level_from", "level_to", "class1", "class2"))


def total_gains(levels: np.ndarray, chances: np.ndarray) -> list[np.ndarray]:
    """For each row, the chance of every total when each level gives each stat a point with its chance.

    All stats of one level together gain 0 to 8 points; that distribution is
    convolved with itself once for each level.
    """
    n, stats = chances.shape
    one = np.ones((n, 1))
    for q in chances.T[:, :, None]:
        one = np.pad(one * (1 - q), ((0, 0), (0, 1))) + np.pad(one * q, ((0, 0), (1, 0)))
    total = np.zeros((n, stats * int(levels.max(initial=0)) + 1))
    total[:, 0] = 1
    for level in range(int(levels.max(initial=0))):
        rows, width = levels > level, stats * level + 1
        grown = np.zeros((int(rows.sum()), width + stats))
        for k in range(stats + 1):
            grown[:, k:k + width] += total[rows, :width] * one[rows, k:k + 1]
        total[rows, :width + stats] = grown
    return [row[:stats * int(k) + 1] for row, k in zip(total, levels)]


@F.pandas_udf(ODDS)
def gain_odds(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for levels, chances in batches:
        odds = total_gains(levels.to_numpy(), np.stack(chances.to_numpy())) if len(levels) else []
        yield pd.DataFrame({"probability": pd.Series(odds, dtype=object),
                            "at_least": pd.Series([np.minimum(p[::-1].cumsum()[::-1], 1) for p in odds], dtype=object)})


def total_gain_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of every total of points gained over all stats before promotion, per starting row.

    A starting row with a missing growth rate, or above the last level, has none.
    """
    starts = starts_with_sheets(*read_tables(spark, data_dir, "starting_stats", "character_stats", "class_stats"))
    chances = F.array(*[clamp_rate(F.col(f"t0_growth_{x}") + F.col(f"c_growth_{x}")) for x in STATS])
    total = sum((F.col(f"base_{x}") for x in STATS[1:]), F.col(f"base_{STATS[0]}"))
    rows = starts.select(*START_KEY, "start_class", "base_level", total.cast("int").alias("start_total"),
                         (F.lit(STAGE_LEVELS) - F.col("base_level")).cast("int").alias("n_levels"), chances.alias("chances"))
    usable = rows.filter((F.col("n_levels") >= 0) & ~F.exists("chances", lambda q: q.isNull()))
    keep = [c for c in rows.columns if c != "chances"]
    return (usable.withColumn("odds", gain_odds("n_levels", "chances"))
            .select(*keep, F.posexplode(F.arrays_zip("odds.probability", "odds.at_least")).alias("total_gain", "odds"))
            .select(*keep, "total_gain", "odds.probability", "odds.at_least"))


# Reference SQL (DuckDB dialect): the best open path at each level, then runs of equal paths.
PROMOTION_GUIDE_SQL = f"""
WITH {OPEN_CTE},
ranked AS (
    SELECT char_id, start_class, stat, l.level, class1, class2,
           row_number() OVER (PARTITION BY char_id, start_class, stat, l.level
               ORDER BY (base1 + base2 - 2 * start_value) * 100 + growth1 * (19 - l.level) + growth2 * 19 DESC,
                        cap2, class1, class2) AS r
    FROM open_rows CROSS JOIN range(1, 20) l(level) WHERE expected2 IS NOT NULL
),
runs AS (
    SELECT *, level - row_number() OVER (PARTITION BY char_id, start_class, stat, class1, class2 ORDER BY level) AS run
    FROM ranked WHERE r = 1
)
SELECT char_id, start_class, stat, CAST(min(level) AS INTEGER) AS level_from, CAST(max(level) AS INTEGER) AS level_to,
       class1, class2
FROM runs GROUP BY char_id, start_class, stat, class1, class2, run
"""
