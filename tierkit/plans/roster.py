"""Summaries of the roster and class catalogue.

Small reports a data team keeps next to the roster: how characters spread
over story routes, birthdays, which weapon ranks each class offers, and which
classes grow each stat fastest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.functions.ranks import rank_letter, rank_level
from tierkit.operators.ordering import top_k_per_group
from tierkit.sources.specs import STATS
from tierkit.sources.tables import read_table

# The catalogue's weapon types in their customary order, one column of the matrix each.
WEAPON_ORDER = ("Sword", "Lance", "Axe", "Bow", "Tome", "Staff", "Dagger", "Stone", "Claw")

# Days in each month, January to December, February counting the 29th.
MONTH_DAYS = (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def roster_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct characters per combination of story routes and child flag."""
    tuple_cols = ["route_dawn", "route_dusk", "route_twilight", "is_child"]
    return (read_table(spark, data_dir, "roster").groupBy(*tuple_cols)
            .agg(F.count_distinct("char_id").alias("n_characters")))


def valid_birthday(month, day):
    """True when (month, day) is a calendar date, February allowing 29."""
    days = F.element_at(F.array(*[F.lit(d) for d in MONTH_DAYS]),
                        F.when((month >= 1) & (month <= 12), month).otherwise(F.lit(1)))
    return month.between(1, 12) & (day >= 1) & (day <= days)


def birthday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct characters per valid birthday."""
    r = read_table(spark, data_dir, "roster")
    ok = F.coalesce(valid_birthday(F.col("birthday_month"), F.col("birthday_day")), F.lit(False))
    return (r.filter(ok).groupBy("birthday_month", "birthday_day")
            .agg(F.count_distinct("char_id").alias("n_characters")))


def class_weapon_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per class, one column per catalogue weapon type, holding the best valid rank."""
    weapons = read_table(spark, data_dir, "class_weapons")
    pivoted = (weapons.withColumn("level", rank_level(F.col("max_rank")))
               .groupBy("class_name").pivot("weapon_type", list(WEAPON_ORDER)).agg(F.max("level")))
    return pivoted.select("class_name", *[rank_letter(F.col(f"`{t}`")).alias(t.lower()) for t in WEAPON_ORDER])


def class_growth_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k classes with the highest growth rate in each stat."""
    cs = read_table(spark, data_dir, "class_stats").select(
        "class_name", *[f"growth_{s}" for s in STATS]).distinct()
    long = cs.select("class_name", F.explode(F.arrays_zip(
        F.array(*[F.lit(s) for s in STATS]).alias("stat"),
        F.array(*[F.col(f"growth_{s}") for s in STATS]).alias("growth"))).alias("z")).select(
        "class_name", F.col("z.stat").alias("stat"), F.col("z.growth").alias("growth"))
    top = top_k_per_group(long, ["stat"], [F.col("growth").desc(), "class_name"], k, out="place")
    return top.select("stat", F.col("place").cast("int"), "class_name", "growth")


ROSTER_ROUTE_COUNTS_SQL = """
SELECT route_dawn, route_dusk, route_twilight, is_child, count(DISTINCT char_id) AS n_characters
FROM roster GROUP BY route_dawn, route_dusk, route_twilight, is_child
"""

BIRTHDAY_CALENDAR_SQL = """
SELECT birthday_month, birthday_day, count(DISTINCT char_id) AS n_characters
FROM roster
WHERE birthday_month BETWEEN 1 AND 12 AND birthday_day >= 1
  AND birthday_day <= [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][birthday_month]
GROUP BY birthday_month, birthday_day
"""

CLASS_WEAPON_MATRIX_SQL = """
WITH r AS (
    SELECT class_name, weapon_type,
           max(list_position(['E', 'D', 'C', 'B', 'A', 'S'], max_rank)) AS level
    FROM class_weapons GROUP BY class_name, weapon_type
),
c AS (SELECT DISTINCT class_name FROM class_weapons)
SELECT c.class_name,
    (SELECT (['E', 'D', 'C', 'B', 'A', 'S'])[max(level)] FROM r WHERE r.class_name = c.class_name AND r.weapon_type = 'Sword') AS sword,
    (SELECT (['E', 'D', 'C', 'B', 'A', 'S'])[max(level)] FROM r WHERE r.class_name = c.class_name AND r.weapon_type = 'Lance') AS lance,
    (SELECT (['E', 'D', 'C', 'B', 'A', 'S'])[max(level)] FROM r WHERE r.class_name = c.class_name AND r.weapon_type = 'Axe') AS axe,
    (SELECT (['E', 'D', 'C', 'B', 'A', 'S'])[max(level)] FROM r WHERE r.class_name = c.class_name AND r.weapon_type = 'Bow') AS bow,
    (SELECT (['E', 'D', 'C', 'B', 'A', 'S'])[max(level)] FROM r WHERE r.class_name = c.class_name AND r.weapon_type = 'Tome') AS tome,
    (SELECT (['E', 'D', 'C', 'B', 'A', 'S'])[max(level)] FROM r WHERE r.class_name = c.class_name AND r.weapon_type = 'Staff') AS staff,
    (SELECT (['E', 'D', 'C', 'B', 'A', 'S'])[max(level)] FROM r WHERE r.class_name = c.class_name AND r.weapon_type = 'Dagger') AS dagger,
    (SELECT (['E', 'D', 'C', 'B', 'A', 'S'])[max(level)] FROM r WHERE r.class_name = c.class_name AND r.weapon_type = 'Stone') AS stone,
    (SELECT (['E', 'D', 'C', 'B', 'A', 'S'])[max(level)] FROM r WHERE r.class_name = c.class_name AND r.weapon_type = 'Claw') AS claw
FROM c
"""

CLASS_GROWTH_LEADERS_SQL = """
WITH cs AS (SELECT DISTINCT class_name, growth_hp, growth_str, growth_mag, growth_skl, growth_spd,
                   growth_lck, growth_def, growth_res FROM class_stats),
l AS (UNPIVOT cs ON growth_hp AS 'hp', growth_str AS 'str', growth_mag AS 'mag', growth_skl AS 'skl',
      growth_spd AS 'spd', growth_lck AS 'lck', growth_def AS 'def', growth_res AS 'res'
      INTO NAME stat VALUE growth),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY stat ORDER BY growth DESC, class_name) AS INTEGER) AS place FROM l)
SELECT stat, place, class_name, growth FROM r WHERE place <= 5
"""
