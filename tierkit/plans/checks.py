"""Data-quality reports over the raw roster and poll tables.

Each report lists what breaks one declared rule (required values, string
limits, keys, references, gender flags, class kinds), reading the tables as
stored. They are the same rules the dataset loads enforce, shown per rule so
a data team can see where bad rows come from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.operators.checks import (class_kinds, duplicate_keys, exactly_one_violations,
                                      must_match, must_not_match, null_counts, orphan_counts,
                                      overlong_counts)
from tierkit.operators.joins import bounded_broadcast
from tierkit.sources.specs import POLL_DATASET, ROSTER_DATASET, SPECS
from tierkit.sources.tables import read_table

CHECKED = ROSTER_DATASET + POLL_DATASET


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing a value, per table and required column."""
    return _union([null_counts(read_table(spark, data_dir, s.name), s.name,
                               [c.name for c in s.columns if c.required]) for s in CHECKED])


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """String values longer than their declared limit, per table and column."""
    frames = []
    for s in CHECKED:
        limits = {c.name: c.max_chars for c in s.columns if c.max_chars is not None}
        if limits:
            frames.append(overlong_counts(read_table(spark, data_dir, s.name), s.name, limits))
    return _union(frames)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, per keyed table."""
    return _union([duplicate_keys(read_table(spark, data_dir, s.name).select(*s.column_names),
                                  s.name, s.key) for s in CHECKED])


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that match no row of the referenced (raw) table."""
    frames = []
    for s in (*CHECKED, SPECS["poll_ballots"]):
        child = read_table(spark, data_dir, s.name)
        for ref in s.references:
            parent = read_table(spark, data_dir, ref.parent)
            frames.append(orphan_counts(child, s.name, ref.columns, parent, ref.parent_columns))
    return _union(frames)


def check_single_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows with both gender flags or neither."""
    bad = exactly_one_violations(read_table(spark, data_dir, "roster"), "is_male", "is_female")
    return bad.groupBy("char_id", "is_male", "is_female").agg(F.count(F.lit(1)).alias("n_rows"))


def check_reclass_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclass rows whose target is not a base class of the catalogue."""
    classes = read_table(spark, data_dir, "unit_classes").withColumnRenamed("class_name", "base_class_name")
    failing = must_match(read_table(spark, data_dir, "reclasses"), classes, ["base_class_name"],
                         ~F.col("is_promoted"))
    promoted = (classes.filter(F.col("is_promoted")).select("base_class_name").distinct()
                .withColumn("reason", F.lit("promoted")))
    return (failing.join(promoted, "base_class_name", "left")
            .groupBy("char_id", "base_class_name",
                     F.coalesce(F.col("reason"), F.lit("unknown")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def check_adult_only_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the adult-only stat tables that belong to child characters."""
    roster = read_table(spark, data_dir, "roster")
    frames = []
    for name in ("character_stats", "starting_stats"):
        rows = read_table(spark, data_dir, name).select("char_id")
        frames.append(must_not_match(rows, roster, ["char_id"], F.col("is_child"))
                      .groupBy("char_id").agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), "char_id", "n_rows"))
    return _union(frames)


def check_promotion_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion edges not running from a base class to a promoted class; the source error wins."""
    kinds = bounded_broadcast(class_kinds(read_table(spark, data_dir, "unit_classes")))
    src = kinds.select(F.col("class_name").alias("base_class"), F.col("has_base").alias("src_ok"))
    dst = kinds.select(F.col("class_name").alias("promoted_class"), F.col("has_promoted").alias("dst_ok"))
    edges = (read_table(spark, data_dir, "class_promotions")
             .join(src, "base_class", "left").join(dst, "promoted_class", "left"))
    error = (F.when(~F.coalesce(F.col("src_ok"), F.lit(False)), F.lit("source"))
             .when(~F.coalesce(F.col("dst_ok"), F.lit(False)), F.lit("target")))
    return (edges.withColumn("error", error).filter(F.col("error").isNotNull())
            .groupBy("promoted_class", "base_class", "error").agg(F.count(F.lit(1)).alias("n_rows")))


# Reference SQL (DuckDB dialect) stating what each report returns, built
# from the same table specs, over the tables registered as views.

def _required_sql() -> str:
    parts = [f"SELECT '{s.name}' AS table_name, '{c.name}' AS column_name, count(*) AS n_rows "
             f"FROM {s.name} WHERE \"{c.name}\" IS NULL HAVING count(*) > 0"
             for s in CHECKED for c in s.columns if c.required]
    return "\nUNION ALL\n".join(parts)


def _lengths_sql() -> str:
    parts = [f"SELECT '{s.name}' AS table_name, '{c.name}' AS column_name, {c.max_chars} AS limit_chars, "
             f"count(*) FILTER (WHERE length(\"{c.name}\") > {c.max_chars}) AS n_rows, "
             f"CAST(max(length(\"{c.name}\")) AS INTEGER) AS max_chars FROM {s.name} "
             f"HAVING count(*) FILTER (WHERE length(\"{c.name}\") > {c.max_chars}) > 0"
             for s in CHECKED for c in s.columns if c.max_chars is not None]
    return "\nUNION ALL\n".join(parts)


def _duplicates_sql() -> str:
    parts = []
    for s in CHECKED:
        keys = ", ".join(f'"{k}"' for k in s.key)
        others = [c for c in s.column_names if c not in s.key]
        whole = f"({', '.join(others)},)" if others else "1"
        parts.append(f"SELECT '{s.name}' AS table_name, [{', '.join(f'CAST({k} AS VARCHAR)' for k in s.key)}] "
                     f"AS key_values, count(*) AS n_rows, count(DISTINCT {whole}) AS n_distinct "
                     f"FROM {s.name} GROUP BY {keys} HAVING count(*) >= 2")
    return "\nUNION ALL\n".join(parts)


def _orphans_sql() -> str:
    parts = []
    for s in (*CHECKED, SPECS["poll_ballots"]):
        for ref in s.references:
            cols = ", ".join(f"c.{c}" for c in ref.columns)
            present = " AND ".join(f"c.{c} IS NOT NULL" for c in ref.columns)
            match = " AND ".join(f"p.{pc} = c.{c}" for c, pc in zip(ref.columns, ref.parent_columns))
            parts.append(f"SELECT '{s.name}' AS child_table, '{','.join(ref.columns)}' AS child_columns, "
                         f"[{cols}] AS missing_key, count(*) AS n_rows FROM {s.name} c "
                         f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {ref.parent} p WHERE {match}) "
                         f"GROUP BY {cols}")
    return "\nUNION ALL\n".join(parts)


CHECK_REQUIRED_VALUES_SQL = _required_sql()
CHECK_TEXT_LENGTHS_SQL = _lengths_sql()
CHECK_DUPLICATE_KEYS_SQL = _duplicates_sql()
CHECK_ORPHANS_SQL = _orphans_sql()

CHECK_SINGLE_GENDER_SQL = """
SELECT char_id, is_male, is_female, count(*) AS n_rows FROM roster
WHERE is_male = is_female GROUP BY char_id, is_male, is_female
"""

CHECK_RECLASS_TARGETS_SQL = """
WITH k AS (SELECT class_name, bool_or(NOT is_promoted) AS has_base, bool_or(is_promoted) AS has_promoted
           FROM unit_classes GROUP BY class_name)
SELECT r.char_id, r.base_class_name,
       CASE WHEN k.has_promoted THEN 'promoted' ELSE 'unknown' END AS reason, count(*) AS n_rows
FROM reclasses r LEFT JOIN k ON k.class_name = r.base_class_name
WHERE NOT coalesce(k.has_base, false)
GROUP BY r.char_id, r.base_class_name, reason
"""

CHECK_ADULT_ONLY_STATS_SQL = """
WITH kids AS (SELECT DISTINCT char_id FROM roster WHERE is_child)
SELECT 'character_stats' AS table_name, char_id, count(*) AS n_rows FROM character_stats
WHERE char_id IN (SELECT char_id FROM kids) GROUP BY char_id
UNION ALL
SELECT 'starting_stats', char_id, count(*) FROM starting_stats
WHERE char_id IN (SELECT char_id FROM kids) GROUP BY char_id
"""

CHECK_PROMOTION_EDGES_SQL = """
WITH k AS (SELECT class_name, bool_or(NOT is_promoted) AS has_base, bool_or(is_promoted) AS has_promoted
           FROM unit_classes GROUP BY class_name),
e AS (SELECT p.promoted_class, p.base_class,
             CASE WHEN NOT coalesce(s.has_base, false) THEN 'source'
                  WHEN NOT coalesce(d.has_promoted, false) THEN 'target' END AS error
      FROM class_promotions p LEFT JOIN k s ON s.class_name = p.base_class
      LEFT JOIN k d ON d.class_name = p.promoted_class)
SELECT promoted_class, base_class, error, count(*) AS n_rows FROM e WHERE error IS NOT NULL
GROUP BY promoted_class, base_class, error
"""
