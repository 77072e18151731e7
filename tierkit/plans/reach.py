"""Which classes and weapons each character can reach.

A character holds the base classes it may switch to (``reclasses``); one
promotion (``class_promotions``) leads from a base class to an advanced one.
These jobs expand that one hop, follow it further, and count who can reach
each class or weapon type. Names are used byte-exact, as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierkit.functions.combinatorics import choose_exact
from tierkit.functions.ranks import rank_letter, rank_level
from tierkit.operators.joins import bounded_broadcast
from tierkit.operators.ordering import global_positions
from tierkit.operators.reach import connected_components, one_hop_reach, transitive_reach
from tierkit.sources.tables import read_table


def members(reclasses: DataFrame) -> DataFrame:
    """(char_id, class_name) rows of the classes a character may switch to."""
    return reclasses.select("char_id", F.col("base_class_name").alias("class_name"))


def reach_pairs(reclasses: DataFrame, promotions: DataFrame) -> DataFrame:
    """Distinct (char_id, class_name) held or reached by one promotion."""
    return one_hop_reach(members(reclasses), promotions)


def _reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach_pairs(read_table(spark, data_dir, "reclasses"),
                       read_table(spark, data_dir, "class_promotions"))


def class_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class each character holds or reaches, numbered by (char_id, class_name)."""
    reach = _reach(spark, data_dir)
    return global_positions(reach, ["char_id", "class_name"]).select(
        "char_id", "class_name", F.col("position").cast("bigint"))


def usable_weapons(reach: DataFrame, class_weapons: DataFrame) -> DataFrame:
    """Distinct (char_id, weapon_type) open through a reached class, rank ignored."""
    weapons = bounded_broadcast(class_weapons.select("class_name", "weapon_type").distinct())
    return reach.join(weapons, "class_name").select("char_id", "weapon_type").distinct()


def weapon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct characters able to use each weapon type, largest first."""
    reach = _reach(spark, data_dir)
    usable = usable_weapons(reach, read_table(spark, data_dir, "class_weapons"))
    counts = usable.groupBy("weapon_type").agg(F.count(F.lit(1)).alias("n_characters"))
    # One row per weapon type: a handful of rows, so one ordered window is cheap.
    order = Window.orderBy(F.col("n_characters").desc(), F.col("weapon_type"))
    return counts.select("weapon_type", "n_characters",
                         F.row_number().over(order).cast("int").alias("position"))


def class_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters holding or reaching each catalogue class, zero included."""
    classes = (read_table(spark, data_dir, "unit_classes")
               .groupBy("class_name").agg(F.first("is_promoted").alias("is_promoted")))
    counts = (_reach(spark, data_dir).groupBy("class_name")
              .agg(F.count(F.lit(1)).alias("n_characters")))
    return (classes.join(counts, "class_name", "left")
            .select("class_name", "is_promoted",
                    F.coalesce(F.col("n_characters"), F.lit(0)).cast("bigint").alias("n_characters")))


def weapon_rank_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best weapon rank per character and weapon type over its reached classes."""
    reach = _reach(spark, data_dir)
    ranked = (read_table(spark, data_dir, "class_weapons")
              .select("class_name", "weapon_type", rank_level(F.col("max_rank")).alias("level"))
              .filter(F.col("level").isNotNull())
              .groupBy("class_name", "weapon_type").agg(F.max("level").alias("level")))
    return (reach.join(bounded_broadcast(ranked), "class_name")
            .groupBy("char_id", "weapon_type")
            .agg(F.max("level").alias("level"), F.count(F.lit(1)).alias("n_classes"))
            .select("char_id", "weapon_type", rank_letter(F.col("level")).alias("best_rank"),
                    F.col("n_classes").cast("bigint")))


def character_routes(roster: DataFrame) -> DataFrame:
    """(char_id, route) for each story route any of the character's rows is on."""
    flags = (roster.groupBy("char_id")
             .agg(F.bool_or("route_dawn").alias("dawn"), F.bool_or("route_dusk").alias("dusk"),
                  F.bool_or("route_twilight").alias("twilight")))
    return (flags.select("char_id", F.explode(F.array(
        F.when(F.col("dawn"), F.lit("dawn")),
        F.when(F.col("dusk"), F.lit("dusk")),
        F.when(F.col("twilight"), F.lit("twilight")))).alias("route"))
        .filter(F.col("route").isNotNull()))


def weapon_coverage_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters per story route able to use each weapon type."""
    usable = usable_weapons(_reach(spark, data_dir), read_table(spark, data_dir, "class_weapons"))
    routes = character_routes(read_table(spark, data_dir, "roster"))
    return (usable.join(routes, "char_id")
            .groupBy("route", "weapon_type").agg(F.count(F.lit(1)).alias("n_characters")))


def route_team_weapon_odds(spark: SparkSession, data_dir: str, max_size: int = 16) -> DataFrame:
    """Teams of each size on a story route, and those with a member able to use a weapon type.

    Counts are exact, and null past 38 digits. The chance comes from the
    ratios of successive picks, so it needs no large number.
    """
    on_route = (character_routes(read_table(spark, data_dir, "roster"))
                .groupBy("route").agg(F.count("char_id").alias("n_characters")))
    n, m, k = F.col("n_characters"), F.col("n_users"), F.col("team_size")
    rows = (weapon_coverage_by_route(spark, data_dir).withColumnRenamed("n_characters", "n_users")
            .join(on_route, "route")
            .withColumn("team_size", F.explode(F.sequence(F.lit(1), F.lit(max_size)))))
    none_able = F.aggregate(F.sequence(F.lit(0), k - 1), F.lit(0.0), lambda acc, i: acc + F.log1p(-m / (n - i)))
    teams = choose_exact(n, k)
    return rows.select("route", "weapon_type", "team_size", "n_characters", "n_users", teams.alias("n_teams"),
                       (teams - choose_exact(n - m, k)).cast("decimal(38,0)").alias("n_able_teams"),
                       F.when(k > n, F.lit(None)).when(k > n - m, F.lit(1.0))
                       .otherwise(-F.expm1(none_able)).alias("chance"))


def class_reach_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class reached by any number of promotions, with the fewest needed."""
    return transitive_reach(members(read_table(spark, data_dir, "reclasses")),
                            read_table(spark, data_dir, "class_promotions"))


def class_line_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of classes linked by promotions, named by their smallest class."""
    promotions = read_table(spark, data_dir, "class_promotions")
    nodes = (read_table(spark, data_dir, "unit_classes").select(F.col("class_name").alias("node"))
             .unionByName(promotions.select(F.col("promoted_class").alias("node")))
             .unionByName(promotions.select(F.col("base_class").alias("node")))
             .distinct())
    labels = connected_components(nodes, promotions, node="node",
                                  left="base_class", right="promoted_class")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("class_name"), "component", "component_size"))


def class_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters able to switch to both classes of a pair, with Jaccard overlap.

    Characters with the same set of classes add the same pairs, so they are
    counted together first; pairs are then drawn once per distinct class set
    and weighted by how many characters hold it.
    """
    holders = (read_table(spark, data_dir, "reclasses")
               .select("char_id", F.col("base_class_name").alias("class_name")).distinct())
    per_class = holders.groupBy("class_name").agg(F.count(F.lit(1)).alias("n_holders"))
    class_sets = (holders.groupBy("char_id")
                  .agg(F.array_sort(F.collect_list("class_name")).alias("classes"))
                  .filter(F.size("classes") >= 2)
                  .groupBy("classes").agg(F.count(F.lit(1)).alias("weight")))
    pairs = (class_sets
             .select("weight", F.posexplode("classes").alias("i", "class_a"), "classes")
             .select("weight", "class_a",
                     F.explode(F.slice("classes", F.col("i") + 2, F.size("classes"))).alias("class_b"))
             .groupBy("class_a", "class_b").agg(F.sum("weight").alias("n_both")))
    a = bounded_broadcast(per_class.select(F.col("class_name").alias("class_a"),
                                           F.col("n_holders").alias("n_a")))
    b = bounded_broadcast(per_class.select(F.col("class_name").alias("class_b"),
                                           F.col("n_holders").alias("n_b")))
    return (pairs.join(a, "class_a").join(b, "class_b")
            .select("class_a", "class_b", F.col("n_both").cast("bigint"),
                    F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
                    F.try_divide(F.col("n_both"), F.col("n_a") + F.col("n_b") - F.col("n_both"))
                    .cast("double").alias("jaccard")))


def character_genders(roster: DataFrame) -> DataFrame:
    """(char_id, gender) for characters whose every row agrees on one flag."""
    male = F.coalesce(F.col("is_male") & ~F.col("is_female"), F.lit(False))
    female = F.coalesce(F.col("is_female") & ~F.col("is_male"), F.lit(False))
    return (roster.groupBy("char_id")
            .agg(F.bool_and(male).alias("m"), F.bool_and(female).alias("f"))
            .select("char_id", F.when(F.col("m"), F.lit("male"))
                    .when(F.col("f"), F.lit("female")).alias("gender"))
            .filter(F.col("gender").isNotNull()))


def gender_eligible_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached classes that the character's gender may use."""
    reach = _reach(spark, data_dir)
    genders = character_genders(read_table(spark, data_dir, "roster"))
    allowed = (read_table(spark, data_dir, "unit_classes").groupBy("class_name")
               .agg(F.bool_or("can_be_male").alias("for_male"),
                    F.bool_or("can_be_female").alias("for_female")))
    return (reach.join(genders, "char_id")
            .join(bounded_broadcast(allowed), "class_name")
            .filter(F.when(F.col("gender") == "male", F.col("for_male"))
                    .otherwise(F.col("for_female")))
            .select("char_id", "class_name", "gender"))


def class_weapon_coverage_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters able to use each weapon type through classes open to their gender."""
    weapons = read_table(spark, data_dir, "class_weapons").select("class_name", "weapon_type").distinct()
    return (gender_eligible_reach(spark, data_dir).join(bounded_broadcast(weapons), "class_name")
            .select("char_id", "gender", "weapon_type").distinct()
            .groupBy("weapon_type").agg(F.count(F.lit(1)).alias("n_characters"),
                                        F.count_if(F.col("gender") == "male").alias("n_male"),
                                        F.count_if(F.col("gender") == "female").alias("n_female")))


def weapon_access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters for every mix of story route, gender and usable weapon type, subtotals included.

    Null stands for any route (or none), either gender or any weapon type. Each
    character is brought into one row with its routes and weapon types first, so
    every mix it fits counts it once, and nothing needs a distinct count.
    """
    weapons = read_table(spark, data_dir, "class_weapons").select("class_name", "weapon_type").distinct()
    armed = (gender_eligible_reach(spark, data_dir).join(bounded_broadcast(weapons), "class_name")
             .groupBy("char_id", "gender").agg(F.collect_set("weapon_type").alias("weapons")))
    routes = (character_routes(read_table(spark, data_dir, "roster"))
              .groupBy("char_id").agg(F.collect_set("route").alias("routes")))

    def or_any(values: Column) -> Column:
        return F.explode(F.concat(F.coalesce(values, F.array().cast("array<string>")), F.array(F.lit(None).cast("string"))))

    return (armed.join(routes, "char_id", "left")
            .select(or_any(F.col("routes")).alias("route"), "gender", "weapons")
            .select("route", or_any(F.array("gender")).alias("gender"), "weapons")
            .select("route", "gender", or_any(F.col("weapons")).alias("weapon_type"))
            .groupBy("route", "gender", "weapon_type").agg(F.count(F.lit(1)).alias("n_characters")))


# Reference SQL (DuckDB dialect) stating what each job returns, over the
# tables registered as views under their own names. Tests compare the jobs
# with these on small inputs.

REACH_CTE = """
reach AS (
    SELECT char_id, base_class_name AS class_name FROM reclasses
    UNION
    SELECT r.char_id, p.promoted_class FROM reclasses r
    JOIN class_promotions p ON p.base_class = r.base_class_name
)"""

CLASS_REACH_SQL = f"""
WITH {REACH_CTE}
SELECT char_id, class_name,
       row_number() OVER (ORDER BY char_id, class_name) AS position
FROM reach
"""

WEAPON_COVERAGE_SQL = f"""
WITH {REACH_CTE},
usable AS (
    SELECT DISTINCT r.char_id, w.weapon_type FROM reach r
    JOIN class_weapons w ON w.class_name = r.class_name
)
SELECT weapon_type, count(*) AS n_characters,
       CAST(row_number() OVER (ORDER BY count(*) DESC, weapon_type) AS INTEGER) AS position
FROM usable GROUP BY weapon_type
"""

CLASS_REACH_COUNTS_SQL = f"""
WITH {REACH_CTE},
counted AS (SELECT class_name, count(*) AS n FROM reach GROUP BY class_name)
SELECT u.class_name, u.is_promoted, coalesce(c.n, 0) AS n_characters
FROM (SELECT DISTINCT class_name, is_promoted FROM unit_classes) u
LEFT JOIN counted c ON c.class_name = u.class_name
"""

WEAPON_RANK_REACH_SQL = f"""
WITH {REACH_CTE},
ranked AS (
    SELECT class_name, weapon_type,
           max(list_position(['E', 'D', 'C', 'B', 'A', 'S'], max_rank)) AS level
    FROM class_weapons WHERE max_rank IN ('E', 'D', 'C', 'B', 'A', 'S')
    GROUP BY class_name, weapon_type
)
SELECT r.char_id, k.weapon_type,
       (['E', 'D', 'C', 'B', 'A', 'S'])[max(k.level)] AS best_rank,
       count(*) AS n_classes
FROM reach r JOIN ranked k ON k.class_name = r.class_name
GROUP BY r.char_id, k.weapon_type
"""

WEAPON_COVERAGE_BY_ROUTE_SQL = f"""
WITH {REACH_CTE},
usable AS (
    SELECT DISTINCT r.char_id, w.weapon_type FROM reach r
    JOIN class_weapons w ON w.class_name = r.class_name
),
routes AS (
    SELECT char_id, 'dawn' AS route FROM roster WHERE route_dawn
    UNION SELECT char_id, 'dusk' FROM roster WHERE route_dusk
    UNION SELECT char_id, 'twilight' FROM roster WHERE route_twilight
)
SELECT route, weapon_type, count(DISTINCT u.char_id) AS n_characters
FROM usable u JOIN routes t ON t.char_id = u.char_id
GROUP BY route, weapon_type
"""

CLASS_REACH_CLOSURE_SQL = """
WITH RECURSIVE walk(char_id, class_name, hops) AS (
    SELECT char_id, base_class_name, 0 FROM reclasses
    UNION
    SELECT w.char_id, p.promoted_class, w.hops + 1 FROM walk w
    JOIN class_promotions p ON p.base_class = w.class_name
    WHERE w.hops < (SELECT count(*) FROM class_promotions)
)
SELECT char_id, class_name, CAST(min(hops) AS INTEGER) AS hops
FROM walk GROUP BY char_id, class_name
"""

CLASS_LINE_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
    SELECT class_name AS node FROM unit_classes
    UNION SELECT promoted_class FROM class_promotions
    UNION SELECT base_class FROM class_promotions
),
links AS (
    SELECT base_class AS a, promoted_class AS b FROM class_promotions
    UNION SELECT promoted_class, base_class FROM class_promotions
),
walk(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT w.node, l.b FROM walk w JOIN links l ON l.a = w.other
),
labelled AS (SELECT node, min(other) AS component FROM walk GROUP BY node)
SELECT node AS class_name, component,
       count(*) OVER (PARTITION BY component) AS component_size
FROM labelled
"""

CLASS_PAIR_OVERLAP_SQL = """
WITH h AS (SELECT DISTINCT char_id, base_class_name AS c FROM reclasses),
n AS (SELECT c, count(*) AS k FROM h GROUP BY c)
SELECT a.c AS class_a, b.c AS class_b, count(*) AS n_both, na.k AS n_a, nb.k AS n_b,
       CAST(count(*) AS DOUBLE) / (na.k + nb.k - count(*)) AS jaccard
FROM h a JOIN h b ON a.char_id = b.char_id AND a.c < b.c
JOIN n na ON na.c = a.c JOIN n nb ON nb.c = b.c
GROUP BY a.c, b.c, na.k, nb.k
"""

GENDER_ELIGIBLE_REACH_SQL = f"""
WITH {REACH_CTE},
g AS (
    SELECT char_id,
           CASE WHEN bool_and(coalesce(is_male AND NOT is_female, false)) THEN 'male'
                WHEN bool_and(coalesce(is_female AND NOT is_male, false)) THEN 'female' END AS gender
    FROM roster GROUP BY char_id
),
e AS (
    SELECT class_name, bool_or(can_be_male) AS m, bool_or(can_be_female) AS f
    FROM unit_classes GROUP BY class_name
)
SELECT r.char_id, r.class_name, g.gender
FROM reach r JOIN g ON g.char_id = r.char_id JOIN e ON e.class_name = r.class_name
WHERE g.gender IS NOT NULL AND CASE WHEN g.gender = 'male' THEN e.m ELSE e.f END
"""

CLASS_WEAPON_COVERAGE_BY_GENDER_SQL = f"""
SELECT w.weapon_type, count(DISTINCT u.char_id) AS n_characters,
       count(DISTINCT u.char_id) FILTER (WHERE u.gender = 'male') AS n_male,
       count(DISTINCT u.char_id) FILTER (WHERE u.gender = 'female') AS n_female
FROM ({GENDER_ELIGIBLE_REACH_SQL}) u JOIN class_weapons w ON w.class_name = u.class_name
GROUP BY w.weapon_type
"""

WEAPON_ACCESS_ROLLUP_SQL = f"""
WITH armed AS (
    SELECT DISTINCT u.char_id, u.gender, w.weapon_type
    FROM ({GENDER_ELIGIBLE_REACH_SQL}) u JOIN class_weapons w ON w.class_name = u.class_name
),
routes AS (
    SELECT char_id, 'dawn' AS route FROM roster WHERE route_dawn
    UNION SELECT char_id, 'dusk' FROM roster WHERE route_dusk
    UNION SELECT char_id, 'twilight' FROM roster WHERE route_twilight
    UNION SELECT char_id, NULL FROM roster
)
SELECT r.route, CASE WHEN g.kept THEN a.gender END AS gender, CASE WHEN w.kept THEN a.weapon_type END AS weapon_type,
       count(DISTINCT a.char_id) AS n_characters
FROM armed a JOIN routes r ON r.char_id = a.char_id
CROSS JOIN (VALUES (true), (false)) g(kept) CROSS JOIN (VALUES (true), (false)) w(kept)
GROUP BY ALL
"""
