"""Teams of characters who together can use every weapon type."""

from __future__ import annotations

from decimal import Decimal
from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.sources.tables import read_tables

ROUTES = ("dawn", "dusk", "twilight")
# Each set of weapon types is one row at the driver, so at most 2^16 rows a route.
MOST_WEAPON_TYPES = 16
TEAM = "route string, n_characters long, team_size int, n_teams decimal(38,0), members array<string>"


def smallest_cover(n_types: int, groups: dict[int, tuple[int, str]]) -> tuple[int | None, int, list[str] | None]:
    """(size, number of teams, members of one) for the smallest teams with all of ``n_types`` types.

    ``groups`` gives, for each set of types as a bit mask, how many characters
    bring exactly these and the name of one. Teams that miss a type are taken
    off by inclusion and exclusion over the types a team may be limited to.
    """
    full = (1 << n_types) - 1
    within = [groups.get(mask, (0,))[0] for mask in range(full + 1)]
    for bit in range(n_types):
        for mask in range(full + 1):
            if mask >> bit & 1:
                within[mask] += within[mask ^ 1 << bit]
    reached: dict[int, list[str]] = {0: []}
    for size in range(n_types + 1):
        if full in reached:
            teams = sum((-1) ** (n_types - mask.bit_count()) * comb(n, size) for mask, n in enumerate(within))
            return size, teams, reached[full]
        # In a smallest team everyone adds a type, so no two members bring the same set.
        reached = {covered | mask: [*members, name] for covered, members in reached.items()
                   for mask, (_, name) in groups.items() if mask | covered != covered}
    return None, 0, None


def smallest_full_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per story route, the fewest characters who bring every weapon type, and how many such teams exist.

    Characters are first grouped by the set of types that the classes they join
    with allow; only these groups, a few hundred at nine types, leave the executors.
    """
    starting, class_weapons, weapon_types = read_tables(spark, data_dir, "starting_stats", "class_weapons", "weapon_types")
    types = weapon_types.select("weapon_type").filter("weapon_type IS NOT NULL").distinct()
    n_types = types.count()
    if n_types > MOST_WEAPON_TYPES:
        raise ValueError(f"{n_types} weapon types, {MOST_WEAPON_TYPES} at most")
    bits = types.withColumn("bit", F.expr("shiftleft(1L, row_number() OVER (ORDER BY weapon_type) - 1)"))
    brought = (class_weapons.join(bits, "weapon_type").groupBy("class_name").agg(F.bit_or("bit").alias("types")))
    routes = F.explode(F.array(*[F.when(F.col(f"in_{r}"), F.lit(r)) for r in ROUTES])).alias("route")
    groups = (starting.select("char_id", "class_name", routes).filter("route IS NOT NULL AND char_id IS NOT NULL")
              .join(brought, "class_name", "left")
              .groupBy("route", "char_id").agg(F.coalesce(F.bit_or("types"), F.lit(0)).alias("types"))
              .groupBy("route", "types").agg(F.count(F.lit(1)).alias("n"), F.min("char_id").alias("name")).collect())
    rows = []
    for route in ROUTES:
        held = {g.types: (g.n, g.name) for g in groups if g.route == route}
        size, teams, members = smallest_cover(n_types, held)
        rows.append((route, sum(n for n, _ in held.values()), size, Decimal(teams) if teams < 10 ** 38 else None, members))
    return spark.createDataFrame(rows, TEAM)
