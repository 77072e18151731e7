"""Jobs over the published poll standings and their cohort flags.

An entry is a (char_id, game) of ``poll_votes``: the same name under two
games is two entries. ``poll_flags`` puts an entry in the left cohort (male
only) or the right cohort (female only); both, neither, a null flag or no
flag row puts it in no cohort. Names compare byte-exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierkit.functions.combinatorics import choose_three_exact, choose_two_exact
from tierkit.operators.ordering import global_positions, top_k_per_group
from tierkit.sources.tables import read_table

ENTRY = ["char_id", "game"]


def entries(votes: DataFrame) -> DataFrame:
    """Distinct poll entries with their stored ranking and votes."""
    return votes.select("ranking", "char_id", "game", "votes").distinct()


def flagged_entries(votes: DataFrame, flags: DataFrame) -> DataFrame:
    """Entries with their flags and cohort: 'left', 'right' or null."""
    f = flags.select("char_id", "game", "is_male", "is_female").distinct()
    cohort = (F.when(F.col("is_male") & ~F.col("is_female"), F.lit("left"))
              .when(F.col("is_female") & ~F.col("is_male"), F.lit("right")))
    return (entries(votes).join(f.withColumn("_flag_row", F.lit(True)), ENTRY, "left")
            .withColumn("cohort", cohort))


def _cohort_positions(spark: SparkSession, data_dir: str, by_game: bool) -> DataFrame:
    flagged = flagged_entries(read_table(spark, data_dir, "poll_votes"),
                              read_table(spark, data_dir, "poll_flags"))
    ranked = flagged.filter(F.col("cohort").isNotNull()).select(
        "cohort", "char_id", "game", "ranking", "votes")
    if by_game:
        return global_positions(ranked, ["ranking", "char_id"], partition_by=["game", "cohort"])
    return global_positions(ranked, ["ranking", "char_id", "game"], partition_by=["cohort"])


def cohort_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free numbers of the entries of each cohort by stored ranking, over the whole poll."""
    pos = _cohort_positions(spark, data_dir, by_game=False)
    return pos.select("cohort", F.col("position").cast("bigint"), "char_id", "game", "ranking", "votes")


def poll_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-th left entry paired with the k-th right entry; surplus right entries dropped."""
    pos = _cohort_positions(spark, data_dir, by_game=False)
    left = pos.filter(F.col("cohort") == "left").select(
        "position", F.col("char_id").alias("left_char_id"), F.col("game").alias("left_game"))
    right = pos.filter(F.col("cohort") == "right").select(
        "position", F.col("char_id").alias("right_char_id"), F.col("game").alias("right_game"))
    return (left.join(right, "position", "left")
            .select(F.col("position").cast("bigint"), "left_char_id", "left_game",
                    "right_char_id", "right_game"))


def poll_pairing_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left and right entries paired by rank within each game."""
    pos = _cohort_positions(spark, data_dir, by_game=True)
    left = pos.filter(F.col("cohort") == "left").select(
        "game", "position", F.col("char_id").alias("left_char_id"))
    right = pos.filter(F.col("cohort") == "right").select(
        "game", "position", F.col("char_id").alias("right_char_id"))
    return (left.join(right, ["game", "position"], "left")
            .select("game", F.col("position").cast("bigint"), "left_char_id", "right_char_id"))


def poll_standings_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-ranked entries of each game."""
    top = top_k_per_group(entries(read_table(spark, data_dir, "poll_votes")), ["game"],
                          ["ranking", "char_id"], k, out="place")
    return top.select("game", F.col("place").cast("int"), "char_id", "ranking", "votes")


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry names used under two or more games."""
    pairs = read_table(spark, data_dir, "poll_votes").select(*ENTRY).distinct()
    return (pairs.groupBy("char_id")
            .agg(F.count(F.lit(1)).alias("n_games"), F.array_sort(F.collect_list("game")).alias("games"))
            .filter(F.col("n_games") >= 2))


def cohort_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, how entries fall into the cohorts, both, neither, unknown or unflagged."""
    flagged = flagged_entries(read_table(spark, data_dir, "poll_votes"),
                              read_table(spark, data_dir, "poll_flags"))
    per_entry = flagged.select("game", "char_id", "is_male", "is_female", "_flag_row").distinct()
    unflagged = F.col("_flag_row").isNull()
    null_flag = ~unflagged & (F.col("is_male").isNull() | F.col("is_female").isNull())
    known = ~unflagged & ~null_flag

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return per_entry.groupBy("game").agg(
        F.count(F.lit(1)).alias("n_entries"),
        n(known & F.col("is_male") & ~F.col("is_female")).alias("n_left"),
        n(known & F.col("is_female") & ~F.col("is_male")).alias("n_right"),
        n(known & F.col("is_male") & F.col("is_female")).alias("n_both"),
        n(known & ~F.col("is_male") & ~F.col("is_female")).alias("n_neither"),
        n(null_flag).alias("n_null_flag"),
        n(unflagged).alias("n_unflagged"))


def ranking_vote_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries holding more votes than the entry ranked just before them."""
    ordered = global_positions(entries(read_table(spark, data_dir, "poll_votes")),
                               ["ranking", "char_id", "game"])
    prev = ordered.select((F.col("position") + 1).alias("position"),
                          F.col("char_id").alias("prev_char_id"), F.col("game").alias("prev_game"),
                          F.col("ranking").alias("prev_ranking"), F.col("votes").alias("prev_votes"))
    return (ordered.join(prev, "position")
            .filter(F.col("votes") > F.col("prev_votes"))
            .select("char_id", "game", "ranking", "votes",
                    "prev_char_id", "prev_game", "prev_ranking", "prev_votes"))


def approx_vote_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of published votes per game, rank error at most n / accuracy."""
    e = entries(read_table(spark, data_dir, "poll_votes")).filter(F.col("votes").isNotNull())
    q = F.percentile_approx("votes", [0.5, 0.9], accuracy)
    return (e.groupBy("game").agg(F.count(F.lit(1)).alias("n_entries"), q.alias("q"))
            .select("game", "n_entries", F.col("q")[0].cast("int").alias("votes_p50"),
                    F.col("q")[1].cast("int").alias("votes_p90")))


def poll_vote_totals_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published votes per game with its leading entry and share of all votes."""
    e = entries(read_table(spark, data_dir, "poll_votes"))
    # The smallest (-votes, ranking, char_id) is the entry with most votes,
    # ties to the better ranking, then the smaller name.
    leader = F.min(F.when(F.col("votes").isNotNull(),
                          F.struct((-F.col("votes").cast("long")).alias("v"),
                                   F.col("ranking").alias("r"), F.col("char_id").alias("c"))))
    per_game = e.groupBy("game").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.coalesce(F.sum(F.col("votes").cast("long")), F.lit(0)).cast("bigint").alias("total_votes"),
        F.count(F.when(F.col("votes").isNull(), F.lit(1))).cast("bigint").alias("n_null_votes"),
        leader.alias("leader"))
    # One row per game: the grand total is a window over a handful of rows.
    grand = F.sum("total_votes").over(Window.partitionBy())
    return per_game.select("game", "n_entries", "total_votes", "n_null_votes",
                           F.col("leader.c").alias("top_char_id"),
                           F.try_divide(F.col("total_votes"), grand).cast("double").alias("share"))


def game_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per game and the exact numbers of pairs and trios of them."""
    pairs = read_table(spark, data_dir, "poll_votes").select(*ENTRY).distinct()
    return (pairs.groupBy("game").agg(F.count(F.lit(1)).alias("n_entries"))
            .select("game", "n_entries", choose_two_exact(F.col("n_entries")).alias("pairs"),
                    choose_three_exact(F.col("n_entries")).alias("trios")))


# Reference SQL (DuckDB dialect) stating what each job returns, over the
# tables registered as views under their own names.

COHORT_CTE = """
e AS (SELECT DISTINCT ranking, char_id, game, votes FROM poll_votes),
f AS (SELECT DISTINCT char_id, game, is_male, is_female FROM poll_flags),
c AS (
    SELECT e.*, CASE WHEN f.is_male AND NOT f.is_female THEN 'left'
                     WHEN f.is_female AND NOT f.is_male THEN 'right' END AS cohort
    FROM e LEFT JOIN f ON f.char_id = e.char_id AND f.game = e.game
)"""

COHORT_POSITIONS_SQL = f"""
WITH {COHORT_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY ranking, char_id, game) AS position
      FROM c WHERE cohort IS NOT NULL)
SELECT cohort, position, char_id, game, ranking, votes FROM p
"""

POLL_PAIRING_SQL = f"""
WITH {COHORT_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY ranking, char_id, game) AS position
      FROM c WHERE cohort IS NOT NULL)
SELECT l.position, l.char_id AS left_char_id, l.game AS left_game,
       r.char_id AS right_char_id, r.game AS right_game
FROM p l LEFT JOIN p r ON r.cohort = 'right' AND r.position = l.position
WHERE l.cohort = 'left'
"""

POLL_PAIRING_BY_GAME_SQL = f"""
WITH {COHORT_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY game, cohort ORDER BY ranking, char_id) AS position
      FROM c WHERE cohort IS NOT NULL)
SELECT l.game, l.position, l.char_id AS left_char_id, r.char_id AS right_char_id
FROM p l LEFT JOIN p r ON r.cohort = 'right' AND r.game = l.game AND r.position = l.position
WHERE l.cohort = 'left'
"""

POLL_STANDINGS_TOP_K_SQL = """
WITH e AS (SELECT DISTINCT ranking, char_id, game, votes FROM poll_votes),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY game ORDER BY ranking, char_id) AS INTEGER) AS place FROM e)
SELECT game, place, char_id, ranking, votes FROM p WHERE place <= 10
"""

NAME_COLLISIONS_SQL = """
SELECT char_id, count(*) AS n_games, list_sort(list(game)) AS games
FROM (SELECT DISTINCT char_id, game FROM poll_votes)
GROUP BY char_id HAVING count(*) >= 2
"""

COHORT_FLAG_AUDIT_SQL = """
WITH e AS (SELECT DISTINCT char_id, game FROM poll_votes),
f AS (SELECT DISTINCT char_id, game, is_male, is_female, true AS present FROM poll_flags),
j AS (SELECT e.game, f.* EXCLUDE (char_id, game) FROM e LEFT JOIN f ON f.char_id = e.char_id AND f.game = e.game)
SELECT game, count(*) AS n_entries,
    count(*) FILTER (WHERE present AND is_male AND NOT is_female) AS n_left,
    count(*) FILTER (WHERE present AND is_female AND NOT is_male) AS n_right,
    count(*) FILTER (WHERE present AND is_male AND is_female) AS n_both,
    count(*) FILTER (WHERE present AND NOT is_male AND NOT is_female) AS n_neither,
    count(*) FILTER (WHERE present AND (is_male IS NULL OR is_female IS NULL)) AS n_null_flag,
    count(*) FILTER (WHERE present IS NULL) AS n_unflagged
FROM j GROUP BY game
"""

RANKING_VOTE_DISAGREEMENTS_SQL = """
WITH e AS (SELECT DISTINCT ranking, char_id, game, votes FROM poll_votes),
o AS (SELECT *, lag(char_id) OVER w AS prev_char_id, lag(game) OVER w AS prev_game,
             lag(ranking) OVER w AS prev_ranking, lag(votes) OVER w AS prev_votes
      FROM e WINDOW w AS (ORDER BY ranking, char_id, game))
SELECT char_id, game, ranking, votes, prev_char_id, prev_game, prev_ranking, prev_votes
FROM o WHERE votes > prev_votes
"""

POLL_VOTE_TOTALS_BY_GAME_SQL = """
WITH e AS (SELECT DISTINCT ranking, char_id, game, votes FROM poll_votes),
g AS (SELECT game, count(*) AS n_entries, CAST(coalesce(sum(votes), 0) AS BIGINT) AS total_votes,
             count(*) FILTER (WHERE votes IS NULL) AS n_null_votes
      FROM e GROUP BY game),
t AS (SELECT game, char_id FROM (
        SELECT game, char_id, row_number() OVER (PARTITION BY game ORDER BY votes DESC, ranking, char_id) AS r
        FROM e WHERE votes IS NOT NULL) WHERE r = 1)
SELECT g.game, g.n_entries, g.total_votes, g.n_null_votes, t.char_id AS top_char_id,
       CAST(g.total_votes AS DOUBLE) / sum(g.total_votes) OVER () AS share
FROM g LEFT JOIN t ON t.game = g.game
"""

GAME_PAIR_COUNTS_SQL = """
WITH g AS (SELECT game, count(*) AS n FROM (SELECT DISTINCT char_id, game FROM poll_votes) GROUP BY game)
SELECT game, n AS n_entries,
       CAST(CAST(n AS HUGEINT) * (n - 1) // 2 AS DECIMAL(38, 0)) AS pairs,
       CAST(CAST(n AS HUGEINT) * (n - 1) * (n - 2) // 6 AS DECIMAL(38, 0)) AS trios
FROM g
"""
