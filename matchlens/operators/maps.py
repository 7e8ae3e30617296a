"""Map durations, ultimate usage and map-level consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expressions import exact_rounded_mean, is_win, map_key_present, sorted_join
from matchlens.operators._sql import rounded_sql


def avg_map_duration(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Row-weighted mean duration per (map, map_type), rounded to whole seconds.

    Every player row counts, so maps with more rows weigh more.  NULL when the
    group has no duration.
    """
    out = df.groupBy("map", "map_type").agg(
        exact_rounded_mean("map_duration", 0).alias("avg_duration_sec"))
    out = out.select("map", "avg_duration_sec", "map_type")
    return out.orderBy(F.desc_nulls_first("avg_duration_sec")) if ordered else out


AVG_MAP_DURATION_SQL = f"""
SELECT map, {rounded_sql("SUM(map_duration)", "COUNT(map_duration)", 0)} AS avg_duration_sec, map_type
FROM player_maps GROUP BY map, map_type
"""


def avg_ultimates_by_role(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Mean ultimates used per role, rounded to a whole number; roles without values are absent."""
    out = (df.where(F.col("ultimates_used").isNotNull())
           .groupBy("role").agg(exact_rounded_mean("ultimates_used", 0).alias("avg_ults_used")))
    return out.orderBy(F.desc("avg_ults_used")) if ordered else out


AVG_ULTIMATES_BY_ROLE_SQL = f"""
SELECT role, {rounded_sql("SUM(ultimates_used)", "COUNT(*)", 0)} AS avg_ults_used
FROM player_maps WHERE ultimates_used IS NOT NULL GROUP BY role
"""

MAX_ULTIMATE_COLUMNS = ["match_id", "player", "team", "ultimates_used", "map", "map_number",
                        "starting_hero", "role"]


def max_ultimate_rows(df: DataFrame) -> DataFrame:
    """Every row whose ultimates used equals the table's maximum, repeats included.

    The maximum is an uncorrelated scalar subquery: one aggregate, then a
    filter on the scan, with no join.
    """
    top = df.agg(F.max("ultimates_used")).scalar()
    return df.where(F.col("ultimates_used") == top).select(*MAX_ULTIMATE_COLUMNS)


MAX_ULTIMATE_ROWS_SQL = """
SELECT match_id, player, team, ultimates_used, map, map_number, starting_hero, role
FROM player_maps WHERE ultimates_used = (SELECT MAX(ultimates_used) FROM player_maps)
"""


def longest_shortest_maps(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Maps played with the longest and the shortest duration, ties included.

    Candidates are distinct (match_id, map_number, map, map_duration) with a
    duration and both key fields.  Instead of ranking every candidate in one
    global window (a single partition), candidates are counted per duration;
    the extremes and their ranks follow from that histogram as at most two
    rows, which are joined back by duration.  ``teams`` lists the map's
    distinct teams in binary order joined by ' vs ', computed only for the
    maps that are kept.
    """
    cand = (df.where(F.col("map_duration").isNotNull() & map_key_present())
            .select("match_id", "map_number", "map", "map_duration").distinct())
    hist = cand.groupBy("map_duration").agg(F.count(F.lit(1)).alias("n"))
    stats = hist.agg(F.sum("n").alias("total"),
                     F.max(F.struct("map_duration", "n")).alias("hi"),
                     F.min(F.struct("map_duration", "n")).alias("lo"))
    total = F.col("total")
    extremes = stats.select(F.explode(F.array(
        F.struct(F.col("hi.map_duration").alias("d"), F.lit(1).cast("long").alias("max_rank"),
                 (total - F.col("hi.n") + 1).cast("long").alias("min_rank")),
        F.struct(F.col("lo.map_duration").alias("d"),
                 (total - F.col("lo.n") + 1).cast("long").alias("max_rank"),
                 F.lit(1).cast("long").alias("min_rank")))).alias("e")).select("e.*").distinct()
    # `extremes` has at most two rows by construction.
    kept = (cand.join(F.broadcast(extremes), cand["map_duration"] == extremes["d"])
            .drop("d"))
    keys = kept.select("match_id", "map_number").distinct()
    teams = (df.join(keys, ["match_id", "map_number"], "left_semi")
             .groupBy("match_id", "map_number")
             .agg(sorted_join(F.collect_set("team"), " vs ").alias("teams")))
    out = kept.join(teams, ["match_id", "map_number"], "left").select(
        "match_id", "map_number", "map", "map_duration", "teams", "max_rank", "min_rank")
    return out.orderBy(F.desc("map_duration")) if ordered else out


LONGEST_SHORTEST_MAPS_SQL = """
WITH c AS (SELECT DISTINCT match_id, map_number, map, map_duration FROM player_maps
           WHERE map_duration IS NOT NULL AND match_id IS NOT NULL AND map_number IS NOT NULL),
t AS (SELECT match_id, map_number,
             array_to_string(list_sort(list_distinct(list(team) FILTER (WHERE team IS NOT NULL))), ' vs ') AS teams
      FROM player_maps GROUP BY match_id, map_number),
r AS (SELECT c.*, CAST(RANK() OVER (ORDER BY map_duration DESC) AS BIGINT) AS max_rank,
             CAST(RANK() OVER (ORDER BY map_duration ASC) AS BIGINT) AS min_rank FROM c)
SELECT r.match_id, r.map_number, r.map, r.map_duration, NULLIF(t.teams, '') AS teams, r.max_rank, r.min_rank
FROM r LEFT JOIN t ON t.match_id = r.match_id AND t.map_number = r.map_number
WHERE r.max_rank = 1 OR r.min_rank = 1
"""


def map_duration_conflicts(df: DataFrame) -> DataFrame:
    """Maps whose rows hold two or more distinct durations (NULLs ignored)."""
    per_map = (df.where(map_key_present() & F.col("map_duration").isNotNull())
               .groupBy("match_id", "map_number")
               .agg(F.size(F.collect_set("map_duration")).cast("long").alias("distinct_durations"),
                    F.min("map_duration").alias("min_duration"),
                    F.max("map_duration").alias("max_duration")))
    return per_map.where(F.col("distinct_durations") >= 2)


MAP_DURATION_CONFLICTS_SQL = """
SELECT match_id, map_number, COUNT(DISTINCT map_duration) AS distinct_durations,
       MIN(map_duration) AS min_duration, MAX(map_duration) AS max_duration
FROM player_maps WHERE match_id IS NOT NULL AND map_number IS NOT NULL AND map_duration IS NOT NULL
GROUP BY match_id, map_number HAVING COUNT(DISTINCT map_duration) >= 2
"""


def map_result_conflicts(df: DataFrame) -> DataFrame:
    """Maps where two or more teams have winning rows, or where no row is a win."""
    win = F.coalesce(is_win(), F.lit(False))
    per_map = (df.where(map_key_present())
               .groupBy("match_id", "map_number")
               .agg(F.size(F.collect_set(F.when(win, F.col("team")))).cast("long")
                    .alias("winning_teams"),
                    F.max(win).alias("any_win"),
                    F.count(F.lit(1)).alias("rows")))
    kind = (F.when(F.col("winning_teams") >= 2, F.lit("several_winners"))
            .when(~F.col("any_win"), F.lit("no_winner")))
    return (per_map.select("match_id", "map_number", kind.alias("kind"), "winning_teams", "rows")
            .where(F.col("kind").isNotNull()))


MAP_RESULT_CONFLICTS_SQL = """
WITH g AS (
  SELECT match_id, map_number,
         COUNT(DISTINCT team) FILTER (WHERE result = 'Win') AS winning_teams,
         COUNT(*) FILTER (WHERE result = 'Win') AS wins, COUNT(*) AS rows
  FROM player_maps WHERE match_id IS NOT NULL AND map_number IS NOT NULL
  GROUP BY match_id, map_number)
SELECT match_id, map_number,
       CASE WHEN winning_teams >= 2 THEN 'several_winners' ELSE 'no_winner' END AS kind,
       winning_teams, rows
FROM g WHERE winning_teams >= 2 OR wins = 0
"""
