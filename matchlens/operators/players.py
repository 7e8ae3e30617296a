"""Player leaderboards, hero picks and kill-death-assist totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expressions import exact_rounded_mean
from matchlens.operators._sql import NORMALIZED_MATCHES_SQL, rounded_sql

SCOREBOARD_METRICS = ("damage", "healing", "elim")


def top_players(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` players with the highest rounded average damage.

    Only rows where damage, healing and elim are all present count.  Means
    are exact and rounded to whole numbers (halves away from zero); players
    are ranked on the rounded damage, ties by name ascending, NULL last.
    """
    rows = df.where(F.col("damage").isNotNull() & F.col("healing").isNotNull()
                    & F.col("elim").isNotNull())
    out = rows.groupBy("player").agg(
        exact_rounded_mean("damage", 0).alias("avg_damage"),
        exact_rounded_mean("healing", 0).alias("avg_healing"),
        exact_rounded_mean("elim", 0).alias("avg_elims"))
    return out.orderBy(F.desc_nulls_last("avg_damage"), F.asc_nulls_last("player")).limit(n)


def player_hero_picks(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Player rows per (player, starting_hero, role); 'None' is an ordinary value."""
    out = df.groupBy("player", "starting_hero", "role").agg(F.count(F.lit(1)).alias("matches"))
    return out.orderBy(F.asc_nulls_last("player"), F.desc("matches")) if ordered else out


PLAYER_HERO_PICKS_SQL = """
SELECT player, starting_hero, role, COUNT(*) AS matches
FROM player_maps GROUP BY player, starting_hero, role
"""


def top_players_by_metric(normalized: DataFrame, metric: str, n: int = 15) -> DataFrame:
    """The ``n`` players with the highest unrounded mean of one scoreboard measure.

    Input is the match table after missing-marker normalisation.  Rows with
    a NULL player are dropped; the mean skips NULLs of that measure only, and
    a player without any value ranks after all numbers.
    """
    if metric not in SCOREBOARD_METRICS:
        raise ValueError(f"metric must be one of {SCOREBOARD_METRICS}, not {metric!r}")
    means = (normalized.where(F.col("player").isNotNull())
             .groupBy("player").agg(F.avg(metric).alias(metric)))
    return means.orderBy(F.desc_nulls_last(metric), F.asc("player")).limit(n)


def player_kda(df: DataFrame) -> DataFrame:
    """Per (player, team): summed eliminations, assists and deaths and their ratio.

    Only rows where all three are present count.  kda is (elims + assists) /
    deaths and NULL when deaths is 0.
    """
    rows = df.where(F.col("elim").isNotNull() & F.col("assists").isNotNull()
                    & F.col("deaths").isNotNull())
    out = rows.groupBy("player", "team").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("elim").cast("long").alias("elims"),
        F.sum("assists").cast("long").alias("assists"),
        F.sum("deaths").cast("long").alias("deaths"))
    return out.withColumn(
        "kda", (F.col("elims") + F.col("assists")) / F.nullif(F.col("deaths"), F.lit(0)))


PLAYER_KDA_SQL = """
SELECT player, team, COUNT(*) AS rows, CAST(SUM(elim) AS BIGINT) AS elims,
       CAST(SUM(assists) AS BIGINT) AS assists, CAST(SUM(deaths) AS BIGINT) AS deaths,
       CAST(SUM(elim) + SUM(assists) AS DOUBLE) / NULLIF(SUM(deaths), 0) AS kda
FROM player_maps WHERE elim IS NOT NULL AND assists IS NOT NULL AND deaths IS NOT NULL
GROUP BY player, team
"""


def player_hero_performance(df: DataFrame) -> DataFrame:
    """Per player and starting hero: rows, mean damage, healing and eliminations, and row win rate.

    A scouting view of how each player performs on each hero they start.
    Rows without a player or a starting hero, or starting on the 'None'
    placeholder, name no hero and are left out; names are compared exactly.
    Means skip NULL measures (NULL when a measure is never recorded);
    win_rate is rows whose result is exactly 'Win' over all rows of the
    group.  One aggregation with map-side combining, so a player holding a
    large share of rows is reduced before the shuffle.
    """
    rows = df.where(F.col("player").isNotNull() & F.col("starting_hero").isNotNull()
                    & (F.col("starting_hero") != "None"))
    return rows.groupBy("player", "starting_hero").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("damage").alias("avg_damage"),
        F.avg("healing").alias("avg_healing"),
        F.avg("elim").alias("avg_elims"),
        (F.count_if(F.col("result") == "Win") / F.count(F.lit(1))).alias("win_rate"))


PLAYER_HERO_PERFORMANCE_SQL = """
SELECT player, starting_hero, COUNT(*) AS rows, AVG(damage) AS avg_damage,
       AVG(healing) AS avg_healing, AVG(elim) AS avg_elims,
       CAST(COUNT(*) FILTER (WHERE result = 'Win') AS DOUBLE) / COUNT(*) AS win_rate
FROM player_maps
WHERE player IS NOT NULL AND starting_hero IS NOT NULL AND starting_hero <> 'None'
GROUP BY player, starting_hero
"""


TOP_PLAYERS_SQL = f"""
SELECT player,
       {rounded_sql("SUM(damage)", "COUNT(*)", 0)} AS avg_damage,
       {rounded_sql("SUM(healing)", "COUNT(*)", 0)} AS avg_healing,
       {rounded_sql("SUM(elim)", "COUNT(*)", 0)} AS avg_elims
FROM player_maps WHERE damage IS NOT NULL AND healing IS NOT NULL AND elim IS NOT NULL
GROUP BY player ORDER BY avg_damage DESC NULLS LAST, player ASC NULLS LAST LIMIT 10
"""


def _top_metric_sql(metric: str) -> str:
    return f"""
WITH n AS ({NORMALIZED_MATCHES_SQL})
SELECT player, AVG({metric}) AS {metric} FROM n WHERE player IS NOT NULL
GROUP BY player ORDER BY {metric} DESC NULLS LAST, player LIMIT 15
"""


TOP_PLAYERS_BY_DAMAGE_SQL = _top_metric_sql("damage")
TOP_PLAYERS_BY_HEALING_SQL = _top_metric_sql("healing")
TOP_PLAYERS_BY_ELIM_SQL = _top_metric_sql("elim")
