"""Results restricted to matches between teams of one cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expressions import exact_rounded_mean, exact_rounded_ratio, is_win
from matchlens.operators._sql import rounded_sql

COHORT_MATCHUP_COLUMNS = ["match_id", "team", "opp_team", "map", "map_number", "result",
                          "ultimates_used", "player"]


def within_cohort(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Rows whose team and opponent both belong to ``teams`` (one ``team`` column).

    Two semi joins against the cohort's team list; NULL never matches.  The
    cohort is a short list, so Spark broadcasts it when its size allows.
    """
    t = teams.select("team").distinct()
    opp = t.select(F.col("team").alias("opp_team"))
    return df.join(t, "team", "left_semi").join(opp, "opp_team", "left_semi")


def cohort_matchups(df: DataFrame, teams: DataFrame, ordered: bool = False) -> DataFrame:
    """All player rows of matches between two cohort teams; repeated rows kept."""
    out = within_cohort(df, teams).select(*COHORT_MATCHUP_COLUMNS)
    return out.orderBy(F.asc_nulls_last("match_id"), F.asc_nulls_last("map_number")) if ordered else out


_COHORT_SQL = """(SELECT team FROM cohort_teams WHERE cohort = 'cohort_1')"""

COHORT_MATCHUPS_SQL = f"""
SELECT match_id, team, opp_team, map, map_number, result, ultimates_used, player
FROM player_maps WHERE team IN {_COHORT_SQL} AND opp_team IN {_COHORT_SQL}
"""


def cohort_avg_ultimates(df: DataFrame, teams: DataFrame, ordered: bool = False) -> DataFrame:
    """Mean ultimates used per (team, player) in cohort matches, to two places."""
    out = (within_cohort(df, teams).where(F.col("ultimates_used").isNotNull())
           .groupBy("team", "player").agg(exact_rounded_mean("ultimates_used", 2).alias("avg_ults")))
    return out.orderBy(F.desc("avg_ults")) if ordered else out


COHORT_AVG_ULTIMATES_SQL = f"""
SELECT team, player, {rounded_sql("SUM(ultimates_used)", "COUNT(*)", 2)} AS avg_ults
FROM player_maps WHERE team IN {_COHORT_SQL} AND opp_team IN {_COHORT_SQL}
  AND ultimates_used IS NOT NULL
GROUP BY team, player
"""


def cohort_head_to_head(df: DataFrame, teams: DataFrame, include_match_ids: bool = True,
                        ordered: bool = False) -> DataFrame:
    """Matches and wins per team, counting only matches against its own cohort.

    Per (match_id, team) the winning rows are counted; the team or teams with
    the most winning rows take the match, so tied teams all win, even at
    0-0.  ``match_ids_won`` lists the won ids in binary order; it grows with
    a team's wins, so ``include_match_ids=False`` leaves it NULL.
    """
    from pyspark.sql import Window

    per_match = (within_cohort(df, teams)
                 .groupBy("match_id", "team").agg(F.count_if(is_win()).alias("map_wins")))
    best = F.max("map_wins").over(Window.partitionBy("match_id"))
    ranked = per_match.withColumn("won", F.col("map_wins") == best)
    won_id = F.when(F.col("won"), F.col("match_id"))
    ids = (F.when(F.count(won_id) > 0, F.array_join(F.array_sort(F.collect_list(won_id)), ", "))
           if include_match_ids else F.lit(None).cast("string"))
    out = ranked.groupBy("team").agg(
        F.count("match_id").alias("total_matches"),
        F.count(won_id).alias("wins"),
        exact_rounded_ratio(F.count(won_id), F.count("match_id"), 2).alias("win_rate"),
        ids.alias("match_ids_won"))
    return out.orderBy(F.desc_nulls_first("win_rate")) if ordered else out


COHORT_HEAD_TO_HEAD_SQL = f"""
WITH s AS (SELECT match_id, team, result FROM player_maps
           WHERE team IN {_COHORT_SQL} AND opp_team IN {_COHORT_SQL}),
w AS (SELECT match_id, team, COUNT(*) FILTER (WHERE result = 'Win') AS map_wins
      FROM s GROUP BY match_id, team),
r AS (SELECT *, map_wins = MAX(map_wins) OVER (PARTITION BY match_id) AS won FROM w)
SELECT team, COUNT(match_id) AS total_matches,
       COUNT(match_id) FILTER (WHERE won) AS wins,
       {rounded_sql("COUNT(match_id) FILTER (WHERE won)", "COUNT(match_id)", 2)} AS win_rate,
       array_to_string(list_sort(list(match_id) FILTER (WHERE won AND match_id IS NOT NULL)), ', ')
         AS match_ids_won
FROM r GROUP BY team
"""
