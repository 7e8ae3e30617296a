"""Team results: row win shares, match wins, map pools, pair records and standings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expressions import exact_rounded_ratio, is_win, map_key_present, win_share
from matchlens.functions.markers import normalize_missing
from matchlens.operators._sql import NORMALIZED_MATCHES_SQL, WIN_SHARE_SQL, rounded_sql


def team_phase_win_rate(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Share of winning player rows per (team, match_phase); NULL keys are groups."""
    out = df.groupBy("team", "match_phase").agg(win_share().alias("win_rate"))
    return out.orderBy("team", "match_phase") if ordered else out


TEAM_PHASE_WIN_RATE_SQL = f"""
SELECT team, match_phase, {WIN_SHARE_SQL} AS win_rate
FROM player_maps GROUP BY team, match_phase
"""


def team_map_win_rate(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Share of winning player rows per (team, map); every row weighs the same."""
    out = df.groupBy("team", "map").agg(win_share().alias("map_win_rate"))
    return out.orderBy(F.desc_nulls_first("map_win_rate")) if ordered else out


TEAM_MAP_WIN_RATE_SQL = f"""
SELECT team, map, {WIN_SHARE_SQL} AS map_win_rate
FROM player_maps GROUP BY team, map
"""


def team_round_win_rate(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Share of winning player rows per (team, round label)."""
    out = df.groupBy("team", "round").agg(win_share().alias("win_rate"))
    if ordered:
        out = out.orderBy(F.asc_nulls_last("round"), F.desc_nulls_first("win_rate"))
    return out


TEAM_ROUND_WIN_RATE_SQL = f"""
SELECT team, round, {WIN_SHARE_SQL} AS win_rate
FROM player_maps GROUP BY team, round
"""


def match_win_rate(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Share of matches won per (team, match_phase).

    A (match_id, team, match_phase) group is won when strictly more than half
    of its rows are wins, so an even split is a loss.  The share is rounded to
    three places from the exact fraction.
    """
    per_match = df.groupBy("match_id", "team", "match_phase").agg(
        F.count_if(is_win()).alias("wins"), F.count(F.lit(1)).alias("rows"))
    won = (F.col("wins") * 2 > F.col("rows")).cast("long")
    out = per_match.groupBy("team", "match_phase").agg(
        exact_rounded_ratio(F.sum(won), F.count(F.lit(1)), 3).alias("match_win_rate"))
    return out.orderBy(F.desc_nulls_first("match_win_rate")) if ordered else out


MATCH_WIN_RATE_SQL = f"""
WITH g AS (
  SELECT match_id, team, match_phase,
         COUNT(*) FILTER (WHERE result = 'Win') AS wins, COUNT(*) AS n
  FROM player_maps GROUP BY match_id, team, match_phase)
SELECT team, match_phase,
       {rounded_sql("SUM(CASE WHEN 2 * wins > n THEN 1 ELSE 0 END)", "COUNT(*)", 3)} AS match_win_rate
FROM g GROUP BY team, match_phase
"""


def team_map_play_counts(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct (match_id, map_number) pairs per (team, map).

    A pair with a NULL field is still a pair of its own, so the pair is
    counted as a struct; repeated rows and round rows add no plays.
    """
    out = df.groupBy("team", "map").agg(
        F.count_distinct(F.struct("match_id", "map_number")).alias("times_played"))
    return out.orderBy(F.desc("times_played")) if ordered else out


TEAM_MAP_PLAY_COUNTS_SQL = """
SELECT team, map, COUNT(*) AS times_played
FROM (SELECT DISTINCT team, map, match_id, map_number FROM player_maps)
GROUP BY team, map
"""


def team_map_pool_gaps(df: DataFrame, pool: DataFrame) -> DataFrame:
    """Per team, the maps of the pool it has never played.

    Each team's played map names are reduced to one set by a partial
    aggregation; the pool, a small dimension, is attached as a single array
    value through a scalar subquery, so no cross product of teams and maps is
    planned.
    """
    played = (df.where(F.col("team").isNotNull())
              .groupBy("team").agg(F.collect_set("map").alias("played")))
    pool_maps = pool.agg(F.collect_list(F.struct("map", "map_type"))).scalar()
    return (played.select("team", "played", F.explode(pool_maps).alias("p"))
            .where(~F.array_contains(F.col("played"), F.col("p.map")))
            .select("team", F.col("p.map").alias("map"), F.col("p.map_type").alias("map_type")))


TEAM_MAP_POOL_GAPS_SQL = """
WITH teams AS (SELECT DISTINCT team FROM player_maps WHERE team IS NOT NULL),
played AS (SELECT DISTINCT team, map FROM player_maps WHERE team IS NOT NULL AND map IS NOT NULL)
SELECT t.team, p.map, p.map_type
FROM teams t CROSS JOIN map_pool p
WHERE NOT EXISTS (SELECT 1 FROM played x WHERE x.team = t.team AND x.map = p.map)
"""


def map_teams_and_winner(normalized: DataFrame) -> DataFrame:
    """One row per map (both key fields set): its sorted distinct teams and its winner.

    The winner is the smallest non-NULL team, in binary order, among the
    map's rows whose result is exactly 'Win'.
    """
    return (normalized.where(map_key_present())
            .groupBy("match_id", "map_number")
            .agg(F.array_sort(F.collect_set("team")).alias("teams"),
                 F.min(F.when(is_win(), F.col("team"))).alias("winner")))


def _ordered_pairs(arr: F.Column) -> F.Column:
    """All (a, b) with a before b in a sorted array of distinct values."""
    return F.flatten(F.transform(
        arr, lambda a, i: F.transform(F.filter(arr, lambda b, j: j > i),
                                      lambda b: F.struct(a.alias("a"), b.alias("b")))))


def team_pair_records(df: DataFrame) -> DataFrame:
    """Head-to-head record for every pair of teams that shared a map.

    Input is the match table after missing-marker normalisation.  Each map
    is reduced once to its sorted team set and winner; the pairs come from
    that small per-map set, so no self-join of the fact table is needed.
    """
    per_map = map_teams_and_winner(df)
    pairs = per_map.select(F.explode(_ordered_pairs(F.col("teams"))).alias("p"), "winner")
    return (pairs.select(F.col("p.a").alias("team_a"), F.col("p.b").alias("team_b"), "winner")
            .groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("maps_played"),
                 F.count_if(F.col("winner") == F.col("team_a")).alias("team_a_wins"),
                 F.count_if(F.col("winner") == F.col("team_b")).alias("team_b_wins")))


TEAM_PAIR_RECORDS_SQL = f"""
WITH n AS ({NORMALIZED_MATCHES_SQL}),
w AS (SELECT match_id, map_number, MIN(team) FILTER (WHERE result = 'Win') AS winner
      FROM n WHERE match_id IS NOT NULL AND map_number IS NOT NULL GROUP BY match_id, map_number),
mt AS (SELECT DISTINCT match_id, map_number, team FROM n
       WHERE match_id IS NOT NULL AND map_number IS NOT NULL AND team IS NOT NULL)
SELECT a.team AS team_a, b.team AS team_b, COUNT(*) AS maps_played,
       COUNT(*) FILTER (WHERE w.winner = a.team) AS team_a_wins,
       COUNT(*) FILTER (WHERE w.winner = b.team) AS team_b_wins
FROM mt a JOIN mt b ON a.match_id = b.match_id AND a.map_number = b.map_number AND a.team < b.team
JOIN w ON w.match_id = a.match_id AND w.map_number = a.map_number
GROUP BY a.team, b.team
"""


def match_map_winners(normalized: DataFrame) -> DataFrame:
    """One row per match (non-NULL match_id): its distinct teams and the winner of each map.

    Maps are reduced first to (teams, winner) and matches then to (teams,
    winners), so per-match work runs on a handful of values per match
    whatever the number of rows.  ``winners`` holds one entry per map with a
    winner (a map needs both key fields).
    """
    per_map = (normalized.where(F.col("team").isNotNull() & F.col("match_id").isNotNull())
               .groupBy("match_id", "map_number")
               .agg(F.collect_set("team").alias("teams"),
                    F.min(F.when(is_win() & map_key_present(), F.col("team"))).alias("winner")))
    return per_map.groupBy("match_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("teams")))).alias("teams"),
        F.collect_list("winner").alias("winners"))


def team_series_standings(df: DataFrame) -> DataFrame:
    """League table from map winners.

    Input is the match table after missing-marker normalisation.  Each map
    (both key fields set) goes to its winner; a team plays every match (a
    non-NULL match_id) where it has a row, and wins it when the maps it got
    strictly exceed every other team's in that match.
    """
    per_match = match_map_winners(df)
    scores = F.transform("teams", lambda t: F.struct(
        t.alias("team"), F.size(F.filter("winners", lambda w: w == t)).alias("maps_won")))
    rows = (per_match.select(scores.alias("scores"))
            .select(F.explode("scores").alias("s"), "scores")
            .select(F.col("s.team").alias("team"), F.col("s.maps_won").alias("maps_won"),
                    (F.size(F.filter("scores", lambda o: o["maps_won"] >= F.col("s.maps_won"))) == 1)
                    .alias("won")))
    return rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if("won").alias("matches_won"),
        F.sum("maps_won").cast("long").alias("maps_won"),
        (F.count_if("won") / F.count(F.lit(1))).alias("match_win_rate"))


TEAM_SERIES_STANDINGS_SQL = f"""
WITH n AS ({NORMALIZED_MATCHES_SQL}),
w AS (SELECT match_id, map_number, MIN(team) FILTER (WHERE result = 'Win') AS winner
      FROM n WHERE match_id IS NOT NULL AND map_number IS NOT NULL GROUP BY match_id, map_number),
mt AS (SELECT DISTINCT match_id, team FROM n WHERE team IS NOT NULL AND match_id IS NOT NULL),
s AS (SELECT mt.match_id, mt.team,
             (SELECT COUNT(*) FROM w WHERE w.match_id = mt.match_id AND w.winner = mt.team) AS maps_won
      FROM mt),
r AS (SELECT a.team, a.maps_won,
             NOT EXISTS (SELECT 1 FROM s b WHERE b.match_id = a.match_id
                         AND b.team <> a.team AND b.maps_won >= a.maps_won) AS won
      FROM s a)
SELECT team, COUNT(*) AS matches_played, COUNT(*) FILTER (WHERE won) AS matches_won,
       CAST(SUM(maps_won) AS BIGINT) AS maps_won,
       CAST(COUNT(*) FILTER (WHERE won) AS DOUBLE) / COUNT(*) AS match_win_rate
FROM r GROUP BY team
"""
