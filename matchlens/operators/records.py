"""One record per map, settled from its many hand-entered player rows, and what bans do to teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expressions import is_win, map_key_present, pieces, py_strip
from matchlens.operators._sql import NORMALIZED_MATCHES_SQL, py_strip_sql

SETTLED = ["match_phase", "map", "map_type", "map_duration"]


def _teams() -> Column:
    return F.array_sort(F.collect_set("team"))


def _winner() -> Column:
    return F.min(F.when(is_win(), F.col("team")))


def _bans() -> Column:
    """The distinct heroes in all ban cells of a group; the cells are made distinct before they are split."""
    names = F.flatten(F.transform(F.collect_set("hero_bans"), lambda cell: F.transform(pieces(cell, ","), py_strip)))
    return F.array_sort(F.array_distinct(F.filter(names, lambda b: ~b.isin("", "None"))))


def map_records(normalized: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per map: when, where, who played, who won, how long, and what was banned.

    Phase, map, type and duration each take the value that most of the map's rows give; ties
    go to the smallest. ``map_winner`` is the smallest team with a winning row. Bans
    that each team recorded for itself come together. ``played_at`` is NULL for a match
    that is not in ``schedule``.
    """
    records = normalized.where(map_key_present()).groupBy("match_id", "map_number").agg(
        *[F.mode(c, deterministic=True).alias(c) for c in SETTLED],
        _teams().alias("teams"), _winner().alias("map_winner"), _bans().alias("bans"))
    starts = schedule.groupBy("match_id").agg(F.min("played_at").alias("played_at"))
    return records.join(starts, "match_id", "left").select(
        "match_id", "map_number", "played_at", *SETTLED, "teams", "map_winner", "bans")


_MAPS_SQL = f"n AS ({NORMALIZED_MATCHES_SQL}), k AS (SELECT * FROM n WHERE match_id IS NOT NULL AND map_number IS NOT NULL)"
_BANS_SQL = f"""b AS (SELECT DISTINCT match_id, map_number, ban FROM (
    SELECT match_id, map_number, {py_strip_sql("unnest(string_split(hero_bans, ','))")} AS ban FROM k)
    WHERE ban NOT IN ('', 'None'))"""


def _settled_sql(column: str) -> str:
    return f"""(SELECT match_id, map_number, {column} FROM k WHERE {column} IS NOT NULL
    GROUP BY match_id, map_number, {column}
    QUALIFY row_number() OVER (PARTITION BY match_id, map_number ORDER BY count(*) DESC, {column}) = 1)"""


MAP_RECORDS_SQL = f"""
WITH {_MAPS_SQL}, {_BANS_SQL},
m AS (SELECT match_id, map_number, list_sort(list(DISTINCT team) FILTER (WHERE team IS NOT NULL)) AS teams,
             min(team) FILTER (WHERE result = 'Win') AS map_winner FROM k GROUP BY ALL),
s AS (SELECT match_id, CAST(min(played_at) AS TIMESTAMP) AS played_at FROM match_schedule GROUP BY match_id),
l AS (SELECT match_id, map_number, list_sort(list(ban)) AS bans FROM b GROUP BY ALL)
SELECT m.match_id, m.map_number, s.played_at, {", ".join(SETTLED)},
       array_to_string(coalesce(teams, []), '|') AS teams, map_winner, array_to_string(coalesce(bans, []), '|') AS bans
FROM m LEFT JOIN s USING (match_id) LEFT JOIN l USING (match_id, map_number)
{" ".join(f"LEFT JOIN {_settled_sql(c)} USING (match_id, map_number)" for c in SETTLED)}
"""


def team_ban_impact(normalized: DataFrame, catalog: DataFrame) -> DataFrame:
    """How often each team wins maps with a hero banned, and with that hero open.

    Only maps with a winner count, each once. A ban holds for both sides. There is a row for
    each team and catalog hero that was banned on one of the team's maps. Maps are
    reduced to one row first, so a team's long history is counted, never gathered.
    """
    maps = (normalized.where(map_key_present()).groupBy("match_id", "map_number")
            .agg(_teams().alias("teams"), _winner().alias("winner"), _bans().alias("bans"))
            .where("winner is not null"))
    # The entry NULL stands for the map itself and gives the team's totals.
    counts = (maps.select(F.explode("teams").alias("team"), "winner", "bans")
              .select("team", (F.col("team") == F.col("winner")).alias("won"),
                      F.explode(F.concat("bans", F.array(F.lit(None).cast("string")))).alias("hero"))
              .groupBy("team", "hero").agg(F.count("*").alias("maps"), F.count_if("won").alias("wins")))
    totals = counts.where("hero is null").select("team", F.col("maps").alias("all_maps"), F.col("wins").alias("all_wins"))
    banned = counts.join(catalog.select("hero").distinct(), "hero").join(totals, "team")
    maps_open, wins_open = F.col("all_maps") - F.col("maps"), F.col("all_wins") - F.col("wins")
    return banned.select(
        "team", "hero", F.col("maps").alias("maps_banned"), F.col("wins").alias("wins_banned"),
        maps_open.alias("maps_open"), wins_open.alias("wins_open"),
        (F.col("wins") / F.col("maps")).alias("win_rate_banned"),
        (wins_open / F.nullif(maps_open, F.lit(0))).alias("win_rate_open"))


TEAM_BAN_IMPACT_SQL = f"""
WITH {_MAPS_SQL}, {_BANS_SQL},
w AS (SELECT match_id, map_number, min(team) AS winner FROM k WHERE result = 'Win' AND team IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT match_id, map_number, team, team = winner AS won FROM k JOIN w USING (match_id, map_number)
      WHERE team IS NOT NULL),
h AS (SELECT DISTINCT hero FROM hero_list),
g AS (SELECT t.team, h.hero, won, b.ban IS NOT NULL AS banned FROM t CROSS JOIN h
      LEFT JOIN b ON b.match_id = t.match_id AND b.map_number = t.map_number AND b.ban = h.hero)
SELECT team, hero, count(*) FILTER (WHERE banned) AS maps_banned, count(*) FILTER (WHERE banned AND won) AS wins_banned,
       count(*) FILTER (WHERE NOT banned) AS maps_open, count(*) FILTER (WHERE NOT banned AND won) AS wins_open,
       wins_banned / maps_banned AS win_rate_banned, wins_open / nullif(maps_open, 0) AS win_rate_open
FROM g GROUP BY team, hero HAVING maps_banned > 0
"""
