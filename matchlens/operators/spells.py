"""Unbroken stretches in order of play: winning runs, players' spells at their teams, and the rosters these give.

All functions take the match table after missing-marker normalisation, of one season or several,
and the schedule that says when each match began. Matches that begin at one moment
are taken in order of their ids. Matches without a start in the schedule are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators._sql import NORMALIZED_BOTH_SEASONS_SQL
from matchlens.operators.histories import MATCH_SIDES_SQL, match_sides
from matchlens.session import shuffle_partitions

ENDS = ["first.match_id as first_match_id", "first.played_at as started_at", "last.match_id as last_match_id",
        "last.played_at as ended_at"]


def _stretches(games: DataFrame, who: str, state: str) -> DataFrame:
    """Joins neighbouring games of one ``who`` with equal ``state``: ``who``, ``state``, ``first``, ``last``, ``matches``.

    Each month is reduced to its stretches before months are joined up, so a long history is
    never sorted in one place.
    """
    single = games.select(who, state, F.struct("played_at", "match_id").alias("first"),
                          F.struct("played_at", "match_id").alias("last"), F.lit(1).cast("long").alias("matches"))
    parts = shuffle_partitions(games.sparkSession)
    months = single.withColumn("month", F.date_trunc("month", "first.played_at")).repartition(parts, who, "month")
    by_month = _join_neighbours(months, [who, "month"], state)
    return _join_neighbours(by_month.drop("month").repartition(parts, who), [who], state)


def _join_neighbours(parts: DataFrame, keys: list[str], state: str) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("first")
    changed = parts.withColumn("changed", (~F.col(state).eqNullSafe(F.lag(state).over(in_order))).cast("int"))
    return (changed.withColumn("number", F.sum("changed").over(in_order))
            .groupBy(*keys, state, "number")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("matches").alias("matches"))
            .drop("number"))


def team_win_streaks(normalized: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each team's longest run of matches won in a row, with its first and last match.

    Of equally long runs the earliest counts. A match that neither side wins ends a run. Teams that never won have no row.
    """
    runs = _stretches(match_sides(normalized, schedule), "team", "won").where("won = 1")
    longest = runs.groupBy("team").agg(F.min(F.struct((-F.col("matches")).alias("fewer"), "first", "last")).alias("run"))
    return longest.select("team", (-F.col("run.fewer")).alias("matches_won"), "run.first", "run.last").selectExpr(
        "team", "matches_won", *ENDS)


TEAM_WIN_STREAKS_SQL = f"""
WITH {MATCH_SIDES_SQL},
g AS (SELECT *, COUNT(*) FILTER (NOT won) OVER (PARTITION BY team ORDER BY played_at, match_id) AS lost_before FROM side),
r AS (SELECT team, COUNT(*) AS matches_won, arg_min(match_id, (played_at, match_id)) AS first_match_id, MIN(played_at) AS started_at,
             arg_max(match_id, (played_at, match_id)) AS last_match_id, MAX(played_at) AS ended_at
      FROM g WHERE won GROUP BY team, lost_before)
SELECT * FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY team ORDER BY matches_won DESC, started_at, first_match_id) = 1
"""


def player_matches(normalized: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per player and match: ``player``, ``match_id``, ``team``, ``played_at``.

    The team is the one on most of the player's rows in the match; ties go to the smallest name.
    """
    named = normalized.where("player is not null and team is not null and match_id is not null").select("player", "match_id", "team")
    return (named.repartition(shuffle_partitions(normalized.sparkSession), "match_id").groupBy("player", "match_id")
            .agg(F.mode("team", deterministic=True).alias("team"))
            .join(schedule.select("match_id", "played_at"), "match_id")
            .select("player", "match_id", "team", "played_at"))


def player_team_spells(normalized: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each player's unbroken spells at a team: first and last match, and how many matches they played in between.

    A spell ends with the player's last match before one for another team; a return starts a new one.
    """
    return _stretches(player_matches(normalized, schedule), "player", "team").selectExpr("player", "team", *ENDS, "matches")


_PLAYER_SPELLS_SQL = f"""n AS ({NORMALIZED_BOTH_SEASONS_SQL}),
p AS (SELECT player, match_id, team, s.played_at FROM n JOIN match_schedule s USING (match_id)
      WHERE player IS NOT NULL AND team IS NOT NULL GROUP BY player, match_id, team, s.played_at
      QUALIFY ROW_NUMBER() OVER (PARTITION BY player, match_id ORDER BY COUNT(*) DESC, team) = 1),
g AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player ORDER BY played_at, match_id)
              - ROW_NUMBER() OVER (PARTITION BY player, team ORDER BY played_at, match_id) AS others FROM p),
spell AS (SELECT player, team, arg_min(match_id, (played_at, match_id)) AS first_match_id, MIN(played_at) AS started_at,
                 arg_max(match_id, (played_at, match_id)) AS last_match_id, MAX(played_at) AS ended_at, COUNT(*) AS matches
          FROM g GROUP BY player, team, others)"""

PLAYER_TEAM_SPELLS_SQL = f"WITH {_PLAYER_SPELLS_SQL} SELECT * FROM spell"


def match_rosters(normalized: DataFrame, schedule: DataFrame) -> DataFrame:
    """Who was on each team's roster when a match began, and who of them sat it out.

    A player is on the roster from the first to the last match of a spell at the team. Spells meet matches
    month by month, so a team's whole history never has to be compared with all its players.
    """
    played = player_matches(normalized, schedule)
    spells = player_team_spells(normalized, schedule)
    month = F.date_trunc("month", "played_at")
    months = F.sequence(F.date_trunc("month", "started_at"), F.date_trunc("month", "ended_at"), F.expr("interval 1 month"))
    sides = played.select("match_id", "team", "played_at").distinct().withColumn("month", month)
    on_roster = (sides.join(spells.select("player", "team", "started_at", "ended_at", F.explode(months).alias("month")), ["team", "month"])
                 .where("played_at between started_at and ended_at").select("match_id", "team", "played_at", "player").distinct())
    took_part = played.select("match_id", "team", "player", F.lit(True).alias("took_part"))
    return (on_roster.join(took_part, ["match_id", "team", "player"], "left")
            .select("match_id", "team", "played_at", "player", F.coalesce("took_part", F.lit(False)).alias("took_part")))


MATCH_ROSTERS_SQL = f"""
WITH {_PLAYER_SPELLS_SQL},
m AS (SELECT DISTINCT match_id, team, played_at FROM p)
SELECT DISTINCT m.match_id, m.team, m.played_at, spell.player, p.player IS NOT NULL AS took_part
FROM m JOIN spell ON spell.team = m.team AND m.played_at BETWEEN started_at AND ended_at
LEFT JOIN p ON p.match_id = m.match_id AND p.team = m.team AND p.player = spell.player
"""
