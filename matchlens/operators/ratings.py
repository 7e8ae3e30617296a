"""Team strength ratings updated period after period (Glicko).

Matches are rated in the order of play, by calendar periods. Within a period every match is
rated from the ratings at its start, with all games of a pair of teams summed first. A
team's step shrinks with the information in its games: many matches in one period make
the rating more certain, not more extreme, so ratings keep their range as leagues grow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators.teams import match_map_winners

INITIAL_RATING = 1500.0
INITIAL_DEVIATION = 350.0
#: Keeps an old rating able to follow a team's form.
LEAST_DEVIATION = 30.0
Q = math.log(10) / 400


def series_outcomes(normalized: DataFrame) -> DataFrame:
    """One row per match and pair of its teams: ``team_a`` < ``team_b`` and ``score_a``.

    The team with more maps won scores 1, the other 0; a level series gives each 0.5.
    A match with more than two recorded teams has a row for each pair.
    """
    per_match = match_map_winners(normalized)
    pairs = (per_match.select("match_id", "teams", "winners", F.posexplode("teams").alias("at", "team_a"))
             .select("match_id", "team_a", "winners", F.explode(F.expr("slice(teams, at + 2, size(teams))")).alias("team_b")))
    wins = [F.expr(f"size(filter(winners, w -> w = {team}))") for team in ("team_a", "team_b")]
    return pairs.select("match_id", "team_a", "team_b",
                        F.when(wins[0] > wins[1], 1.0).when(wins[0] < wins[1], 0.0).otherwise(0.5).alias("score_a"))


def _damping(deviation: Column) -> Column:
    """How much a result counts against an opponent of uncertain strength."""
    return 1 / F.sqrt(1 + 3 * (Q / math.pi) ** 2 * deviation * deviation)


def update_ratings(ratings: DataFrame, games: DataFrame) -> DataFrame:
    """Ratings after one period. ``games`` has both directions: ``team``, ``opponent``, ``n`` and ``score`` (summed)."""
    opponents = ratings.select(F.col("team").alias("opponent"), F.col("rating").alias("_r"), F.col("deviation").alias("_d"))
    met = games.join(opponents, "opponent").join(ratings.select("team", "rating"), "team")
    damping = _damping(F.col("_d"))
    expected = 1 / (1 + F.pow(F.lit(10.0), -damping * (F.col("rating") - F.col("_r")) / 400))
    summed = met.groupBy("team").agg(
        F.sum(damping * (F.col("score") - F.col("n") * expected)).alias("_surplus"),
        F.sum(Q * Q * damping * damping * F.col("n") * expected * (1 - expected)).alias("_information"),
        F.sum("n").alias("_n"))
    certainty = 1 / (F.col("deviation") * F.col("deviation")) + F.coalesce("_information", F.lit(0.0))
    return ratings.join(summed, "team", "left").select(
        "team", (F.col("rating") + Q / certainty * F.coalesce("_surplus", F.lit(0.0))).alias("rating"),
        F.greatest(F.sqrt(1 / certainty), F.lit(LEAST_DEVIATION)).alias("deviation"),
        (F.col("matches") + F.coalesce("_n", F.lit(0))).alias("matches"))


def team_strength_ratings(normalized: DataFrame, schedule: DataFrame, work_dir: str, period: str = "month") -> DataFrame:
    """Rating, deviation and number of rated pairings of every team, after all periods.

    ``schedule`` gives each match's ``played_at``; matches without one are rated first. ``period`` is a unit of
    ``date_trunc``. ``work_dir`` receives the summed games and each period's ratings. The number of steps
    follows the length of the history, not the number of matches.
    """
    spark = normalized.sparkSession
    played = series_outcomes(normalized).join(schedule.select("match_id", "played_at"), "match_id", "left")
    sides = played.select(F.date_trunc(period, "played_at").alias("period"), F.explode(F.array(
        F.struct(F.col("team_a").alias("team"), F.col("team_b").alias("opponent"), F.col("score_a").alias("score")),
        F.struct(F.col("team_b").alias("team"), F.col("team_a").alias("opponent"), (1 - F.col("score_a")).alias("score")))).alias("g"))
    (sides.groupBy("period", "g.team", "g.opponent").agg(F.count("*").alias("n"), F.sum("g.score").alias("score"))
     .write.parquet(f"{work_dir}/games"))
    games = spark.read.parquet(f"{work_dir}/games")
    ratings = (normalized.where("team is not null").select("team").distinct()
               .select("team", F.lit(INITIAL_RATING).alias("rating"), F.lit(INITIAL_DEVIATION).alias("deviation"),
                       F.lit(0).cast("long").alias("matches")))
    # One row per calendar period.
    for number, row in enumerate(games.select("period").distinct().orderBy(F.asc_nulls_first("period")).collect()):
        path = f"{work_dir}/ratings/{number:05d}"
        update_ratings(ratings, games.where(F.col("period").eqNullSafe(F.lit(row["period"])))).write.parquet(path)
        ratings = spark.read.parquet(path)
    return ratings
