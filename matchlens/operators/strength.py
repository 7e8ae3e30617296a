"""How much single players and teams add to winning, and forecasts made from that.

Both come from linear models over who met whom, so a win over strong opponents counts for more.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expressions import is_win, map_key_present
from matchlens.operators.outcomes import MAP_KEY
from matchlens.session import run_dir

#: Up to this many players, the equations are solved at once: a matrix of 128 MB.
MOST_AT_ONCE = 4000


def decided_maps(normalized: DataFrame) -> DataFrame:
    """Maps of exactly two teams of which one has winning rows: ``players`` with ``side`` 1 (won), -1 (lost) or 0 (both)."""
    by_team = normalized.where(map_key_present() & F.col("team").isNotNull()).groupBy(*MAP_KEY, "team").agg(
        F.collect_set("player").alias("players"), F.max(F.coalesce(is_win(), F.lit(False)).cast("int")).alias("won"))
    maps = by_team.groupBy(*MAP_KEY).agg(F.collect_list(F.struct("won", "players")).alias("teams"), F.sum("won").alias("winners"))

    def side(won: int) -> Column:
        return F.flatten(F.transform(F.filter("teams", lambda team: team["won"] == won), lambda team: team["players"]))

    def member(players: str) -> Column:
        return F.array_contains(players, F.col("player")).cast("int")

    return (maps.where((F.size("teams") == 2) & (F.col("winners") == 1)).select(*MAP_KEY, side(1).alias("w"), side(0).alias("l"))
            .select(*MAP_KEY, "w", "l", F.explode(F.array_union("w", "l")).alias("player"))
            .select(*MAP_KEY, "player", (member("w") - member("l")).alias("side"), member("w").alias("won")))


def player_adjusted_impact(normalized: DataFrame, penalty: float = 100.0, most_at_once: int = MOST_AT_ONCE) -> DataFrame:
    """Each player's part in winning maps, given who played with and against them.

    Impacts minimise the sum over decided maps of (1 - winners' impacts + losers' impacts)², plus
    ``penalty`` times the sum of their squares (ridge regression). Returns ``player``, ``maps``, ``maps_won`` and ``impact``.
    Players are linked by counts per pair, whose number follows the players, not the maps.
    """
    spark = normalized.sparkSession
    folder = run_dir(spark, "player_adjusted_impact")
    decided_maps(normalized).write.parquet(f"{folder}/sides")
    sides = spark.read.parquet(f"{folder}/sides")
    (sides.groupBy("player").agg(F.count("*").alias("maps"), F.sum("won").alias("maps_won"), F.sum("side").alias("target"))
     .write.parquet(f"{folder}/players"))
    players = spark.read.parquet(f"{folder}/players")
    active = sides.where("side <> 0").groupBy(*MAP_KEY).agg(F.collect_list(F.struct("player", "side")).alias("on_map"))
    (active.select("on_map", F.explode("on_map").alias("a")).select("a", F.explode("on_map").alias("b"))
     .groupBy(F.col("a.player").alias("player"), F.col("b.player").alias("other"))
     .agg(F.sum(F.col("a.side") * F.col("b.side")).alias("together")).write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    if players.count() <= most_at_once:
        impacts = _solved_at_once(players, pairs, penalty)
    else:
        impacts = _solved_in_steps(players, pairs, penalty, folder)
    return players.join(impacts, "player").select("player", "maps", "maps_won", "impact")


def _solved_at_once(players: DataFrame, pairs: DataFrame, penalty: float) -> DataFrame:
    rows, links = players.orderBy("player").toPandas(), pairs.toPandas()
    place = {name: i for i, name in enumerate(rows["player"])}
    matrix = np.eye(len(rows)) * penalty
    matrix[links["player"].map(place).to_numpy(int), links["other"].map(place).to_numpy(int)] += links["together"].to_numpy(float)
    impacts = np.linalg.solve(matrix, rows["target"].to_numpy(float))
    return players.sparkSession.createDataFrame(list(zip(rows["player"], impacts.tolist(), strict=True)), "player string, impact double")


def _solved_in_steps(players: DataFrame, pairs: DataFrame, penalty: float, folder: str, exact_to: float = 1e-12) -> DataFrame:
    """Conjugate gradients over DataFrames, for more players than one machine can solve at once."""
    spark = players.sparkSession
    state = players.select("player", F.lit(0.0).alias("impact"), F.col("target").cast("double").alias("rest"),
                           F.col("target").cast("double").alias("way"))
    error = first = players.agg(F.sum(F.col("target") * F.col("target")).cast("double")).first()[0] or 0.0
    step = 0
    while error > exact_to ** 2 * first:
        pulled = (pairs.join(state.select(F.col("player").alias("other"), F.col("way").alias("_way")), "other")
                  .groupBy("player").agg(F.sum(F.col("together") * F.col("_way")).alias("_pull")))
        state.join(pulled, "player", "left").withColumn(
            "pull", F.coalesce("_pull", F.lit(0.0)) + penalty * F.col("way")).drop("_pull").write.parquet(f"{folder}/pull/{step}")
        state = spark.read.parquet(f"{folder}/pull/{step}")
        size = error / state.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        state = state.select("player", (F.col("impact") + size * F.col("way")).alias("impact"),
                             (F.col("rest") - size * F.col("pull")).alias("rest"), "way")
        before, error = error, state.agg(F.sum(F.col("rest") * F.col("rest"))).first()[0]
        state = state.withColumn("way", F.col("rest") + error / before * F.col("way"))
        step += 1
    return state.select("player", "impact")


def match_results(normalized: DataFrame, schedule: DataFrame) -> DataFrame:
    """Scheduled matches of exactly two teams: ``team_a`` < ``team_b`` and ``team_a_won`` (1, 0, or NULL if level).

    A map goes to a team if no other one has winning rows on it.
    """
    per_map = normalized.where("match_id is not null and team is not null").groupBy(*MAP_KEY).agg(
        F.collect_set("team").alias("teams"), F.collect_set(F.when(is_win(), F.col("team"))).alias("winners"))
    won = F.when((F.size("winners") == 1) & F.col("map_number").isNotNull(), F.get("winners", F.lit(0)))
    matches = per_map.groupBy("match_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("teams")))).alias("teams"), F.collect_list(won).alias("won"))
    lead = F.aggregate("won", F.lit(0), lambda sum_, team: sum_ + F.when(team == F.get("teams", F.lit(0)), 1).otherwise(-1))
    return (matches.where(F.size("teams") == 2).withColumn("lead", lead).join(schedule.select("match_id", "played_at"), "match_id")
            .select("match_id", "played_at", F.get("teams", F.lit(0)).alias("team_a"), F.get("teams", F.lit(1)).alias("team_b"),
                    F.when(F.col("lead") != 0, (F.col("lead") > 0).cast("int")).alias("team_a_won")))


def match_forecasts(normalized: DataFrame, schedule: DataFrame, since: datetime, penalty: float = 0.002) -> DataFrame:
    """Each match from ``since`` on with ``team_a``'s chance to win more maps, from what earlier matches show.

    A Bradley-Terry model: every team has a strength, and the chance follows from their difference. Strengths are
    learnt from matches before ``since`` alone, by logistic regression; ``penalty`` keeps those of rarely seen
    teams small. A team without earlier matches counts as average. Chances lie strictly between 0 and 1.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.functions import array_to_vector

    spark = normalized.sparkSession
    folder = run_dir(spark, "match_forecasts")
    match_results(normalized, schedule).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")
    earlier = matches.where((F.col("played_at") < F.lit(since)) & F.col("team_a_won").isNotNull())
    later = matches.where(F.col("played_at") >= F.lit(since))
    strengths = spark.createDataFrame([], "team string, strength double")
    if earlier.select("team_a_won").distinct().count() == 2:
        sides = earlier.select(F.explode(F.array("team_a", "team_b")).alias("team"))
        teams = StringIndexer(inputCol="team", outputCol="at").fit(sides).labels
        known = F.array(*map(F.lit, teams))
        way = F.transform(known, lambda team: F.when(team == F.col("team_a"), 1.0).when(team == F.col("team_b"), -1.0).otherwise(0.0))
        model = LogisticRegression(labelCol="team_a_won", fitIntercept=False, standardization=False, regParam=penalty).fit(
            earlier.select("team_a_won", array_to_vector(way).alias("features")))
        strengths = spark.createDataFrame(list(zip(teams, model.coefficients.toArray().tolist(), strict=True)), strengths.schema)
    a, b = (strengths.select(F.col("team").alias(side), F.col("strength").alias(f"of_{side}")) for side in ("team_a", "team_b"))
    lead = F.coalesce("of_team_a", F.lit(0.0)) - F.coalesce("of_team_b", F.lit(0.0))
    return (later.join(a, "team_a", "left").join(b, "team_b", "left")
            .select("match_id", "played_at", "team_a", "team_b",
                    F.least(F.greatest(1 / (1 + F.exp(-lead)), F.lit(1e-6)), F.lit(1 - 1e-6)).alias("win_probability"), "team_a_won"))
