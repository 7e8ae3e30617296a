"""What changed from one season to the next, for heroes, teams, players and maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expressions import win_share
from matchlens.operators._sql import NORMALIZED_MATCHES_SQL, NORMALIZED_SEASON2_SQL, WIN_SHARE_SQL
from matchlens.operators.heroes import HERO_PICK_BAN_RATES_SQL, hero_pick_ban_rates


def season_measures(normalized: DataFrame, catalog: DataFrame) -> DataFrame:
    """One season's ``value`` per ``subject``, ``name`` and ``measure``; every name has all measures of its subject."""
    def measures(subject: str, frame: DataFrame, name: str, **values: Column | str) -> DataFrame:
        listed = F.array(*(F.struct(F.lit(measure).alias("measure"), F.col(column).alias("value")) for measure, column in values.items()))
        return (frame.select(F.lit(subject).alias("subject"), F.col(name).alias("name"), F.explode(listed).alias("m"))
                .select("subject", "name", "m.measure", "m.value"))

    teams = normalized.where("team is not null").groupBy("team").agg(win_share().alias("win_rate"))
    players = normalized.where("player is not null").groupBy("player").agg(*(F.avg(m).alias(m) for m in ("damage", "healing", "elim")))
    maps = normalized.where("map is not null").groupBy("map").agg(F.avg("map_duration").alias("map_duration"))
    return (measures("hero", hero_pick_ban_rates(normalized, catalog), "hero", pick_rate="pick_rate", ban_rate="ban_rate")
            .unionByName(measures("team", teams, "team", win_rate="win_rate"))
            .unionByName(measures("player", players, "player", damage="damage", healing="healing", elim="elim"))
            .unionByName(measures("map", maps, "map", map_duration="map_duration")))


def season_shift_report(first: DataFrame, second: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each measure in both seasons and its change; NULL where a season lacks the name or has no value for it.

    Both seasons are match tables after missing-marker normalisation. Heroes are those of the catalog; teams,
    players and maps are the names found in either season.
    """
    key = ["subject", "name", "measure"]
    seasons = season_measures(first, catalog).withColumn("season", F.lit(1)).unionByName(
        season_measures(second, catalog).withColumn("season", F.lit(2)))
    both = seasons.groupBy(*key).agg(*(F.max(F.when(F.col("season") == n, F.col("value"))).alias(f"season{n}") for n in (1, 2)))
    return both.withColumn("change", F.col("season2") - F.col("season1"))


def _season_sql(matches: str) -> str:
    hero_rates = HERO_PICK_BAN_RATES_SQL.replace("FROM player_maps", f"FROM ({matches})")
    return f"""
SELECT 'hero' AS subject, hero AS name, unnest(['pick_rate', 'ban_rate']) AS measure, unnest([pick_rate, ban_rate]) AS value
FROM ({hero_rates})
UNION ALL SELECT 'team', team, 'win_rate', {WIN_SHARE_SQL} FROM ({matches}) WHERE team IS NOT NULL GROUP BY team
UNION ALL SELECT 'player', player, unnest(['damage', 'healing', 'elim']), unnest([AVG(damage), AVG(healing), AVG(elim)])
FROM ({matches}) WHERE player IS NOT NULL GROUP BY player
UNION ALL SELECT 'map', map, 'map_duration', AVG(map_duration) FROM ({matches}) WHERE map IS NOT NULL GROUP BY map"""


SEASON_SHIFT_REPORT_SQL = f"""
WITH a AS ({_season_sql(NORMALIZED_MATCHES_SQL)}), b AS ({_season_sql(NORMALIZED_SEASON2_SQL)})
SELECT subject, name, measure, a.value AS season1, b.value AS season2, b.value - a.value AS change
FROM a FULL JOIN b USING (subject, name, measure)
"""
