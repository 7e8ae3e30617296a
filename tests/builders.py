"""Small match tables built inside tests."""

from __future__ import annotations

from matchlens.schema import MATCH_COLUMN_NAMES, MATCH_SCHEMA

# One constant value per column; switches and hero_bans default to NULL.
DEFAULTS = {
    "match_id": "M1", "team": "T0", "opp_team": "T1", "match_phase": "Regular Season",
    "map": "MapA", "map_type": "Hold", "round": "Full", "map_duration": 600, "player": "P1",
    "role": "DPS", "starting_hero": "A", "switches": None, "ultimates_used": 1,
    "hero_bans": None, "result": "Win", "map_number": 1, "region": "R1", "damage": 100,
    "healing": 10, "mit": 5, "elim": 1, "assists": 1, "deaths": 1, "has_sb": True,
}


def matches(spark, *rows: dict):
    """A match table of the given rows; unspecified columns take DEFAULTS."""
    data = [tuple(r.get(c, DEFAULTS[c]) for c in MATCH_COLUMN_NAMES) for r in rows]
    return spark.createDataFrame(data, MATCH_SCHEMA)


def catalog(spark, *heroes: str, role: str = "DPS"):
    return spark.createDataFrame([(h, role) for h in heroes], "hero string, role string")


def teams(spark, *names: str):
    return spark.createDataFrame([(t,) for t in names], "team string")
