"""Map records and ban effects on small tables worked out by hand."""

from __future__ import annotations

from datetime import datetime

from matchlens.operators.records import map_records, team_ban_impact
from tests.builders import catalog, matches


def test_record_settles_rows_that_disagree(spark):
    df = matches(
        spark,
        {"team": "B", "map_duration": 500, "hero_bans": "Y", "result": "Loss"},
        {"team": "A", "map_duration": 400, "hero_bans": " X ,None", "result": "Win"},
        {"team": None, "map_duration": None, "map": None, "hero_bans": None, "result": "Win"},
        {"map_number": 2, "team": None, "map": None, "match_phase": None, "result": "Draw"},
        {"map_number": None})
    schedule = spark.createDataFrame([("M9", datetime(2026, 3, 1))], "match_id string, played_at timestamp")
    first, second = map_records(df, schedule).orderBy("map_number").collect()
    assert first.asDict() == {
        "match_id": "M1", "map_number": 1, "played_at": None, "match_phase": "Regular Season", "map": "MapA",
        "map_type": "Hold", "map_duration": 400, "teams": ["A", "B"], "map_winner": "A", "bans": ["X", "Y"]}
    assert (second["map"], second["match_phase"], second["teams"], second["map_winner"], second["bans"]) == (None, None, [], None, [])


def test_ban_impact_counts_each_map_once(spark):
    def played(number, winner, bans):
        return [{"map_number": number, "team": t, "hero_bans": bans, "result": "Win" if t == winner else "Loss"}
                for t in ("A", "A", "B")]

    df = matches(spark, *played(1, "A", "X"), *played(2, "B", "X, Other"), *played(3, "A", None), *played(4, None, "Y"))
    got = {(r["team"], r["hero"]): tuple(r)[2:] for r in team_ban_impact(df, catalog(spark, "X", "Y", "Z")).collect()}
    assert got == {("A", "X"): (2, 1, 1, 1, 0.5, 1.0), ("B", "X"): (2, 1, 1, 0, 0.5, 0.0)}
