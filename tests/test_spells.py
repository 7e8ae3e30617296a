"""Winning runs, spells at teams and rosters on small tables worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from matchlens.operators.spells import match_rosters, player_team_spells, team_win_streaks
from tests.builders import matches

START = datetime(2026, 3, 30, 12)


def schedule(spark, days: dict[str, int]):
    return spark.createDataFrame([(m, START + timedelta(days=d)) for m, d in days.items()], "match_id string, played_at timestamp")


def test_longest_run_crosses_months_and_ends_with_a_draw(spark):
    # A wins on days 0 to 2 (over the end of a month), neither wins on day 3, A wins on days 40 to 42.
    days = {"z": 0, "b": 1, "c": 2, "even": 3, "e": 40, "f2": 41, "f1": 41, "last": 42, "unscheduled": 0}
    winners = {m: "A" for m in days} | {"even": None, "last": "B"}
    df = matches(spark, *({"match_id": m, "team": t, "result": "Win" if t == winners[m] else "Loss"} for m in days for t in "AB"))
    starts = schedule(spark, days).where("match_id <> 'unscheduled'")
    got = {r["team"]: tuple(r)[1:] for r in team_win_streaks(df, starts).collect()}
    day = {m: START + timedelta(days=d) for m, d in days.items()}
    # Both runs of A hold three matches; the earlier one counts.
    assert got == {"A": (3, "z", day["z"], "c", day["c"]), "B": (1, "last", day["last"], "last", day["last"])}


def test_spells_end_with_a_match_for_another_team(spark):
    days = {"m1": 0, "m2": 5, "m3": 40, "m4": 41, "m5": 80}
    teams = {"m1": "A", "m2": "A", "m3": "A", "m4": "B", "m5": "A"}
    df = matches(
        spark, *({"player": "P", "match_id": m, "team": t} for m, t in teams.items()),
        {"player": "Q", "match_id": "m1", "team": "A"}, {"player": "Q", "match_id": "m3", "team": "A"},
        # One mistyped row among three does not move a player.
        {"player": "Q", "match_id": "m3", "team": "A", "map_number": 2}, {"player": "Q", "match_id": "m3", "team": "0", "map_number": 3},
        {"player": None, "match_id": "m1"}, {"player": "R", "team": None, "match_id": "m1"})
    starts = schedule(spark, days)
    spells = {(r["player"], r["team"], r["first_match_id"], r["last_match_id"], r["matches"]) for r in player_team_spells(df, starts).collect()}
    assert spells == {("P", "A", "m1", "m3", 3), ("P", "B", "m4", "m4", 1), ("P", "A", "m5", "m5", 1), ("Q", "A", "m1", "m3", 2)}
    rosters = {(r["match_id"], r["team"], r["player"], r["took_part"]) for r in match_rosters(df, starts).collect()}
    assert rosters == {("m1", "A", "P", True), ("m1", "A", "Q", True), ("m2", "A", "P", True), ("m2", "A", "Q", False),
                       ("m3", "A", "P", True), ("m3", "A", "Q", True), ("m4", "B", "P", True), ("m5", "A", "P", True)}


def test_no_matches_give_no_rows(spark):
    none, starts = matches(spark, {}).limit(0), schedule(spark, {"m1": 0})
    assert [f(none, starts).count() for f in (team_win_streaks, player_team_spells, match_rosters)] == [0, 0, 0]
