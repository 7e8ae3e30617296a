"""One small match table whose counts, shares and conflicts are worked out by hand."""

from __future__ import annotations

import pytest

from matchlens.operators import cohorts, heroes, maps, players, quality, teams
from tests.builders import matches
from tests.builders import teams as team_names


@pytest.fixture(scope="module")
def played(spark):
    siege = {"match_id": "M2", "map": "MapB", "map_type": "Siege", "round": "Round 1", "match_phase": "Playoffs",
             "hero_bans": " X ,Typo", "map_duration": None}
    twice = {"team": "B", "opp_team": "A", "player": "P3", "starting_hero": "X", "switches": "None,", "hero_bans": "Y",
             "result": "Loss", "map_duration": 610}
    return matches(
        spark,
        {"team": "A", "opp_team": "B", "role": "Tank", "starting_hero": "X", "switches": "Y, Zed", "hero_bans": "Y"},
        {"team": "A", "opp_team": "B", "player": "P2", "role": "tank", "starting_hero": "Y", "hero_bans": "Y"},
        twice, twice,
        siege | {"team": "A", "opp_team": "C", "role": "Support", "starting_hero": "X", "result": None},
        siege | {"team": "C", "opp_team": "A", "player": "P4", "starting_hero": "None", "result": "Loss"},
        {"match_id": "M3", "team": "A", "opp_team": "B", "starting_hero": "Y"},
        {"match_id": "M3", "team": "B", "opp_team": "A", "player": "P3", "starting_hero": "zz"}).cache()


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame([("X", "Tank"), ("Y", "DPS"), ("W", "Support")], "hero string, role string")


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def same(frame, *want):
    assert rows(frame) == sorted(want, key=str)


def test_shares_by_round_and_map_type(played):
    same(teams.team_round_win_rate(played), ("A", "Full", 1.0), ("B", "Full", 1 / 3), ("A", "Round 1", 0.0), ("C", "Round 1", 0.0))
    same(heroes.hero_map_type_win_rate(played), ("X", "Hold", 3, 1 / 3), ("Y", "Hold", 2, 1.0), ("X", "Siege", 1, 0.0), ("zz", "Hold", 1, 1.0))


def test_picks_and_bans(played, known):
    same(players.player_hero_picks(played), ("P1", "X", "Tank", 1), ("P2", "Y", "tank", 1), ("P3", "X", "DPS", 2),
         ("P1", "X", "Support", 1), ("P4", "None", "DPS", 1), ("P1", "Y", "DPS", 1), ("P3", "zz", "DPS", 1))
    same(heroes.hero_pick_ban_rates(played, known), ("X", "Tank", 2, 1, 2 / 3, 1 / 3), ("Y", "DPS", 2, 1, 2 / 3, 1 / 3),
         ("W", "Support", 0, 0, 0.0, 0.0))
    by_phase = {(r["hero"], r["match_phase"]): (r["pick_rate"], r["ban_rate"])
                for r in heroes.hero_phase_pick_ban_rates(played, known).collect()}
    assert by_phase["X", "Regular Season"] == (0.5, 0.0) and by_phase["X", "Playoffs"] == (1.0, 1.0)
    assert by_phase["Y", "Regular Season"] == (1.0, 0.5)


def test_pairs_need_one_team_on_one_map(played):
    same(heroes.hero_pair_synergy(played, min_lineups=1), ("X", "Y", 1, 1, 1.0))


def test_roles_and_unknown_names(played, known):
    # Y is recorded once as Tank and once as DPS; the first in binary order counts.
    same(heroes.hero_role_inference(played, known), ("X", "DPS", 0.5, "Tank"), ("Y", "DPS", 0.5, "DPS"), ("zz", "DPS", 1.0, None))
    same(heroes.role_hero_mismatch(played, known), ("P2", "tank", "Y", "DPS", 1), ("P3", "DPS", "X", "Tank", 2), ("P1", "Support", "X", "Tank", 1))
    same(heroes.unknown_hero_tokens(played, known), ("starting_hero", "zz", 1), ("switches", "Zed", 1), ("hero_bans", "Typo", 2))


def test_maps_whose_rows_disagree(played):
    same(maps.map_duration_conflicts(played), ("M1", 1, 2, 600, 610))
    same(maps.map_result_conflicts(played), ("M2", 1, "no_winner", 0, 2), ("M3", 1, "several_winners", 2, 2))


def test_pool_gaps_cohorts_and_copies(spark, played):
    pool = spark.createDataFrame([("MapA", "Hold"), ("MapB", "Siege")], "map string, map_type string")
    same(teams.team_map_pool_gaps(played, pool), ("B", "MapB", "Siege"), ("C", "MapA", "Hold"))
    met = cohorts.cohort_matchups(played, team_names(spark, "A", "B"))
    assert sorted(r["match_id"] for r in met.collect()) == ["M1"] * 4 + ["M3"] * 2
    assert quality.deduplicate_matches(played).count() == 7
