"""Hand-computed cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import pytest

from matchlens.functions.markers import normalize_missing
from matchlens.operators import cohorts, heroes, maps, players, quality, teams
from tests.builders import catalog, matches
from tests.builders import teams as team_list


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_rates_weigh_rows_not_maps(spark):
    df = matches(spark, *([{"map_number": 1, "map_duration": 100}] * 3),
                 {"map_number": 2, "result": "Loss", "map_duration": 200})
    assert rows(teams.team_phase_win_rate(df), "win_rate") == [(0.75,)]
    assert rows(teams.match_win_rate(df), "match_win_rate") == [(1.0,)]
    assert rows(maps.avg_map_duration(df), "avg_duration_sec") == [(125,)]


def test_null_result_stays_in_denominator(spark):
    df = matches(spark, {"map_number": 1}, {"map_number": 2, "result": None})
    assert rows(teams.team_phase_win_rate(df), "win_rate") == [(0.5,)]
    assert rows(heroes.hero_win_rate(df, more_than=0), "hero", "win_rate", "total_matches") == [("A", 0.5, 2)]
    got = heroes.hero_win_rate_stripped(normalize_missing(df), more_than=0)
    assert rows(got, "all_heroes", "win_rate", "total_matches") == [("A", 0.5, 1)]


def test_tokenisers_differ_on_spaces(spark):
    df = matches(spark, {"starting_hero": "B", "switches": "A, B"})
    assert [r[0] for r in rows(heroes.hero_win_rate(df, more_than=0), "hero")] == [" B", "A", "B"]
    stripped = heroes.hero_win_rate_stripped(normalize_missing(df), more_than=0)
    assert [r[0] for r in rows(stripped, "all_heroes")] == ["A", "B"]
    assert rows(heroes.player_versatility(df), "unique_heroes") == [(2,)]
    assert as_dict(heroes.top_used_heroes(normalize_missing(df)), "hero", "switch_count") == {"A": 1, "B": 1}


def test_ban_separators(spark):
    df = matches(spark, *([{"hero_bans": "A,B"}] * 10))
    cat = catalog(spark, "A", "B", "C")
    assert as_dict(heroes.hero_ban_frequency(df, cat), "hero", "ban_count") == {"A": 0, "B": 0, "C": 0}
    assert as_dict(heroes.top_banned_heroes(normalize_missing(df)), "hero", "ban_count") == {"A": 1, "B": 1}
    two = matches(spark, {"hero_bans": "A, B"}, {"hero_bans": "B, A", "player": "P2"})
    assert as_dict(heroes.hero_ban_frequency(two, catalog(spark, "A", "B")), "hero", "ban_count") == {"A": 2, "B": 2}
    assert as_dict(heroes.top_banned_heroes(normalize_missing(two)), "hero", "ban_count") == {"A": 2, "B": 2}


def test_switch_pieces_keep_placeholders(spark):
    df = matches(spark, {"switches": ""}, {"switches": None}, {"switches": "None"}, {"switches": "A, "})
    assert as_dict(heroes.hero_switch_frequency(df), "hero_switched_to", "times_used") == {
        "None": 1, "A": 1, "": 1}
    df2 = matches(spark, {"starting_hero": "A", "switches": " B , C"})
    assert rows(heroes.player_versatility(df2), "unique_heroes") == [(3,)]
    assert as_dict(heroes.hero_switch_frequency(df2), "hero_switched_to", "times_used") == {" B ": 1, "C": 1}


def test_null_start(spark):
    df = matches(spark, {"starting_hero": "A", "switches": None})
    assert [r[0] for r in rows(heroes.hero_win_rate(df, more_than=0), "hero")] == ["A"]
    df = matches(spark, {"starting_hero": None, "switches": "B"})
    cat = catalog(spark, "B")
    assert rows(heroes.heroes_never_picked(df, cat), "hero") == [("B",)]
    assert rows(heroes.hero_win_rate(df, more_than=0), "hero") == [("B",)]
    n = normalize_missing(df)
    assert rows(heroes.hero_win_rate_stripped(n, more_than=0), "all_heroes") == [("B",), ("nan",)]
    assert rows(heroes.hero_win_rate_stripped(n, more_than=0, null_start=None), "all_heroes") == [("B",)]
    assert rows(heroes.top_used_heroes(n), "hero") == [("B",)]


def test_ratio_is_double(spark):
    df = matches(spark, {"result": "Win"}, {"result": "Loss", "player": "P2"}, {"result": "Draw", "player": "P3"})
    out = teams.team_phase_win_rate(df)
    assert dict(out.dtypes)["win_rate"] == "double"
    assert rows(out, "win_rate") == [(1 / 3,)]


def test_rounding_is_exact_half_away(spark):
    df = matches(spark, {"ultimates_used": 2}, {"ultimates_used": 3, "player": "P2"})
    assert rows(maps.avg_ultimates_by_role(df), "avg_ults_used") == [(3,)]
    cohort = [{"team": "T0", "opp_team": "T1", "ultimates_used": 1}] * 23 + \
        [{"team": "T0", "opp_team": "T1", "ultimates_used": 0}] * 17
    got = cohorts.cohort_avg_ultimates(matches(spark, *cohort), team_list(spark, "T0", "T1"))
    assert rows(got, "avg_ults") == [(0.58,)]


def test_distinct_pairs_count_null_fields(spark):
    df = matches(spark, {"map_number": 1}, {"map_number": 1}, {"map_number": None})
    assert rows(teams.team_map_play_counts(df), "times_played") == [(2,)]


def test_string_aggregates_sorted(spark):
    df = matches(spark, {"starting_hero": "B"}, {"starting_hero": "A", "player": "P2"},
                 {"starting_hero": "B", "player": "P3"}, {"starting_hero": "None", "player": "P4"},
                 {"starting_hero": None, "player": "P5"})
    assert rows(heroes.starting_compositions(df), "team_comp", "usage_count") == [("A, B", 1)]
    h2h = matches(spark, {"match_id": "M2", "team": "T0", "opp_team": "T1"},
                  {"match_id": "M2", "team": "T1", "opp_team": "T0", "result": "Loss"},
                  {"match_id": "M10", "team": "T0", "opp_team": "T1"},
                  {"match_id": "M10", "team": "T1", "opp_team": "T0", "result": "Loss"})
    got = as_dict(cohorts.cohort_head_to_head(h2h, team_list(spark, "T0", "T1")), "team", "match_ids_won")
    assert got == {"T0": "M10, M2", "T1": None}


def test_null_order_and_ties(spark):
    df = matches(spark, {"map": "X", "map_duration": None}, {"map": "Y", "map_duration": 100})
    assert [r["map"] for r in maps.avg_map_duration(df, ordered=True).collect()] == ["X", "Y"]
    df = matches(spark, {"player": "P1", "damage": 10}, {"player": "P2", "damage": 10},
                 {"player": "P2", "damage": 10}, {"player": "P2", "damage": 11})
    assert [r["player"] for r in players.top_players(df, n=1).collect()] == ["P1"]
    assert [r["player"] for r in players.top_players_by_metric(normalize_missing(df), "damage", n=1).collect()] == ["P2"]


def test_anti_join_with_null_start(spark):
    df = matches(spark, {"starting_hero": "A"}, {"starting_hero": None, "player": "P2"})
    assert rows(heroes.heroes_never_picked(df, catalog(spark, "A", "B")), "hero") == [("B",)]


def test_two_match_win_definitions(spark):
    df = matches(spark, {"team": "T0", "opp_team": "T1", "map_number": 1, "result": "Win"},
                 {"team": "T0", "opp_team": "T1", "map_number": 2, "result": "Loss"},
                 {"team": "T1", "opp_team": "T0", "map_number": 1, "result": "Loss"},
                 {"team": "T1", "opp_team": "T0", "map_number": 2, "result": "Win"})
    assert rows(teams.match_win_rate(df), "team", "match_win_rate") == [("T0", 0.0), ("T1", 0.0)]
    got = cohorts.cohort_head_to_head(df, team_list(spark, "T0", "T1"))
    assert rows(got, "team", "win_rate") == [("T0", 1.0), ("T1", 1.0)]


def test_threshold_is_strict(spark):
    df = matches(spark, *[{"starting_hero": "A", "map_number": i} for i in range(10)],
                 *[{"starting_hero": "B", "map_number": i} for i in range(11)])
    assert rows(heroes.hero_win_rate(df), "hero") == [("B",)]
    assert rows(heroes.hero_win_rate_stripped(normalize_missing(df)), "all_heroes") == [("B",)]


def test_missing_measure(spark):
    df = matches(spark, {"damage": 100, "healing": 0, "elim": 1}, {"damage": 300, "healing": None, "elim": 1})
    assert rows(players.top_players(df), "avg_damage") == [(100,)]
    assert rows(players.top_players_by_metric(normalize_missing(df), "damage"), "damage") == [(200.0,)]


def test_maximum_ties(spark):
    df = matches(spark, {"ultimates_used": 7}, {"ultimates_used": 7}, {"ultimates_used": 3},
                 {"ultimates_used": None})
    assert maps.max_ultimate_rows(df).count() == 2
    assert maps.max_ultimate_rows(matches(spark, {"ultimates_used": None})).count() == 0


def test_rank_ties(spark):
    df = matches(spark, *[{"match_id": f"M{i}", "map_duration": d}
                          for i, d in enumerate([900, 900, 500, 300, 300])])
    got = rows(maps.longest_shortest_maps(df), "map_duration", "max_rank", "min_rank")
    assert got == [(300, 4, 1), (300, 4, 1), (900, 1, 4), (900, 1, 4)]
    one = matches(spark, {"map_duration": 50, "team": "B"}, {"map_duration": 50, "team": "A"})
    assert rows(maps.longest_shortest_maps(one), "teams", "max_rank", "min_rank") == [("A vs B", 1, 1)]


def test_empty_input(spark):
    empty = matches(spark)
    cat = catalog(spark, "A", "B")
    assert as_dict(heroes.hero_ban_frequency(empty, cat), "hero", "ban_count") == {"A": 0, "B": 0}
    assert rows(heroes.heroes_never_picked(empty, cat), "hero") == [("A",), ("B",)]
    for op in (teams.team_phase_win_rate, teams.match_win_rate, maps.longest_shortest_maps,
               maps.max_ultimate_rows, quality.repeated_rows_report, players.player_kda):
        assert op(empty).count() == 0


def test_standings_and_pairs(spark):
    df = matches(
        spark,
        {"match_id": "M1", "map_number": 1, "team": "A", "result": "Win"},
        {"match_id": "M1", "map_number": 1, "team": "B", "result": "Loss"},
        {"match_id": "M1", "map_number": 2, "team": "A", "result": "Loss"},
        {"match_id": "M1", "map_number": 2, "team": "B", "result": "Win"},
        {"match_id": "M1", "map_number": 3, "team": "B", "result": "Win"},
        {"match_id": "M1", "map_number": 3, "team": "A", "result": "Win"},
        {"match_id": "M2", "map_number": 1, "team": "A", "result": "Win"},
        {"match_id": "M2", "map_number": 1, "team": "C", "result": "Loss"})
    n = normalize_missing(df)
    st = {r["team"]: (r["matches_played"], r["matches_won"], r["maps_won"]) for r in
          teams.team_series_standings(n).collect()}
    # Map 3 goes to A (smallest winning team), so A wins M1 2-1 and M2 1-0.
    assert st == {"A": (2, 2, 3), "B": (1, 0, 1), "C": (1, 0, 0)}
    pr = rows(teams.team_pair_records(n), "team_a", "team_b", "maps_played", "team_a_wins", "team_b_wins")
    assert pr == [("A", "B", 3, 2, 1), ("A", "C", 1, 1, 0)]


@pytest.mark.parametrize("marker", ["", "None", "NA", "nan", "NULL", "#N/A", "<NA>"])
def test_markers_become_null(spark, marker):
    df = matches(spark, {"switches": marker, "starting_hero": " None"})
    r = normalize_missing(df).collect()[0]
    assert r["switches"] is None and r["starting_hero"] == " None"


def test_catalog_from_names(spark):
    from matchlens.sources.tables import catalog_from_names

    cat = catalog_from_names(spark, ["A", "Rook:7", "Kōri"], ["Tank", "DPS", "Support"])
    assert rows(cat, "hero", "role") == [("A", "Tank"), ("Kōri", "Support"), ("Rook:7", "DPS")]
    df = matches(spark, {"hero_bans": "A, Kōri"})
    assert as_dict(heroes.hero_ban_frequency(df, cat), "hero", "ban_count") == {"A": 1, "Rook:7": 0, "Kōri": 1}


def test_profile_counts_nulls_repeats_and_empty_tables(spark):
    df = matches(spark, {"team": "T0"}, {"team": "T0"}, {"team": None},
                 {"team": "t0 ", "switches": ""}, {"team": "None"})
    profile = {r["column_name"]: (r["rows"], r["null_count"], r["distinct_values"])
               for r in quality.column_null_profile(df).collect()}
    assert len(profile) == 24
    assert profile["team"] == (5, 1, 3)
    assert profile["switches"] == (5, 4, 1)
    assert profile["hero_bans"] == (5, 5, 0)
    assert profile["has_sb"] == (5, 0, 1)
    empty = quality.column_null_profile(matches(spark))
    assert sorted(set((r["rows"], r["null_count"], r["distinct_values"]) for r in empty.collect())) == [(0, 0, 0)]
    assert empty.count() == 24


def test_player_hero_performance(spark):
    df = matches(spark, {"damage": 100, "result": "Win"}, {"damage": None, "result": "win"},
                 {"damage": 300, "result": None}, {"starting_hero": "None"},
                 {"starting_hero": None}, {"player": None})
    got = [r.asDict() for r in players.player_hero_performance(df).collect()]
    assert len(got) == 1
    r = got[0]
    assert (r["player"], r["starting_hero"], r["rows"]) == ("P1", "A", 3)
    assert r["avg_damage"] == 200.0 and r["avg_healing"] == 10.0
    assert r["win_rate"] == 1 / 3
    assert players.player_hero_performance(matches(spark)).count() == 0
