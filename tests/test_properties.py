"""Properties that hold for any match table."""

from __future__ import annotations

import os

import pytest
from hypothesis import strategies as st
from matchlens.operators import heroes, maps, teams
from matchlens.sources import tables
from tests.builders import matches

NAMES = st.sampled_from(["A", "B", " B", "None", "", "Rook:7", "Kōri"])
row = st.fixed_dictionaries({
    "match_id": st.sampled_from(["M1", "M2", None]),
    "map_number": st.sampled_from([1, 2, None]),
    "team": st.sampled_from(["T0", "T1", None]),
    "opp_team": st.sampled_from(["T0", "T1"]),
    "result": st.sampled_from(["Win", "Loss", "Draw", "win", None]),
    "starting_hero": st.one_of(st.none(), NAMES),
    "switches": st.one_of(st.none(), st.lists(NAMES, max_size=3).map(", ".join)),
    "hero_bans": st.one_of(st.none(), st.lists(NAMES, max_size=2).map(",".join)),
    "map_duration": st.one_of(st.none(), st.integers(100, 900)),
    "ultimates_used": st.one_of(st.none(), st.integers(0, 9)),
})


@pytest.mark.parametrize("op", [
    teams.team_map_play_counts, teams.match_win_rate, heroes.hero_win_rate, heroes.player_versatility,
    heroes.starting_compositions, maps.longest_shortest_maps, maps.map_result_conflicts,
])
def test_repartitioning_changes_nothing(spark, data_dir, op):
    df = tables.scan_matches(spark, os.path.join(data_dir, "odd"))
    a = op(df)
    b = op(df.repartition(13, "player"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
