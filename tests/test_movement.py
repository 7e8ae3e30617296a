"""What moves between tasks: rows stay with their match, and only what can still count is kept."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from matchlens.functions.markers import normalize_missing
from matchlens.operators import drafts, heroes, quality, spells
from tests.builders import catalog, matches
from tests.test_plans import plan_text


def exchanges(df) -> list[str]:
    """The plan's exchanges by key, without the numbers of columns."""
    lines = [line for line in plan_text(df).splitlines() if line.startswith("Arguments: hashpartitioning(")]
    return ["".join(c for c in line if not c.isdigit()) for line in lines]


def test_repeated_rows_are_compared_within_their_match(spark):
    moves = exchanges(quality.repeated_rows_report(matches(spark, {})))
    assert len(moves) == 1 and moves[0].startswith("Arguments: hashpartitioning(_match#")


def test_rows_are_deduplicated_within_their_match(spark):
    rows = matches(spark, {}, {}, {"match_id": None}, {"match_id": None}, {"match_id": None, "player": "P2"})
    once = quality.deduplicate_matches(rows)
    moves = exchanges(once)
    assert len(moves) == 1 and moves[0].startswith("Arguments: hashpartitioning(_match#")
    assert once.columns == rows.columns and once.count() == 3


def test_appearances_are_told_apart_within_their_map(spark):
    moves = exchanges(heroes.hero_win_rate(matches(spark, {})))
    assert "Arguments: hashpartitioning(match_id#, map_number#, player#, ), REPARTITION_BY_NUM, [plan_id=]" in moves


def test_stripped_appearances_are_told_apart_within_their_map(spark):
    moves = exchanges(heroes.hero_win_rate_stripped(matches(spark, {})))
    assert "Arguments: hashpartitioning(match_id#, map_number#, player#, ), REPARTITION_BY_NUM, [plan_id=]" in moves


def test_appearances_are_dealt_over_more_tasks_as_the_input_grows(spark):
    for splits in (2, 6):
        rows = matches(spark, *[{}] * splits).repartition(splits)
        assert heroes._by_player_map(rows).rdd.getNumPartitions() == splits * heroes.PARTS_PER_SPLIT


def test_rare_orders_are_not_kept(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(drafts, "run_dir", lambda *_: str(tmp_path / "paths"))
    rows = [{"switches": "B, C"}] * 9 + [{"starting_hero": "C", "switches": "B, A"}]
    found = drafts.hero_switch_paths(matches(spark, *rows), catalog(spark, "A", "B", "C"), least_per_mille=500)
    assert {tuple(r) for r in found.where("hero_path like '%,%'").collect()} == {("A, B", 9, 1.0), ("A, C", 9, 1.0), ("B, C", 9, 1.0), ("A, B, C", 9, 1.0)}
    assert {r["pattern"] for r in spark.read.parquet(str(tmp_path / "paths/grown_2")).collect()} == {"A, B"}


def test_frequent_sets_equal_brute_force(spark):
    lineups = [[item for k, item in enumerate("abcdef") if (n * 7 + k * k) % (k + 2) < 2] for n in range(200)] + [[]]
    want = Counter(items for lineup in lineups for k in range(1, 7) for items in combinations(lineup, k))
    table = spark.createDataFrame([(lineup,) for lineup in lineups], "items array<string>").repartition(3)
    got = {tuple(r["items"]): r["freq"] for r in drafts.frequent_sets(table, 20).collect()}
    assert got == {items: n for items, n in want.items() if n >= 20} and max(map(len, got)) > 2
    assert drafts.frequent_sets(table, 1000).count() == 0


def test_spells_are_found_in_evenly_dealt_parts(spark):
    schedule = spark.createDataFrame([], "match_id string, played_at timestamp")
    moves = exchanges(spells.player_team_spells(normalize_missing(matches(spark, {})), schedule))
    dealt = [move.split(", )")[0] for move in moves if "REPARTITION_BY_NUM" in move]
    assert dealt == [f"Arguments: hashpartitioning({keys}" for keys in ("match_id#", "player#, month#", "player#")]
