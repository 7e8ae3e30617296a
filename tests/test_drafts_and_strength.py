"""Draft rules, hero changes, player impacts and forecasts against brute force and planted strengths."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np

from matchlens.operators.drafts import draft_rules, hero_switch_paths
from matchlens.operators.strength import match_forecasts, player_adjusted_impact
from tests.builders import catalog, matches

HEROES = ["A", "B", "C", "D E"]


def test_draft_rules_equal_brute_force(spark):
    rng = random.Random(1)
    rows, lineups = [], {}
    for number in range(40):
        bans = rng.choice([None, "A", " B ,D E", "A,Nobody", ""])
        for team in ("T1", "T2"):
            picks = [rng.choice([*HEROES, "nobody", None]) for _ in range(3)]
            rows += [{"map_number": number, "team": team, "starting_hero": hero, "hero_bans": bans} for hero in picks]
            lineups[number, team] = (frozenset(b.strip() for b in (bans or "").split(",")) & set(HEROES), frozenset(picks) & set(HEROES))
    rows += rows[:7] + [{"map_number": 0, "team": None, "hero_bans": "C"}, {"map_number": None}]
    for key in ((0, "T1"), (0, "T2")):
        lineups[key] = (lineups[key][0] | {"C"}, lineups[key][1])
    want = {}
    subsets = [frozenset(s) for size in range(5) for s in combinations(HEROES, size)]
    for banned in subsets:
        for picked in subsets:
            given = [picks for bans, picks in lineups.values() if banned <= bans and picked <= picks]
            for hero in set(HEROES) - picked:
                both = sum(hero in picks for picks in given)
                if (banned or picked) and both * 100 >= 3 * len(lineups):
                    share = sum(hero in picks for _, picks in lineups.values()) / len(lineups)
                    want[", ".join(sorted(banned)), ", ".join(sorted(picked)), hero] = (both, both / len(given), both / len(given) / share)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in draft_rules(matches(spark, *rows), catalog(spark, *HEROES), least_percent=3).collect()}
    assert got.keys() == want.keys() and len(want) > 20
    assert all(np.allclose(got[rule], want[rule]) for rule in want)


def test_switch_paths_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [{"starting_hero": rng.choice([*HEROES, None, "Other"]), "result": rng.choice(["Win", "Loss", None]),
             "switches": rng.choice([None, "", ",".join(f" {rng.choice([*HEROES, 'x'])} " for _ in range(rng.randrange(7)))])}
            for _ in range(300)]
    counts = {}
    for row in rows:
        heroes = [h.strip() for cell in (row["starting_hero"], row["switches"]) if cell for h in cell.split(",")]
        heroes = [h for h in heroes if h in HEROES]
        heroes = [h for i, h in enumerate(heroes) if i == 0 or h != heroes[i - 1]]
        for path in {path for size in range(2, len(heroes) + 1) for path in combinations(heroes, size)}:
            n, wins = counts.get(path, (0, 0))
            counts[path] = (n + 1, wins + (row["result"] == "Win"))
    want = {", ".join(path): (n, wins / n) for path, (n, wins) in counts.items() if n * 1000 >= 10 * len(rows)}
    got = {r["hero_path"]: (r["player_rows"], r["win_rate"])
           for r in hero_switch_paths(matches(spark, *rows), catalog(spark, *HEROES), least_per_mille=10).collect()}
    assert got == want and max(path.count(",") for path in want) >= 3


def league(rng, players_a_team=3, n_maps=300):
    """A made-up league in which player Pi has strength i / 10; one player helps out on both sides of the first map."""
    rows = []
    for number in range(n_maps):
        names = rng.sample(range(20), 2 * players_a_team)
        sides = {"T1": names[:players_a_team], "T2": names[players_a_team:]}
        lead = sum(sides["T1"]) - sum(sides["T2"])
        winner = "T1" if rng.random() < 1 / (1 + np.exp(-lead / 10)) else "T2"
        rows += [{"map_number": number, "team": team, "player": f"P{i:02}", "result": "Win" if team == winner else "Loss"}
                 for team, side in sides.items() for i in side]
    return [*rows, *rows[:5], {**rows[0], "team": "T2", "result": "Loss"}, {"map_number": 999, "team": "T1"}]


def test_player_impacts_solve_the_equations(spark):
    rows = league(random.Random(3))
    sides = {}
    for row in rows[:-1]:
        winners, losers = sides.setdefault(row["map_number"], (set(), set()))
        (winners if row["result"] == "Win" else losers).add(row["player"])
    names = sorted({p for both in sides.values() for side in both for p in side})
    played = np.array([[(p in winners) * 1.0 - (p in losers) for p in names] for winners, losers in sides.values()])
    want = np.linalg.solve(played.T @ played + 100 * np.eye(len(names)), played.sum(axis=0))
    for most_at_once in (4000, 3):
        got = player_adjusted_impact(matches(spark, *rows), most_at_once=most_at_once).orderBy("player").collect()
        assert [r["player"] for r in got] == names
        assert np.allclose([r["impact"] for r in got], want, atol=1e-9)
    both = sum(rows[0]["player"] in winners | losers for winners, losers in sides.values())
    assert [r["maps"] for r in got if r["player"] == rows[0]["player"]] == [both]
    assert np.corrcoef(want, np.arange(20))[0, 1] > 0.9


def test_forecasts_learn_from_earlier_matches_only(spark):
    rng = random.Random(4)
    rows, schedule = [], []
    since = datetime(2026, 10, 1)
    for number in range(400):
        a, b = sorted(rng.sample(range(6), 2))
        winner = b if rng.random() < 0.85 else a
        # After the cut the weaker team always wins, which forecasts must not know.
        if number >= 300:
            winner = a
        schedule.append((f"M{number}", since + timedelta(hours=number - 300)))
        rows += [{"match_id": f"M{number}", "team": f"T{team}", "result": "Win" if team == winner else "Loss"} for team in (a, b)]
    rows += [{"match_id": "new", "team": team, "result": "Draw"} for team in ("T0", "Unseen")] + [{"match_id": "single"}]
    schedule += [("new", since), ("single", since)]
    got = {r["match_id"]: r for r in match_forecasts(
        matches(spark, *rows), spark.createDataFrame(schedule, "match_id string, played_at timestamp"), since).collect()}
    assert len(got) == 101 and "single" not in got
    assert got["new"]["team_a_won"] is None and 0 < got["new"]["win_probability"] < 0.5
    later = [r for match_id, r in got.items() if match_id != "new"]
    assert all(r["team_a_won"] == 1 and r["team_a"] < r["team_b"] for r in later)
    assert np.mean([r["win_probability"] for r in later]) < 0.3
