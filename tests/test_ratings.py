"""Ratings recover known strengths, keep their range as data grows, and match a published example."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from matchlens.functions.markers import normalize_missing
from matchlens.operators import ratings
from tests.builders import matches


def test_one_period_matches_the_published_example(spark):
    # The worked example of the Glicko paper: 1500/200 beats 1400/30 and loses to 1550/100 and 1700/300.
    before = spark.createDataFrame([("P", 1500.0, 200.0, 0), ("A", 1400.0, 30.0, 0), ("B", 1550.0, 100.0, 0), ("C", 1700.0, 300.0, 0)],
                                   "team string, rating double, deviation double, matches long")
    games = spark.createDataFrame([("P", "A", 1, 1.0), ("P", "B", 1, 0.0), ("P", "C", 1, 0.0)],
                                  "team string, opponent string, n long, score double")
    after = {r["team"]: r for r in ratings.update_ratings(before, games).collect()}
    assert abs(after["P"]["rating"] - 1464) < 0.5 and abs(after["P"]["deviation"] - 151.4) < 0.1
    assert after["P"]["matches"] == 3 and after["A"]["rating"] == 1400


def _league(spark, n_matches: int):
    """A made-up league of eight teams whose strengths fall by 60 points each, playing single maps."""
    rng = np.random.default_rng(5)
    rows, times = [], []
    for i in range(n_matches):
        a, b = rng.choice(8, 2, replace=False)
        won = rng.random() < 1 / (1 + 10 ** ((a - b) * 60 / 400))
        times.append((f"M{i}", int(rng.integers(120))))
        rows += [(f"M{i}", f"T{t}", 1, "Win" if (t == a) == won else "Loss") for t in (a, b)]
    table = spark.createDataFrame(rows, "match_id string, team string, map_number int, result string")
    schedule = (spark.createDataFrame(times, "match_id string, day int")
                .selectExpr("match_id", "timestamp_ntz'2026-03-01 00:00:00' + make_dt_interval(day) as played_at"))
    return table, schedule


def test_order_and_range_do_not_depend_on_the_amount(spark):
    ranges = []
    for n in (800, 8000):
        table, schedule = _league(spark, n)
        got = ratings.team_strength_ratings(table, schedule, tempfile.mkdtemp(prefix="ratings-") + "/run").orderBy(F.desc("rating")).collect()
        ranges.append(got[0]["rating"] - got[-1]["rating"])
        assert sum(r["matches"] for r in got) == 2 * n
    assert [r["team"] for r in got] == [f"T{i}" for i in range(8)]
    assert ranges[1] < 1.3 * ranges[0] and 300 < ranges[1] < 560


def test_every_pair_of_a_match_is_rated(spark):
    rows = [{"match_id": "M", "team": t, "map_number": n, "result": "Win" if (t, n) in (("A", 1), ("A", 2), ("B", 3)) else "Loss"}
            for t in "ABC" for n in (1, 2, 3)]
    got = sorted(tuple(r)[1:] for r in ratings.series_outcomes(normalize_missing(matches(spark, *rows))).collect())
    assert got == [("A", "B", 1.0), ("A", "C", 1.0), ("B", "C", 1.0)]
