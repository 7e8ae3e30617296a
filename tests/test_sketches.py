"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.operators import sketches
from matchlens.sources import tables
from tests.compare import duck


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_players_per_hero(spark, base):
    got = {r["starting_hero"]: r["players"] for r in
           sketches.approx_players_per_hero(tables.scan_matches(spark, base)).collect()}
    exact = dict(duck(base).sql(
        "SELECT starting_hero, COUNT(DISTINCT player) FROM player_maps WHERE starting_hero IS NOT NULL "
        "AND player IS NOT NULL AND starting_hero <> 'None' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for hero, n in exact.items():
        assert abs(got[hero] - n) <= max(0.05 * n, 1 if n < 20 else 0), (hero, got[hero], n)


def test_damage_quantiles(spark, base):
    got = sketches.damage_quantiles_by_role(tables.scan_matches(spark, base)).collect()
    values = {}
    for role, dmg in duck(base).sql(
            "SELECT role, damage FROM player_maps WHERE damage IS NOT NULL").fetchall():
        values.setdefault(role, []).append(dmg)
    assert {r["role"] for r in got} == set(values)
    for r in got:
        v = np.sort(np.array(values[r["role"]]))
        n = len(v)
        assert r["rows"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = np.searchsorted(v, r[name], side="left")
            hi = np.searchsorted(v, r[name], side="right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["role"], name)


def test_heavy_hitters(spark, base):
    df = tables.scan_matches(spark, base)
    got = {r["hero"]: r["rows_estimate"] for r in sketches.approx_hero_usage_heavy_hitters(df).collect()}
    total = df.count()
    from matchlens.operators.heroes import stripped_hero_pieces

    exact = {r["hero"]: r["n"] for r in df.select(F.explode(F.array_distinct(stripped_hero_pieces(""))).alias("hero"))
             .groupBy("hero").agg(F.count(F.lit(1)).alias("n")).collect()}
    for hero, n in exact.items():
        if n >= 0.01 * total:
            assert abs(got[hero] - n) <= 0.01 * total
        elif n < 0.005 * total:
            assert hero not in got
