"""Corrected names and labels, checked against a row-by-row version in plain Python."""

from __future__ import annotations

import os
import unicodedata

import pyarrow as pa
import pytest

from matchlens.functions.markers import normalize_missing
from matchlens.operators.curation import LABELS, curate_matches, each_once
from matchlens.plans import jobs
from matchlens.sources import tables
from tests.builders import catalog, matches


def _plain(text):
    kept = [c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")]
    return "".join("".join(kept).lower().split())


def _hero(name, heroes):
    alike = [h for h in heroes if _plain(h) == _plain(name)]
    return name if name in heroes else alike[0] if len(alike) == 1 else name.strip()


def _expected(row, heroes):
    row = dict(row)
    for c in ("switches", "hero_bans"):
        found = [_hero(p, heroes) for p in (row[c] or "").split(",") if p.strip() not in ("", "None")]
        row[c] = ", ".join(found) if found else None
    start = row["starting_hero"]
    row["starting_hero"] = None if start is None or start.strip() in ("", "None") else _hero(start, heroes)
    for c, labels in LABELS.items():
        row[c] = next((x for x in labels if row[c] is not None and _plain(x) == _plain(row[c])), row[c])
    return row


def _sorted(rows):
    return sorted((tuple(r.items()) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_curated_table_equals_plain_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    heroes = {r["hero"] for r in tables.hero_catalog(spark, base).collect() if r["hero"] is not None}
    rows = normalize_missing(tables.scan_matches(spark, base)).collect()
    want = [_expected(r.asDict(), heroes) for r in rows]
    assert _sorted(r.asDict() for r in jobs.curated_match_table(spark, base).collect()) == _sorted(want)


def test_spellings(spark):
    # Made-up names, among them two heroes that differ only in case.
    heroes = catalog(spark, "Lúcia", "Unit: 76", "Echo", "ECHO")
    df = matches(
        spark,
        {"player": "1", "starting_hero": " lu cia", "switches": "UNIT:76 ,, None,echo ,Echo", "hero_bans": " , None",
         "result": "win ", "role": "d p s", "match_phase": "PLAYOFFS"},
        {"player": "2", "starting_hero": "LÚCIA", "switches": " Nobody ", "result": "Lost", "role": None},
        {"player": "3", "starting_hero": " None "})
    got = {r["player"]: r for r in curate_matches(df, heroes).collect()}
    assert [got["1"][c] for c in ("starting_hero", "switches", "hero_bans", "result", "role", "match_phase")] == [
        "Lúcia", "Unit: 76, echo, Echo", None, "Win", "DPS", "Playoffs"]
    assert [got["2"][c] for c in ("starting_hero", "switches", "result", "role")] == ["Lúcia", "Nobody", "Lost", None]
    assert got["3"]["starting_hero"] is None


def test_repeated_texts_are_corrected_once():
    seen = []
    got = each_once(pa.array(["b", None, "a", "b", "a"]), lambda text: seen.append(text) or (text.upper() if text == "b" else None))
    assert got.to_pylist() == ["B", None, None, "B", None]
    assert seen == ["b", "a"]
