"""Correction of hand-typed names and labels in the match table."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = {
    "result": ["Win", "Loss", "Draw"],
    "role": ["Tank", "DPS", "Support"],
    "match_phase": ["Regular Season", "Playoffs"],
}


@lru_cache(maxsize=1 << 16)
def likeness(text: str) -> str:
    """The text without letter case, white space and accents; texts are alike if theirs are equal."""
    kept = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return "".join(kept.lower().split())


def each_once(cells: pa.Array, correct: Callable[[str], str | None]) -> pa.Array:
    """The cells after ``correct``, which sees each distinct text once; NULL stays NULL."""
    coded = cells.dictionary_encode()
    return pa.array([correct(text) for text in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def _corrected(cell: str, correct: Callable[[str], str | None]) -> Column:
    @F.arrow_udf("string")
    def corrected(cells: pa.Array) -> pa.Array:
        return each_once(cells, correct)

    return corrected(cell)


def curate_matches(normalized: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row of the match table with hero names and labels in their official spelling.

    A hero name that is not in the catalog becomes the one catalog hero it is alike to; if
    there is none, or more than one, it only loses outer white space. Entries of
    ``switches`` and ``hero_bans`` are corrected one by one and joined by comma and space.
    Empty entries and 'None' are dropped, and a cell without entries is NULL. Labels that
    are like no known one stay as they are.

    The catalog is small; every task gets all its names, so no row is shuffled.
    """
    names = {row["hero"] for row in catalog.where("hero is not null").select("hero").distinct().collect()}
    alike = defaultdict(list)
    for name in names:
        alike[likeness(name)].append(name)
    official = {key: found[0] for key, found in alike.items() if len(found) == 1}

    def hero(name: str) -> str | None:
        stripped = name.strip()
        if stripped in ("", "None"):
            return None
        return name if name in names else official.get(likeness(name), stripped)

    def heroes(cell: str) -> str | None:
        return ", ".join(found for found in map(hero, cell.split(",")) if found is not None) or None

    def label(known: list[str]) -> Callable[[str], str]:
        spelt = {likeness(text): text for text in known}
        return lambda text: spelt.get(likeness(text), text)

    curated = {
        "starting_hero": _corrected("starting_hero", hero),
        "switches": _corrected("switches", heroes),
        "hero_bans": _corrected("hero_bans", heroes),
        **{name: _corrected(name, label(known)) for name, known in LABELS.items()},
    }
    return normalized.select(*[curated.get(c, F.col(c)).alias(c) for c in normalized.columns])
