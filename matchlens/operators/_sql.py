"""Fragments for the DuckDB reference SQL kept beside each analysis.

The reference SQL states, over views named like the stored tables, what an
analysis returns; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from matchlens.functions.markers import PANDAS_NA_MARKERS
from matchlens.schema import MATCH_COLUMN_NAMES, STRING_COLUMNS


def rounded_sql(s: str, n: str, places: int) -> str:
    """Exact ``s / n`` rounded to ``places`` decimals, halves away from zero."""
    f = 10 ** places
    q = f"((2 * {f} * abs(CAST({s} AS BIGINT)) + {n}) // (2 * NULLIF(CAST({n} AS BIGINT), 0)))"
    v = f"(sign(CAST({s} AS BIGINT)) * {q})"
    return f"CAST({v} AS BIGINT)" if places == 0 else f"(CAST({v} AS DOUBLE) / {f})"


def ratio_sql(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / {den})"


WIN_SHARE_SQL = ratio_sql("COUNT(*) FILTER (WHERE result = 'Win')", "COUNT(*)")

_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in PANDAS_NA_MARKERS)

# The match table with pandas' missing markers turned into NULL.
NORMALIZED_MATCHES_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}" if c in STRING_COLUMNS else c
    for c in MATCH_COLUMN_NAMES
) + " FROM player_maps"

NORMALIZED_SEASON2_SQL = NORMALIZED_MATCHES_SQL.replace("player_maps", "season2_maps")
NORMALIZED_BOTH_SEASONS_SQL = f"{NORMALIZED_MATCHES_SQL} UNION ALL {NORMALIZED_SEASON2_SQL}"


# Python's str.strip() characters, as a regular-expression class for DuckDB.
def py_strip_sql(expr: str) -> str:
    from matchlens.functions.expressions import PY_WHITESPACE

    cls = "[" + PY_WHITESPACE + "]"
    return f"regexp_replace({expr}, '^{cls}+|{cls}+$', '', 'g')"
