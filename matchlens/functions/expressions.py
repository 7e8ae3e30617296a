"""Reusable Column expressions.

All of them are built from Spark's native functions so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: the code points for which
# str.isspace() is true.  Built from Python's own definition so that stripping
# on Spark matches pandas' .str.strip() exactly.
PY_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_win(result: str | Column = "result") -> Column:
    """True where the result is exactly the text 'Win' (NULL stays NULL)."""
    return col(result) == F.lit("Win")


def map_key_present() -> Column:
    """True where both fields of the map key (match_id, map_number) are set."""
    return F.col("match_id").isNotNull() & F.col("map_number").isNotNull()


def win_share(result: str | Column = "result") -> Column:
    """Rows whose result is exactly 'Win' over all rows of the group.

    NULL and any other result count in the denominator only, so the share is
    never inflated by missing results.  A count over a count is DOUBLE.
    """
    return F.count_if(is_win(result)) / F.count(F.lit(1))


def exact_rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, halves away from zero.

    Computed in integer arithmetic from the two counts so that no binary
    floating-point or intermediate decimal rounding can move a half.  Returns
    BIGINT for 0 places, DOUBLE otherwise, and NULL when the denominator is 0
    or NULL.
    """
    f = 10 ** places
    s = numerator.cast("long")
    n = F.nullif(denominator.cast("long"), F.lit(0))
    q = F.call_function("div", F.lit(2 * f) * F.abs(s) + n, F.lit(2) * n)
    signed = F.when(s < 0, -q).otherwise(q)
    return signed if places == 0 else signed.cast("double") / F.lit(float(f))


def exact_rounded_mean(c: str | Column, places: int) -> Column:
    """Aggregate: the exact mean of the non-NULL values of an integer column,
    rounded to ``places`` decimals with halves away from zero."""
    return exact_rounded_ratio(F.sum(col(c)), F.count(col(c)), places)


def pieces(c: str | Column, separator: str) -> Column:
    """Split a text cell on a literal separator, keeping empty pieces.

    The separator is matched literally (Spark's split takes a regular
    expression, so it is escaped).  A NULL cell gives NULL.
    """
    return F.split(col(c), re.escape(separator), -1)


def py_strip(c: str | Column) -> Column:
    """Remove leading and trailing white space exactly as Python's str.strip().

    Spark's trim with an explicit character set strips any of those
    characters from both ends, without a regular expression.
    """
    return F.trim(col(c), F.lit(PY_WHITESPACE))


def sorted_join(values: Column, separator: str) -> Column:
    """Join an array of strings in ascending binary order; NULL when empty or NULL."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), separator))
