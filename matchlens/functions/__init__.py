"""Column expressions shared by the analyses: win shares, exact rounding,
list-cell tokenising, white-space stripping and missing-value markers."""

from matchlens.functions.expressions import (
    PY_WHITESPACE,
    exact_rounded_mean,
    exact_rounded_ratio,
    is_win,
    pieces,
    py_strip,
    sorted_join,
    win_share,
)
