"""Whole-cell missing-value markers.

These are the texts that pandas' CSV reader treats as missing by default
(``na_values``); the figure computations read their input through that loader,
so the same cells must be NULL before they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# pandas' default missing-value markers, compared exactly and untrimmed.
PANDAS_NA_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def normalize_missing(df: DataFrame, markers: list[str] | None = None) -> DataFrame:
    """Turn whole-cell missing markers in every string column into NULL.

    One output row per input row; integer and boolean columns are unchanged,
    and the column order and types are kept.
    """
    tokens = PANDAS_NA_MARKERS if markers is None else list(markers)
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(~c.isin(tokens), c)
        out.append(c.alias(field.name))
    return df.select(*out)
