"""CSV files: reading a match CSV and writing a result set as CSV."""

from __future__ import annotations

import csv
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.schema import MATCH_COLUMN_NAMES, MATCH_SCHEMA

# Options for reading match CSV files: quotes doubled, no trimming, an empty
# cell is NULL.
MATCH_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}

# Options that make a CSV round trip exact: as above, with NULL written as
# \N so that it stays apart from empty text, which is written as "".
ROUND_TRIP_CSV_OPTIONS = {**MATCH_CSV_OPTIONS, "nullValue": "\\N"}


class LoadedMatches(NamedTuple):
    """What a load of match CSV files gives.

    ``matches`` holds the typed rows, ``refused`` the ``file`` names of files whose header lacks a match
    column, and ``incomplete`` the ``file`` and text (``row``) of rows without a cell for every column.
    """

    matches: DataFrame
    refused: DataFrame
    incomplete: DataFrame


def read_matches_csv(spark: SparkSession, path: str, multi_line: bool = False) -> LoadedMatches:
    """Load match CSV files with a header into the typed match table.

    Columns are found by the names in each file's header, so files may order
    them differently and have any number of further ones. A file whose header
    lacks one of the 24 columns is refused whole. Rows with fewer or more cells
    than their header are set aside, not padded. Empty cells are NULL, quoted
    or not. Booleans written 'yes' or 't' are understood, and a bad integer
    fails the load instead of silently becoming NULL. Cells with line breaks
    need ``multi_line``, which makes each file a single task.

    Files with the same header are read together, with the schema it gives.
    """
    file = F.col("_metadata.file_path").alias("file")
    headers = first_lines(spark, path)
    matches = spark.createDataFrame([], ", ".join(f"{name} string" for name in MATCH_COLUMN_NAMES))
    incomplete = spark.createDataFrame([], "file string, row string")
    refused = []
    for header, files in headers.groupBy("line").agg(F.collect_list("file")).collect():
        names = next(csv.reader([header]), [])
        if not set(MATCH_COLUMN_NAMES) <= set(names):
            refused += [(name,) for name in files]
            continue
        cells = [f"cell_{i}" for i in range(len(names))]
        options = {**MATCH_CSV_OPTIONS, "mode": "PERMISSIVE", "multiLine": str(multi_line).lower(),
                   "columnNameOfCorruptRecord": "row", "columnPruning": "false"}
        rows = (spark.read.options(**options).schema(", ".join(f"{name} string" for name in [*cells, "row"]))
                .csv([unquote(name) for name in files]))
        found = {name: F.col(cells[names.index(name)]) for name in MATCH_COLUMN_NAMES}
        matches = matches.unionByName(rows.where("row is null").select(
            *(F.when(cell != "", cell).alias(name) for name, cell in found.items())))
        # A row is never shorter than its cell; Spark only gives the text of bad rows to queries that also read a cell.
        is_bad = F.length("row") >= F.coalesce(F.length(cells[0]), F.lit(0))
        incomplete = incomplete.unionByName(rows.where(is_bad).select(file, "row"))
    return LoadedMatches(conform_matches(matches), spark.createDataFrame(refused, "file string"), incomplete)


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first line of each text file: one row per ``file`` with its ``line``.

    Lines are numbered in reading order and only the numbers are aggregated. Spark would sort the lines
    themselves to aggregate them, and lose their order once the sort no longer fits in memory.
    """
    lines = (spark.read.text(path).where("_metadata.file_block_start = 0")
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("number")))
    first = lines.groupBy("file").agg(F.min("number").alias("number"))
    return lines.join(F.broadcast(first), ["file", "number"]).select("file", "line")


def conform_matches(raw: DataFrame) -> DataFrame:
    """Select the 24 match columns by name and cast each to its type."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MATCH_SCHEMA.fields])


def write_csv(result: DataFrame, path: str) -> None:
    """Write a result set as a CSV folder with a header line."""
    result.write.options(**ROUND_TRIP_CSV_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with the given types."""
    return spark.read.options(**ROUND_TRIP_CSV_OPTIONS).schema(schema).csv(path)


def export_result(result: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Hand a result on as files and return it as read back from them."""
    spark = result.sparkSession
    if fmt == "csv":
        write_csv(result, path)
        return read_csv(spark, path, result.schema)
    result.write.format(fmt).mode("errorifexists").save(path)
    return spark.read.format(fmt).schema(result.schema).load(path)
