"""Data-quality analyses of the match table: NULL profile and repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators._sql import NORMALIZED_MATCHES_SQL
from matchlens.schema import MATCH_COLUMN_NAMES
from matchlens.session import shuffle_partitions


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: total rows, NULL rows and distinct non-NULL values (exact).

    One scan unpivots the columns, as text, into (column, value) pairs
    that are counted per pair with map-side combining; NULL is one value of
    its own there.  Rows, NULLs and distinct values of each column then
    follow from those counts, so the table is read once and no 24 separate
    distinct aggregates are planned (Spark would expand each row 24 times
    for them).  Integer and boolean values print injectively, so text
    equality equals value equality.
    """
    # Pairs are keyed by column position, cheaper to hash and shuffle than the name.
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.col(f"`{c}`").cast("string").alias("value"))
        for i, c in enumerate(df.columns)])).alias("p")).select("p.pos", "p.value")
    counted = pairs.groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = counted.groupBy("pos").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_values"))
    # Every column of the table has a row, also when the table is empty.
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "pos int, column_name string")
    return (names.join(per_column, "pos", "left")
            .select("column_name",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_values FROM player_maps"
    for c in MATCH_COLUMN_NAMES)


def _by_match(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """All rows, each match's in one partition, and the columns to group equal rows by.

    Rows of a match are alike, so they take little room in the shuffle if they stay together, and no
    task has to hold the distinct rows of a whole input split. Rows without a match are spread by all their columns.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    match = F.when(F.col("match_id").isNull(), F.xxhash64(*cols)).otherwise(F.xxhash64("match_id"))
    return df.withColumn("_match", match).repartition(shuffle_partitions(df.sparkSession), "_match"), [F.col("_match"), *cols]


def repeated_rows_report(df: DataFrame) -> DataFrame:
    """Rows entered more than once, identical in every column, with their number of copies.

    Grouping on all columns treats NULL as equal to NULL.
    """
    rows, cols = _by_match(df)
    return (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("match_id", "map_number", "player", "team", "result", "copies"))


REPEATED_ROWS_REPORT_SQL = """
SELECT match_id, map_number, player, team, result, copies FROM (
  SELECT *, COUNT(*) AS copies FROM player_maps GROUP BY ALL) WHERE copies > 1
"""


def deduplicate_matches(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows differing only in case or spaces stay separate."""
    rows, _ = _by_match(df)
    return rows.distinct().drop("_match")


DEDUPLICATE_MATCH_TABLE_SQL = "SELECT DISTINCT * FROM player_maps"

# The match table with pandas' missing markers turned into NULL.
NORMALIZE_MISSING_MARKERS_SQL = NORMALIZED_MATCHES_SQL
