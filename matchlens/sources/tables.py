"""Scans of the stored tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.schema import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a stored table lazily; filters and projections reach the Parquet reader."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def scan_matches(spark: SparkSession, base: str) -> DataFrame:
    """The match table."""
    return read_table(spark, base, "player_maps")


def hero_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The hero catalog: ``hero``, ``role``."""
    return read_table(spark, base, "hero_list")


def map_pool(spark: SparkSession, base: str) -> DataFrame:
    """The map pool: ``map``, ``map_type``."""
    return read_table(spark, base, "map_pool")


def cohort_teams(spark: SparkSession, base: str, cohort: str) -> DataFrame:
    """The teams of one named cohort, one row per team."""
    from pyspark.sql import functions as F

    return (read_table(spark, base, "cohort_teams")
            .where(F.col("cohort") == F.lit(cohort))
            .select("team").distinct())


def upload_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw upload lines."""
    return read_table(spark, base, "scoreboard_csv")


def catalog_from_names(spark: SparkSession, heroes: list[str], roles: list[str] | None = None) -> DataFrame:
    """A hero catalog from a literal list of names (and optionally their roles).

    The list is a small, fixed dimension; it becomes a one-row relation
    exploded into rows, so it can be joined like the stored catalog.
    """
    from pyspark.sql import functions as F

    if roles is not None and len(roles) != len(heroes):
        raise ValueError("heroes and roles must have the same length")
    pairs = [F.struct(F.lit(h).alias("hero"), F.lit(roles[i] if roles else None).cast("string").alias("role"))
             for i, h in enumerate(heroes)]
    return spark.range(1).select(F.explode(F.array(*pairs)).alias("c")).select("c.hero", "c.role")
