"""Approximate statistics: distinct players per hero, damage quantiles, heavy hitters.

Each uses a mergeable summary that Spark combines map-side, so the work per
group stays bounded however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_players_per_hero(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per starting hero (HyperLogLog++, relative error ``rsd``)."""
    rows = df.where(F.col("starting_hero").isNotNull() & F.col("player").isNotNull()
                    & (F.col("starting_hero") != "None"))
    return rows.groupBy("starting_hero").agg(
        F.approx_count_distinct("player", rsd).cast("long").alias("players"))


def damage_quantiles_by_role(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of damage per role.

    Greenwald-Khanna summaries with rank error about 1/``accuracy`` of each
    group's rows; ``rows`` is exact.
    """
    rows = df.where(F.col("damage").isNotNull())
    q = F.percentile_approx("damage", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("role").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("role", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_hero_usage_heavy_hitters(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Heroes on at least ``share`` of all rows, with their row counts.

    Pieces per row are those of ``top_used_heroes``: start and switches
    joined by a comma, split on single commas, stripped, '' and 'None'
    dropped, each piece once per row.  Counts are per-hero partial
    aggregates merged after the shuffle, which is exact and costs no more
    than a sketch because the hero vocabulary is small; the threshold is
    taken against the exact row count, a scalar subquery.
    """
    from matchlens.operators.heroes import stripped_hero_pieces

    heroes = F.array_distinct(stripped_hero_pieces(""))
    counts = (df.select(F.explode(heroes).alias("hero"))
              .groupBy("hero").agg(F.count(F.lit(1)).alias("rows_estimate")))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total)
