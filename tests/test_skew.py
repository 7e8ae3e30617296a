"""One team holding a third of all rows: results stay exact and aggregation stays partial."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlens.operators import heroes, teams
from tests.compare import TABLES
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def skewed_base(spark, data_dir):
    """The sf0.01 tables with the largest team's rows repeated until it holds a third of all rows."""
    src = os.path.join(data_dir, "sf0.01")
    df = spark.read.parquet(os.path.join(src, "player_maps.parquet"))
    top = df.groupBy("team").count().orderBy(F.desc("count")).first()["team"]
    hot = df.where(F.col("team") == top)
    copies = max(1, int(df.count() / 2 / hot.count()))
    extra = hot.select("*", F.explode(F.array_repeat(F.lit(0), copies - 1)).alias("_copy")).drop("_copy")
    skewed = df.unionByName(extra)
    out = tempfile.mkdtemp(prefix="skewed-")
    skewed.write.parquet(os.path.join(out, "player_maps.parquet"))
    for t in [name for name in TABLES if name != "player_maps"]:
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


def test_team_aggregates_combine_before_shuffle(spark, skewed_base):
    from matchlens.sources import tables

    df = tables.scan_matches(spark, skewed_base)
    for result in (teams.team_phase_win_rate(df), teams.team_map_pool_gaps(df, tables.map_pool(spark, skewed_base)),
                   heroes.player_versatility(df)):
        text = plan_text(result)
        assert "partial_" in text and "hashpartitioning(" in text


@pytest.fixture(scope="module")
def keyless_base(spark, data_dir):
    """The sf0.01 tables plus copies of rows with a NULL match_id, a third of all rows."""
    src = os.path.join(data_dir, "sf0.01")
    df = spark.read.parquet(os.path.join(src, "player_maps.parquet"))
    extra = df.limit(df.count() // 2).withColumn("match_id", F.lit(None).cast("string"))
    out = tempfile.mkdtemp(prefix="keyless-")
    df.unionByName(extra).write.parquet(os.path.join(out, "player_maps.parquet"))
    for t in [name for name in TABLES if name != "player_maps"]:
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(out, f"{t}.parquet"))
    return out
