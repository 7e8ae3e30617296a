"""Plan shape: native expressions only, no single-partition ranking, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from matchlens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_extremes_need_no_window(spark, base):
    assert "Window" not in plan_text(jobs.longest_shortest_maps(spark, base))


def test_scans_read_only_needed_columns(spark, base):
    text = plan_text(jobs.cohort_matchups(spark, base))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "player" in line]
    assert schemas and all("damage" not in line for line in schemas)
    text = plan_text(jobs.team_phase_win_rate(spark, base))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("switches" not in line for line in read)


def test_upload_cells_extracted_once(spark, base):
    text = plan_text(jobs.upload_quarantine(spark, base))
    assert text.count("regexp_extract_all") == 1


def test_planning_uploads_runs_no_job(spark, base):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "build the query only")
    try:
        jobs.upload_quarantine(spark, base)
        # Reading a table's schema from its footer is the only job allowed.
        stages = [s for j in tracker.getJobIdsForGroup("planning") for s in tracker.getJobInfo(j).stageIds]
        assert all(tracker.getStageInfo(s).numTasks == 1 for s in stages if tracker.getStageInfo(s))
        assert len(stages) <= 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_column_profile_reads_the_table_once(spark, data_dir):
    from matchlens.operators import quality
    from matchlens.sources import tables

    text = plan_text(quality.column_null_profile(tables.scan_matches(spark, os.path.join(data_dir, "sf0.001"))))
    assert text.count("player_maps.parquet") == 1
