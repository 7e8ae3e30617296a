"""Streaming jobs: equal to the batch answers, and restartable without double counting."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlens.sources import tables, uploads
from matchlens.streaming import uploads as st


def _ingested_team_tally(lines):
    rows = uploads.ingest_uploads(lines)
    return {r["team"]: (r["rows"], r["win_rows"]) for r in rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("result") == "Win").alias("win_rows")).collect()}


def _split_source(spark, base, parts):
    """Copy the upload lines into ``parts`` Parquet files, the lines of each delivery dealt over all of them."""
    folder = tempfile.mkdtemp(prefix="uploads-")
    files = [os.path.join(folder, f"part{i}") for i in range(parts)]
    for i, path in enumerate(files):
        tables.upload_lines(spark, base).where(F.pmod("line_no", F.lit(parts)) == i).coalesce(1).write.parquet(path)
    return files


def _stage(spark, files, upto, target):
    """Expose the first ``upto`` parts in the stream folder ``target``."""
    for i in range(upto):
        dst = os.path.join(target, f"part{i}.parquet")
        if not os.path.exists(dst):
            src = [f for f in os.listdir(files[i]) if f.endswith(".parquet")][0]
            os.link(os.path.join(files[i], src), dst)


@pytest.fixture(scope="module")
def small_base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_team_tally_equals_batch(spark, small_base):
    state = tempfile.mkdtemp(prefix="stream-")
    got = st.stream_team_win_rows(spark, tables.table_path(small_base, "scoreboard_csv"), state)
    want = _ingested_team_tally(tables.upload_lines(spark, small_base))
    assert {r["team"]: (r["rows"], r["win_rows"]) for r in got.collect()} == want


def test_upsert_equals_ingest(spark, small_base):
    state = tempfile.mkdtemp(prefix="stream-")
    got = st.upload_stream_upsert(spark, tables.table_path(small_base, "scoreboard_csv"), state)
    want = uploads.ingest_uploads(tables.upload_lines(spark, small_base))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("job", [st.upload_daily_volume, st.stream_team_win_rows, st.upload_stream_upsert])
def test_restart_gives_same_result(spark, small_base, job):
    files = _split_source(spark, small_base, 4)
    source = tempfile.mkdtemp(prefix="incoming-")
    state = tempfile.mkdtemp(prefix="stream-")
    # First run sees half of the files, then stops.
    _stage(spark, files, 2, source)
    first = job(spark, source, state, max_files_per_trigger=1).collect()
    # More files arrive; the restarted stream resumes from its checkpoint.
    _stage(spark, files, 4, source)
    resumed = job(spark, source, state, max_files_per_trigger=1)
    in_one_go = job(spark, tables.table_path(small_base, "scoreboard_csv"), tempfile.mkdtemp(prefix="stream-"))
    assert first != resumed.collect()
    assert resumed.exceptAll(in_one_go).count() == 0 and in_one_go.exceptAll(resumed).count() == 0


def test_batch_repeated_after_a_failure_counts_once(spark, small_base):
    """A run that ends after writing a batch but before noting its end does that batch again."""
    source, state = tables.table_path(small_base, "scoreboard_csv"), tempfile.mkdtemp(prefix="stream-")
    before = st.upload_daily_volume(spark, source, state).collect()
    commits = os.path.join(state, "checkpoint", "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    assert sorted(st.upload_daily_volume(spark, source, state).collect()) == sorted(before)


def test_rejected_lines_are_quarantined(spark, small_base):
    state = tempfile.mkdtemp(prefix="stream-")
    st.upload_stream_upsert(spark, tables.table_path(small_base, "scoreboard_csv"), state)
    parsed = uploads.parse_upload_lines(tables.upload_lines(spark, small_base)).where("reason is not null")
    want = parsed.select("file_name", "line_no", "loaded_at", "reason", "line")
    got = st.quarantined_lines(spark, state)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_no_uploads_yet(spark):
    source = tempfile.mkdtemp(prefix="incoming-")
    for job in (st.upload_daily_volume, st.stream_team_win_rows, st.upload_stream_upsert):
        assert job(spark, source, tempfile.mkdtemp(prefix="stream-")).count() == 0


def test_daily_volume_counts(spark):
    import datetime as dt

    d1, d1b, d2 = dt.datetime(2026, 3, 1, 1), dt.datetime(2026, 3, 1, 23, 59), dt.datetime(2026, 3, 2, 0, 1)
    good = "U1" + "," * 23
    rows = [("a", 1, "h", d1), ("a", 2, good, d1), ("a", 3, "short", d1),
            ("b", 1, "h", d1b),
            ("a", 1, "h", d2), ("a", 2, good, d2), ("a", 3, "short", d2)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, loaded_at timestamp")
    got = {str(r["day"]): (r["deliveries"], r["data_lines"], r["bad_lines"], r["repeat_deliveries"])
           for r in st.daily_volume(st.judged_lines(lines)).collect()}
    assert got == {"2026-03-01": (2, 2, 1, 0), "2026-03-02": (1, 2, 1, 1)}
