"""Report jobs write every table and summarise what they wrote."""

from __future__ import annotations

import os
import tempfile

from matchlens.operators import teams
from matchlens.plans import reports
from matchlens.sources import tables


def test_sql_findings_report(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "sql")
    summary = {r["table"]: r["rows"] for r in reports.sql_findings_report(spark, base, out).collect()}
    assert len(summary) == 20
    assert summary["team_phase_win_rate"] == teams.team_phase_win_rate(tables.scan_matches(spark, base)).count()
    assert summary["top_players"] <= 10


def test_figure_data_report(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "figures")
    summary = {r["table"]: r for r in reports.figure_data_report(spark, base, out).collect()}
    assert {"team_phase_won_rate", "team_map_win_matrix", "top_banned_heroes", "top_used_heroes",
            "top_players_by_damage", "top_players_by_healing", "top_players_by_elim"} <= set(summary)
    grid = spark.read.parquet(summary["team_map_win_matrix"]["path"])
    played = spark.read.parquet(os.path.join(out, "matches")).where("team is not null and map is not null")
    assert grid.count() == played.select("team", "map").distinct().count()
