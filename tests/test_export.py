"""CSV export keeps every value through a write and read back."""

from __future__ import annotations

import csv
import os
import tempfile
from urllib.parse import unquote

from matchlens.operators import teams
from matchlens.plans import jobs
from matchlens.schema import MATCH_COLUMN_NAMES
from matchlens.sources.files import export_result, first_lines, read_matches_csv
from tests.builders import matches


def test_round_trip_keeps_awkward_names(spark):
    # Made-up team names with the awkward characters the export must keep.
    names = ["Crimson  Harbor", 'Quote "Q" Team', "Comma, Inc", "Séance Kōri", " padded ", "", None]
    df = matches(spark, *[{"team": t, "match_phase": p, "player": f"P{i}"}
                          for i, t in enumerate(names) for p in ("Regular Season ", None)])
    computed = teams.team_phase_win_rate(df)
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "rates")
    back = export_result(computed, out)
    assert sorted(back.collect(), key=str) == sorted(computed.collect(), key=str)
    assert back.where(back.team.isNull()).count() == 2


def test_read_matches_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(MATCH_COLUMN_NAMES)
    row1 = ["M1", "T0", "T1", "Regular Season", "Map", "Hold", "", "600", "P1", "DPS", "A", "None",
            "1", "", "Win", "1", "R", "1", "2", "3", "4", "5", "6", "yes"]
    row2 = list(row1)
    row2[11] = '"A, B"'
    row2[23] = "TRUE"
    with open(os.path.join(folder, "m.csv"), "w") as fh:
        fh.write("\n".join([header, ",".join(row1), ",".join(row2)]) + "\n")
    got = read_matches_csv(spark, folder).matches.orderBy("switches").collect()
    assert [r["switches"] for r in got] == ["A, B", "None"]
    assert [r["has_sb"] for r in got] == [True, True]
    assert got[0]["round"] is None and got[0]["map_duration"] == 600


def test_csv_columns_are_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    cells = {n: "" for n in MATCH_COLUMN_NAMES} | {"match_id": "M1", "team": " A ", "opp_team": '"B, ""b"""', "damage": "7"}

    def write(name: str, columns: list[str]) -> None:
        with open(os.path.join(folder, name), "w") as out:
            out.write(",".join(columns) + "\n" + ",".join(cells.get(c, "more") for c in columns) + "\n")

    write("plain.csv", MATCH_COLUMN_NAMES)
    write("reversed.csv", ["note", *reversed(MATCH_COLUMN_NAMES)])
    write("short.csv", [n for n in MATCH_COLUMN_NAMES if n != "result"])
    loaded = read_matches_csv(spark, folder)
    got = loaded.matches.collect()
    assert len(got) == 2 and got[0] == got[1]
    assert (got[0]["team"], got[0]["opp_team"], got[0]["damage"], got[0]["result"]) == (" A ", 'B, "b"', 7, None)
    assert [r["file"].rpartition("/")[2] for r in loaded.refused.collect()] == ["short.csv"]


def test_wide_files_and_rows_cut_short(spark):
    """A complete file may have any number of further columns; rows without all cells are reported, not padded."""
    folder = tempfile.mkdtemp(prefix="csv-")
    values = {"match_id": "M1", "team": "A, B", "result": "Win", "damage": "7", "has_sb": "yes"}
    names = [*(f"more_{i}" for i in range(80)), *MATCH_COLUMN_NAMES, "last, one"]
    with open(os.path.join(folder, "wide file.csv"), "w") as fh:
        out = csv.writer(fh)
        out.writerow(names)
        out.writerow([values.get(n, "") for n in names])
        fh.write("cut,short\n")
    with open(os.path.join(folder, "narrow.csv"), "w") as fh:
        out = csv.writer(fh)
        out.writerow(MATCH_COLUMN_NAMES)
        out.writerow([values.get(n, "") for n in MATCH_COLUMN_NAMES])
        out.writerow([values.get(n, "") for n in MATCH_COLUMN_NAMES[:-2]])
    for multi_line in (False, True):
        loaded = read_matches_csv(spark, folder, multi_line=multi_line)
        rows = loaded.matches.collect()
        assert [(r["match_id"], r["team"], r["damage"], r["has_sb"], r["map"]) for r in rows] == [("M1", "A, B", 7, True, None)] * 2
        assert loaded.refused.count() == 0
        cut = {unquote(r["file"]).rpartition("/")[2]: r["row"].strip() for r in loaded.incomplete.collect()}
        assert cut["wide file.csv"] == "cut,short" and cut["narrow.csv"].startswith("M1,")
        assert loaded.matches.where("damage > 0").select("team").count() == 2


def test_folder_without_complete_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "other.csv"), "w") as fh:
        fh.write("a,b\n1,2\n")
    loaded = read_matches_csv(spark, folder)
    assert (loaded.matches.count(), loaded.refused.count(), loaded.incomplete.count()) == (0, 1, 0)


def test_jobs_of_a_csv_load_do_not_grow_with_its_files(spark, capsys):
    cells = {n: "" for n in MATCH_COLUMN_NAMES} | {"match_id": "M1", "damage": "7"}
    line = ",".join(cells[n] for n in MATCH_COLUMN_NAMES)

    def jobs_of_load(files: int) -> int:
        folder = tempfile.mkdtemp(prefix="csv-")
        for i in range(files):
            with open(os.path.join(folder, f"{i}.csv"), "w") as out:
                out.write("\n".join([",".join(MATCH_COLUMN_NAMES), line, "M2,cut short" if i == 0 else line]) + "\n")
        group = f"load {files} files"
        spark.sparkContext.setJobGroup(group, group)
        try:
            assert jobs.load_match_csv(spark, folder).count() == 2 * files - 1
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    # Partitions too small for two files, so that each file is read by its own task.
    packed = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        few, many = jobs_of_load(2), jobs_of_load(24)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", packed)
    assert many <= few
    assert capsys.readouterr().out.count("M2,cut short") == 2


def test_first_lines_are_found_without_sorting_the_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for i in range(20):
        with open(os.path.join(folder, f"{i}.csv"), "w") as out:
            out.write(f"z{i}\n" + "a\n" * (i * 50))
    found = first_lines(spark, folder)
    assert sorted((r["file"].rpartition("/")[2], r["line"]) for r in found.collect()) == sorted((f"{i}.csv", f"z{i}") for i in range(20))
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
