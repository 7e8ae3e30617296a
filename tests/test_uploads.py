"""Upload parsing against Python's csv module, and latest-delivery selection."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pytest

from matchlens.schema import INTEGER_COLUMNS, MATCH_COLUMN_NAMES
from matchlens.sources import tables, uploads

HEADER = ",".join(MATCH_COLUMN_NAMES)
TRUE_WORDS = {"true", "t", "yes", "1"}
FALSE_WORDS = {"false", "f", "no", "0"}


def brute_force(line: str):
    """Parse one data line with Python's csv module: (values, reason)."""
    rec = next(csv.reader(io.StringIO(line), strict=True))
    if len(rec) != len(MATCH_COLUMN_NAMES):
        return None, "cells"
    vals = {c: (v if v != "" else None) for c, v in zip(MATCH_COLUMN_NAMES, rec)}
    for c in INTEGER_COLUMNS:
        v = vals[c]
        if v is not None:
            if not re.fullmatch(r"-?[0-9]+", v) or not -2**31 <= int(v) < 2**31:
                return None, "integer"
            vals[c] = int(v)
    sb = vals["has_sb"]
    if sb is not None:
        if sb.lower() in TRUE_WORDS:
            vals["has_sb"] = True
        elif sb.lower() in FALSE_WORDS:
            vals["has_sb"] = False
        else:
            return None, "boolean"
    return vals, None


def line_of(**cells) -> str:
    base = {c: "" for c in MATCH_COLUMN_NAMES}
    base.update({"match_id": "U1", "team": "Alpha", "map": "Kelpwater", "map_number": "1",
                 "damage": "100", "has_sb": "TRUE"})
    base.update(cells)
    return ",".join(base[c] for c in MATCH_COLUMN_NAMES)


# Invented upload lines covering quoting, short records and bad values.
ODD_LINES = [
    line_of(),
    line_of(team='"Crimson  Harbor"', switches='"Aurel, Balm"', hero_bans='"Morrow,Balm"'),
    line_of(player='"say ""hi"""', switches='" A , B "'),
    line_of(switches="NA", starting_hero="None"),
    line_of(damage="12k"),
    line_of(damage="-5", healing="007", map_number="2147483647"),
    line_of(damage="2147483648"),
    line_of(damage="+5"),
    line_of(has_sb="yes"),
    line_of(has_sb="F"),
    line_of(has_sb="maybe"),
    ",".join(line_of().split(",")[:21]),
    line_of() + ",extra",
    line_of(team='"unterminated'),
    line_of(damage='""', map_number='""'),
    line_of(has_sb='""'),
    line_of(damage='"12\n"'),
]


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, loaded_at timestamp")


def test_parser_matches_csv_module(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0)
    rows = [("f1.csv", 1, HEADER, t0)] + [("f1.csv", i + 2, ln, t0) for i, ln in enumerate(ODD_LINES)]
    parsed = {r["line_no"]: r for r in uploads.parse_upload_lines(lines_frame(spark, rows)).collect()}
    assert 1 not in parsed
    for i, ln in enumerate(ODD_LINES):
        got = parsed[i + 2]
        try:
            want, reason = brute_force(ln)
        except csv.Error:
            want, reason = None, "cells"
        assert got["reason"] == reason, (ln, got["reason"], reason)
        if reason is None:
            for c in MATCH_COLUMN_NAMES:
                assert got[c] == want[c], (ln, c, got[c], want[c])


def test_a_carriage_return_is_part_of_the_last_cell(spark):
    lines = [line_of(has_sb="true") + "\r", line_of(has_sb='"true"') + "\r"]
    rows = [("f", i + 2, line, dt.datetime(2026, 3, 1)) for i, line in enumerate(lines)]
    got = uploads.parse_upload_lines(lines_frame(spark, rows)).orderBy("line_no").collect()
    assert [r["reason"] for r in got] == ["boolean", "cells"]


def test_quoted_empty_is_text(spark):
    t0 = dt.datetime(2026, 3, 1)
    r = uploads.parse_upload_lines(lines_frame(spark, [("f", 2, line_of(role='""'), t0)])).collect()[0]
    assert r["role"] == "" and r["switches"] is None


def test_latest_delivery_only(spark):
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 5)
    rows = [("f1", 1, HEADER.upper(), early), ("f1", 2, line_of(damage="1"), early),
            ("f1", 3, line_of(damage="x"), early),
            ("f1", 1, HEADER, late), ("f1", 2, line_of(damage="2"), late),
            ("f2", 1, HEADER, early), ("f2", 2, line_of(damage="3"), early)]
    df = lines_frame(spark, rows)
    got = sorted((r["file_name"], r["damage"]) for r in uploads.ingest_uploads(df).collect())
    assert got == [("f1", 2), ("f2", 3)]
    assert uploads.upload_quarantine(df).count() == 0


def test_ingest_matches_csv_module_on_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    lines = tables.upload_lines(spark, base)
    pdf = lines.toPandas()
    latest = pdf.groupby("file_name").loaded_at.transform("max")
    pdf = pdf[(pdf.loaded_at == latest) & (pdf.line_no != 1)]
    want_ok, want_bad = {}, {}
    for fn, ln, line in zip(pdf.file_name, pdf.line_no, pdf.line):
        try:
            vals, reason = brute_force(line)
        except csv.Error:
            vals, reason = None, "cells"
        if reason:
            want_bad[(fn, ln)] = reason
        else:
            want_ok[(fn, ln)] = vals
    got_bad = {(r.file_name, r.line_no): r.reason for r in uploads.upload_quarantine(lines).collect()}
    assert got_bad == want_bad
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in uploads.ingest_uploads(lines).collect()}
    assert set(got) == set(want_ok)
    for k, want in want_ok.items():
        assert {c: got[k][c] for c in MATCH_COLUMN_NAMES} == want
