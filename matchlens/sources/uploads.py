"""Parsing raw scoreboard uploads into the typed match table.

Each upload line is one CSV record in the 24 match-table columns: comma
separated, cells optionally in double quotes with ``""`` for a quote.  Lines
are parsed with two JVM regular expressions per line (one checks the record
structure, one extracts the cells), then validated and cast with native
expressions, so parsing runs inside whole-stage code generation on every
executor.  Line 1 of each file is its header.  A file delivered more than
once is taken from its latest delivery only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.schema import INTEGER_COLUMNS, MATCH_COLUMNS, MATCH_COLUMN_NAMES

# A quoted cell ("" stands for one quote) and a plain cell (empty, or not
# starting with a quote), written in unrolled form so the JVM regex engine
# never backtracks.
_QUOTED = r'"[^"]*(?:""[^"]*)*"'
_PLAIN = r'(?:[^,"][^,]*)?'
_CELL = f"(?:{_QUOTED}|{_PLAIN})"
# A whole line that is a well-formed record of one or more cells.
RECORD_PATTERN = rf"\A{_CELL}(?:,{_CELL})*\z"
# One cell with its leading comma, applied to ',' + line of a well-formed record.
CELL_PATTERN = f",({_QUOTED}|[^,]*)"

# Spellings accepted for has_sb, compared ignoring letter case.
TRUE_TOKENS = ["true", "t", "yes", "1"]
FALSE_TOKENS = ["false", "f", "no", "0"]

INTEGER_PATTERN = r"\A-?[0-9]+\z"
UPLOAD_KEY = ["file_name", "line_no"]


def record_cells(line: Column) -> Column:
    """The raw cells of a CSV line (quotes still on), or NULL if the line is not well formed."""
    return F.when(line.rlike(RECORD_PATTERN),
                  F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1))


def cell_value(raw: Column) -> Column:
    """Text of one raw cell: an empty unquoted cell is NULL, quotes are removed and
    doubled quotes undone; nothing is trimmed."""
    inner = F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return (F.when(raw == "", F.lit(None).cast("string"))
            .when(raw.startswith('"'), inner)
            .otherwise(raw))


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """The data lines with their parsed records, as :func:`parse_records` gives them; header lines are dropped."""
    return parse_records(lines.where(F.col("line_no") != 1))


def parse_records(lines: DataFrame) -> DataFrame:
    """Add the parsed record to each line.

    Output: file_name, line_no, line, loaded_at, the 24 typed columns and
    ``reason``: NULL for a line that converts, else 'cells' (not exactly 24
    well-formed cells), 'integer' (an integer cell that is not an optional
    minus sign and digits within 32 bits) or 'boolean' (an unknown has_sb).
    In those columns an empty cell is NULL, quoted or not.
    """
    keys = ["file_name", "line_no", "line", "loaded_at"]
    width = len(MATCH_COLUMNS)
    # Parsed values come out of generators: Catalyst pushes filters and
    # merges projections by copying expressions, which would repeat the
    # regular-expression work for every predicate and column reading it; a
    # generator's output is computed once per line.
    raw = lines.select(*keys, F.explode(F.array(record_cells(F.col("line")))).alias("_raw"))
    texts = raw.select(*keys, F.explode(F.array(F.struct(
        (F.col("_raw").isNotNull() & (F.size("_raw") == width)).alias("_shape"),
        *[cell_value(F.get(F.col("_raw"), i)).alias(n) for i, n in enumerate(MATCH_COLUMN_NAMES)]
    ))).alias("_t"))
    at = {n: F.col(f"_t.{n}") for n in MATCH_COLUMN_NAMES}
    ints_ok = F.lit(True)
    for c in INTEGER_COLUMNS:
        v = at[c]
        ints_ok = ints_ok & (v.isNull() | (v == "") | (v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull()))
    sb = F.lower(at["has_sb"])
    bool_ok = sb.isNull() | sb.isin("", *TRUE_TOKENS, *FALSE_TOKENS)
    reason = (F.when(~F.col("_t._shape"), F.lit("cells"))
              .when(~ints_ok, F.lit("integer"))
              .when(~bool_ok, F.lit("boolean")))
    typed = []
    for name, _ in MATCH_COLUMNS:
        c = at[name]
        if name in INTEGER_COLUMNS:
            c = c.try_cast("int")
        elif name == "has_sb":
            c = F.when(sb.isin(TRUE_TOKENS), F.lit(True)).when(sb.isin(FALSE_TOKENS), F.lit(False))
        typed.append(c.alias(name))
    checked = texts.select(*keys, F.explode(F.array(F.struct(*typed, reason.alias("reason")))).alias("_r"))
    return checked.select(*keys, *[
        F.when(F.col("_r.reason").isNull(), F.col(f"_r.{n}")).alias(n) for n in MATCH_COLUMN_NAMES],
        F.col("_r.reason").alias("reason"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest delivery (largest loaded_at).

    The latest load time per file is a small partial aggregate joined back
    on (file_name, loaded_at); adaptive execution broadcasts it when small
    and splits a skewed file's partition otherwise.
    """
    latest = lines.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    return lines.join(latest, ["file_name", "loaded_at"], "left_semi")


def ingest_uploads(lines: DataFrame) -> DataFrame:
    """Valid data lines of each file's latest delivery as typed match rows,
    with ``file_name`` and ``line_no`` of the source line."""
    parsed = parse_upload_lines(latest_deliveries(lines))
    return parsed.where(F.col("reason").isNull()).select(*UPLOAD_KEY, *MATCH_COLUMN_NAMES)


def upload_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines of each file's latest delivery that cannot become match rows, with the reason."""
    parsed = parse_upload_lines(latest_deliveries(lines))
    return parsed.where(F.col("reason").isNotNull()).select(*UPLOAD_KEY, "reason", "line")
