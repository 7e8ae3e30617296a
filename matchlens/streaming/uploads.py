"""Restartable streaming jobs over raw scoreboard uploads.

Upload lines arrive as files in a folder. Each job parses new lines once and appends what it
needs of them to a Parquet table below its state folder, through Spark's own file sink: after a
stop at any point, the checkpoint and the sink's record of finished batches make sure that
every line is in the table exactly once. The answers are aggregations of that table, so files
delivered again, late or out of order are treated as in the batch jobs.

Layout of a job's state folder::

    <state>/checkpoint/   Structured Streaming's progress
    <state>/lines/        the parsed lines; read this folder with Spark only
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.schema import MATCH_COLUMN_NAMES, UPLOAD_SCHEMA
from matchlens.session import is_directory
from matchlens.sources.uploads import UPLOAD_KEY, parse_records, parse_upload_lines


def upload_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the upload lines stored at ``path``.

    ``path`` is a folder of Parquet files (new files are picked up as they
    appear) or a single Parquet file, which is then read from its folder
    with a file-name filter.
    """
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def append_lines(parsed: DataFrame, state: str, partition_by: str | None = None) -> DataFrame:
    """Append the stream's new lines to the job's table, until all input there is now has been read.

    Returns the whole table, lines of earlier runs included.
    """
    writer = parsed.writeStream.format("parquet").option("checkpointLocation", f"{state}/checkpoint")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.trigger(availableNow=True).start(f"{state}/lines").awaitTermination()
    return parsed.sparkSession.read.schema(parsed.schema).parquet(f"{state}/lines")


def _utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------- daily volume


def judged_lines(lines: DataFrame) -> DataFrame:
    """Per upload line its delivery, whether it is a data line and whether it is one that fails to parse."""
    is_data = F.coalesce(F.col("line_no") != 1, F.lit(False))
    return parse_records(lines).select("file_name", "loaded_at", is_data.alias("is_data"),
                                       (is_data & F.col("reason").isNotNull()).alias("is_bad"))


def daily_volume(judged: DataFrame) -> DataFrame:
    """Per UTC day of loading: deliveries, data lines, bad lines and repeated deliveries.

    A delivery is one (file_name, loaded_at); it is a repeat when the same
    file was delivered at an earlier time.
    """
    deliveries = judged.groupBy("file_name", "loaded_at").agg(
        F.count_if("is_data").alias("data_lines"), F.count_if("is_bad").alias("bad_lines"))
    first = F.min("loaded_at").over(Window.partitionBy("file_name"))
    flagged = deliveries.withColumn("repeat", F.col("loaded_at") > first)
    return (flagged.groupBy(_utc_day(F.col("loaded_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.sum("data_lines").alias("data_lines"),
                 F.sum("bad_lines").alias("bad_lines"),
                 F.count_if("repeat").alias("repeat_deliveries")))


def upload_daily_volume(spark: SparkSession, source: str, state: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the uploads at ``source`` and return the daily volume over everything seen."""
    return daily_volume(append_lines(judged_lines(upload_stream(spark, source, max_files_per_trigger)), state))


# ---------------------------------------------------------------- team tally


def team_lines(lines: DataFrame) -> DataFrame:
    """Per valid data line its delivery, team and whether it is a win."""
    won = F.coalesce(F.col("result") == "Win", F.lit(False))
    return parse_upload_lines(lines).where(F.col("reason").isNull()).select("file_name", "loaded_at", "team", won.alias("won"))


def team_tally(valid: DataFrame) -> DataFrame:
    """Rows and winning rows per team, each file counted once in its first delivery.

    Lines are counted per delivery and team before deliveries are compared, so
    one large team or file is never gathered in one place.
    """
    counted = valid.groupBy("file_name", "loaded_at", "team").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("won").alias("win_rows"))
    first = F.min("loaded_at").over(Window.partitionBy("file_name"))
    kept = counted.withColumn("first", first).where("loaded_at = first")
    return (kept.groupBy("team")
            .agg(F.sum("rows").alias("rows"), F.sum("win_rows").alias("win_rows"))
            .withColumn("win_rate", F.col("win_rows") / F.col("rows")))


def stream_team_win_rows(spark: SparkSession, source: str, state: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the uploads at ``source`` and return the per-team tally over everything seen."""
    return team_tally(append_lines(team_lines(upload_stream(spark, source, max_files_per_trigger)), state))


# ---------------------------------------------------------------- upserts


def sorted_out_lines(lines: DataFrame) -> DataFrame:
    """Every parsed data line, marked ``rejected`` if it cannot become a match row.

    The raw text is kept for rejected lines alone.
    """
    rejected = F.col("reason").isNotNull()
    return parse_upload_lines(lines).select(*UPLOAD_KEY, "loaded_at", *MATCH_COLUMN_NAMES, "reason",
                                            F.when(rejected, F.col("line")).alias("line"), rejected.alias("rejected"))


def current_matches(parsed: DataFrame) -> DataFrame:
    """The match table after every upsert.

    Per match, the rows of the latest-loaded delivery that carries it win;
    ties on loaded_at go to the larger file name. The winner per match is a
    small aggregate joined back. Rows without a match id cannot replace
    another file's rows: they are keyed by their own file.
    """
    key = F.struct(F.col("match_id"), F.when(F.col("match_id").isNull(), F.col("file_name")))
    valid = parsed.where("not rejected").withColumn("upsert_key", key)
    winners = valid.groupBy("upsert_key").agg(F.max(F.struct("loaded_at", "file_name")).alias("winner"))
    return (valid.join(winners, "upsert_key").where(F.struct("loaded_at", "file_name") == F.col("winner"))
            .select(*UPLOAD_KEY, *MATCH_COLUMN_NAMES))


def upload_stream_upsert(spark: SparkSession, source: str, state: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the uploads at ``source``, upserting matches; return the current match table.

    :func:`quarantined_lines` returns the lines that were set aside.
    """
    parsed = sorted_out_lines(upload_stream(spark, source, max_files_per_trigger))
    return current_matches(append_lines(parsed, state, partition_by="rejected"))


def quarantined_lines(spark: SparkSession, state: str) -> DataFrame:
    """The lines that the upsert job with this state folder could not turn into match rows, with the reason."""
    return (spark.read.parquet(f"{state}/lines").where(F.col("rejected").cast("boolean"))
            .select(*UPLOAD_KEY, "loaded_at", "reason", "line"))
