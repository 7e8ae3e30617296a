"""Steps shared by the corpus operators: intermediate tables and bounded key filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.session import run_dir


def staged(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Writes ``frame`` to the shared folder and reads it back, so a lost executor costs no recomputation."""
    path = run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _bit(keys: list[Column], words: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(64 * words))


def split_by_keys(frame: DataFrame, keys: DataFrame, columns: list[str],
                  words: int = 1 << 17) -> tuple[DataFrame, DataFrame]:
    """Splits ``frame`` into rows that may have a key in ``keys`` and rows that surely have none.

    The test is a bitmap of ``64 * words`` hashed bits. Its size does not depend on the
    data, so it can be broadcast; with very many keys it only lets more rows through
    to the exact join that follows. Both frames must hold ``columns``.
    """
    bitmap = (keys.select(_bit([F.col(c) for c in columns], words).alias("bit"))
              .select(F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("mask"))
              .groupBy("word").agg(F.bit_or("mask").alias("mask")))
    # The caller's columns travel in one struct, so none can clash with those added here.
    rows = frame.select(F.struct(*(F.col(f"`{c}`") for c in frame.columns)).alias("row"))
    marked = (rows.withColumn("bit", _bit([F.col(f"row.{c}") for c in columns], words)).withColumn("word", F.shiftright("bit", 6))
              .join(F.broadcast(bitmap), "word", "left")
              .withColumn("maybe", F.coalesce(F.expr("shiftright(mask, cast(bit % 64 as int)) & 1L"), F.lit(0)) == 1))
    return marked.where("maybe").select("row.*"), marked.where("not maybe").select("row.*")
