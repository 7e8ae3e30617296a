"""A corpus made ready for training: from stored documents to files of token ids.

Each stage takes ``(spark, docs, base)``, where ``docs`` is what the stage before it kept and ``base``
the folder of stored tables. All stages but the last return rows of ``docs`` with the same
columns. Rows that repeat a doc_id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.decontamination import find_leaks
from matchlens.llm.language import identify_languages, learn_languages
from matchlens.llm.mixing import count_words, document_kind
from matchlens.llm.near_duplicates import near_duplicate_groups
from matchlens.llm.queries import digest_token_files, mix_documents
from matchlens.llm.staging import split_by_keys, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents without a letter, and those whose language stays ambiguous."""
    others = [c for c in docs.columns if c != "text"]
    found = identify_languages(docs.select(F.struct(*others).alias("others"), "text"), learn_languages(docs))
    return found.where("lang_pred <> 'und' and not ambiguous").select("others.*", "text").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet")))


def sample_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Samples documents so that shares of source, language and topic in all tokens become milder."""
    text = F.col("text")
    measured = docs.select(F.struct("*").alias("row"), "doc_id", "source", "lang", document_kind(text).alias("topic"),
                           count_words(text).alias("n_words"))
    return mix_documents(measured).where("sampled").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Writes token files and returns each document's place, number of tokens and checksum."""
    return digest_token_files(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", sample_mix),
    ("token-files", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; what each one keeps is written before the next begins."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, base), name)
    return docs


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the doc_ids in ``dropped``; only rows that may be dropped are shuffled."""
    dropped = staged(docs.sparkSession, dropped.select("doc_id").distinct(), "dropped-documents")
    maybe, kept = split_by_keys(docs, dropped, ["doc_id"])
    return maybe.join(dropped, "doc_id", "left_anti").select(*docs.columns).unionByName(kept)
