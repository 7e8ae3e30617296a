"""The corpus operators applied to a folder of stored tables.

``base`` holds ``documents``, ``embeddings``, ``pages`` and ``benchmark`` as Parquet. Every job works on
its whole table with production parameters and returns one compact row per result.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.collocations import mine_collocations
from matchlens.llm.decontamination import find_leaks
from matchlens.llm.html_text import extract_main_text
from matchlens.llm.language import identify_languages, learn_languages
from matchlens.llm.mixing import count_words, document_kind, sample_to_targets
from matchlens.llm.near_duplicates import near_duplicate_groups
from matchlens.llm.periodic_runs import collapse_periodic_runs
from matchlens.llm.repeated_passages import remove_repeated_passages
from matchlens.llm.secret_scan import PATTERNS, scan_secrets
from matchlens.llm.staging import staged
from matchlens.llm.suffix_repeats import remove_repeated_strings
from matchlens.llm.token_counts import section_token_counts
from matchlens.llm.token_files import default_tokenizer, read_token_files, write_token_files
from matchlens.llm.top_k import top_k_by_inner_product


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, by the inner product of components in 1024ths."""
    vectors = (_table(spark, base, "embeddings")
               .where("embedding is not null and not exists(embedding, "
                      "x -> x is null or isnan(x) or abs(x) = float('infinity'))")
               .selectExpr("vec_id", "transform(embedding, x -> floor(1024 * double(x))) as vector"))
    return top_k_by_inner_product(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of twenty words that occur earlier, as a digest."""
    return (remove_repeated_passages(_table(spark, base, "documents"), width=20)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed"))


def count_line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The number of tokens in each line of each document."""
    return section_token_counts(_table(spark, base, "documents"), default_tokenizer())


def token_files_digest(spark: SparkSession, base: str) -> DataFrame:
    """Writes the corpus as token files and returns each document's place and checksum as read back."""
    return digest_token_files(_table(spark, base, "documents"))


def digest_token_files(docs: DataFrame) -> DataFrame:
    """Per document: place in the files, number of tokens, and CRC-32 of the ids as 32-bit integers."""
    stored = write_token_files(docs, default_tokenizer(), end_id=2)

    def checksum(ids: np.ndarray) -> int:
        return zlib.crc32(ids.astype("<u4").tobytes())

    return read_token_files(stored, checksum).withColumnRenamed("summary", "ids_crc32")


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near-duplicates, linked at a similarity of 0.75 over five-word shingles."""
    return near_duplicate_groups(_table(spark, base, "documents"), words=5, percent=75)


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item of any length, up to a fifth of its words changed."""
    return find_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"), least_words=1)


def predict_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from labelled documents outside a held-out quarter."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = learn_languages(docs.where("not held_out"))
    return (identify_languages(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "ambiguous"))


def extract_page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract_main_text(_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Each document's chance in a mix with milder shares of source, language and topic, and whether it is drawn."""
    text = F.col("text")
    docs = _table(spark, base, "documents").select("doc_id", "source", "lang", document_kind(text).alias("topic"),
                                                   count_words(text).alias("n_words"))
    return mix_documents(staged(spark, docs, "measured-documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``source``, ``lang``, ``topic`` and ``n_words``: half of the words, sampled to the production targets."""
    return sample_to_targets(docs, F.col("n_words"), {"source": 0.8, "lang": 0.8, "topic": 0.9}, share=0.5)


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Numbers and places of the secrets in every document; single patterns also as a digest."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base_spans = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return scan_secrets(_table(spark, base, "documents")).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def digest_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeated word blocks, the one repeated most often, and what is left without repeats."""
    most = F.aggregate("runs", F.element_at(F.col("runs"), 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (collapse_periodic_runs(docs).withColumn("most", F.when(F.size("runs") > 0, most))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256")))


def remove_earlier_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of fifty bytes that an earlier document holds, as a digest."""
    return (remove_repeated_strings(_table(spark, base, "documents"), width=50)
            .select("doc_id", "n_bytes", "n_removed", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))


def mine_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return mine_collocations(_table(spark, base, "documents"), least=100, most_words=5, top=2000)
