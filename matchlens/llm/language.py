"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit of the codewords, a binary classifier over
byte trigrams separates the languages whose bit is one from the others. A text gets the
language whose codeword loses least over all bits, each weighted by how reliable its
classifier is, so that single wrong bits are corrected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.staging import shuffle_partitions
from matchlens.llm.words import text_buffer, text_slices

FEATURES = 1 << 16
#: Trigrams at most that count as evidence; a longer text is not more certain than that.
EVIDENCE = 64
#: Below this share of the weight over all codewords the best one is called ambiguous.
CERTAIN = 0.5
#: Code bits for more languages than have an exhaustive code of this length.
MOST_BITS = 63

Batches = Iterator[pa.RecordBatch]


class LanguageModel(NamedTuple):
    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codes(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1, one a row: every split of the languages in two, or as many as fit."""
    if n < 2:
        return np.ones((n, 0), np.int8)
    if n <= 6:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1).astype(np.int8)
    random = np.random.default_rng(7)
    drawn = [random.permuted(np.tile(np.arange(n) % 2 * 2 - 1, (MOST_BITS, 1)), axis=1).T for _ in range(50)]
    return max(drawn, key=lambda c: -(c @ c.T - MOST_BITS * np.eye(n, dtype=int)).max()).astype(np.int8)


def learn_languages(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Learns from about ``per_language`` random documents of each language, or all if there are fewer.

    ``labelled`` needs ``text`` and ``lang``; rows with a NULL in either are ignored. The trigrams
    of the sample are counted on the executors; one count per language and trigram
    value arrives here.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], codes(0), np.zeros((0, FEATURES), np.float32), np.zeros(0))
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))))
    chance = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counted = (rows.where(chance < shares[F.col("lang")])
               .repartition(min(16, shuffle_partitions(labelled.sparkSession)))
               .mapInArrow(_count_trigrams, "lang string, counts binary").collect())
    counts = np.zeros((len(languages), FEATURES))
    for row in counted:
        counts[languages.index(row["lang"])] += np.frombuffer(row["counts"], np.uint32)
    codewords = codes(len(languages))
    shares_by_language = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    weights = np.zeros((codewords.shape[1], FEATURES), np.float32)
    reliability = np.ones(codewords.shape[1])
    for bit, signs in enumerate(codewords.T):
        weights[bit] = np.log(shares_by_language[signs > 0].mean(axis=0) / shares_by_language[signs < 0].mean(axis=0))
        margins = signs * (shares_by_language @ weights[bit])
        reliability[bit] = max(float(margins.min()), 0.01)
    return LanguageModel(languages, codewords, weights, reliability / max(reliability.mean(), 1e-9) if len(reliability) else reliability)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``, from the whole text alone.

    A text that is NULL or has no letter gets ``und`` and a score of 0, and so does every
    text if the model knows no language. ``docs`` needs ``text`` and may have any other
    columns; those with the new names are replaced. Repeated rows get equal results.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    fields = docs.select(*kept).schema
    place = kept.index("text")
    schema = fields.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for part in text_slices(batch.rename_columns([str(i) for i in range(len(kept))]), str(place)):
                found = _decode(part.column(place), model)
                yield pa.RecordBatch.from_arrays([*part.columns, *found], schema.names)

    return docs.select(*kept).mapInArrow(rows, schema)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around each lower-cased letter, other characters read as spaces; and each text's first."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(texts.cast(pa.string()), ""), " ", "")
    data, offsets = text_buffer(pc.utf8_lower(padded))
    letters = np.where((data >= 0x80) | ((data >= 97) & (data <= 122)), data, 32).astype(np.uint32)
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    at = np.flatnonzero(letters[1:-1] != 32)
    hashed = (letters[at] * np.uint32(0x9E3779B1) ^ letters[at + 1] * np.uint32(0x85EBCA77) ^ letters[at + 2] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return hashed.astype(np.int64), np.searchsorted(at, offsets)


def _count_trigrams(batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in text_slices(batch):
            found, first = _trigrams(part.column("text"))
            labels = part.column("lang").to_pylist()
            for text, lang in enumerate(labels):
                own = np.bincount(found[first[text]:first[text + 1]], minlength=FEATURES)
                counts[lang] = counts.get(lang, 0) + own
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array([c.astype(np.uint32).tobytes() for c in counts.values()], pa.binary())],
        ["lang", "counts"])


def _decode(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
    texts = texts.cast(pa.string())
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        lettered = np.zeros(len(texts), bool)
    found, first = _trigrams(texts)
    sizes = np.diff(first)
    margins = np.zeros((len(texts), len(model.weights)))
    some = np.flatnonzero(sizes)
    for bit, weights in enumerate(model.weights):
        if len(some):
            margins[some, bit] = np.add.reduceat(weights[found], first[some], dtype=np.float64)
    margins *= (np.minimum(sizes, EVIDENCE) / np.maximum(sizes, 1))[:, None]
    losses = np.logaddexp(0, -margins[:, None, :] * model.codewords) @ model.reliability
    losses = losses / max(model.codewords.shape[1] / 2, 1)
    shares = np.exp(losses.min(axis=1, initial=np.inf, keepdims=True) - losses)
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
    names = np.array([*model.languages, "und"], object)
    best = np.where(lettered, shares.argmax(axis=1) if model.languages else 0, len(model.languages))
    score = np.where(lettered, shares.max(axis=1, initial=0), 0.0)
    return [pa.array(names[best], pa.string()), pa.array(score), pa.array(lettered & (score < CERTAIN))]
