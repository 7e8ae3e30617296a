"""Removal of passages that already occur earlier in the corpus.

A passage is every run of ``width`` consecutive words. Each run gets a Rabin-Karp
hash; Spark brings equal hashes together and counts them; every occurrence but the
first marks its words for removal, and overlapping marks merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.packing import (KEY, PLACES, buckets_for, keyed_texts, merge_starts, pack, packed_by_document,
                                   packed_table, planes, unpack, unplanes, with_null_ids)
from matchlens.llm.staging import split_by_keys, staged
from matchlens.llm.words import find_words, hash_words, rolling_hashes, runs_within, text_buffer, text_slices

BUCKET_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Removes each word covered by a run of ``width`` words that also starts earlier in the corpus.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. "Earlier"
    means in a document with a smaller doc_id, or earlier in the same document. Runs are
    judged on the input, not on what is left of it.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (array of word intervals, end exclusive) and ``kept_text`` (the kept words
    joined by one space). A NULL or empty text has no words and an empty ``kept_text``.
    A NULL doc_id counts as smaller than any other. Documents that share a doc_id are
    ordered by a hash of their texts; rows equal in both are one document given
    repeatedly and get equal results. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    buckets = buckets_for(docs, BUCKET_BYTES)
    marks = (texts.mapInArrow(_hash_runs(width, buckets), f"bucket int, hashes binary, {PLACES}")
             .groupBy("bucket").applyInArrow(_later_occurrences(buckets), f"part int, {PLACES}")
             .groupBy("part").applyInArrow(merge_starts(width),
                                           "doc_id long, variant int, removed array<struct<start:int,end:int>>"))
    marks = staged(spark, marks, "repeated-passages")
    marked, clean = split_by_keys(texts, marks, KEY)
    both = marked.join(marks, KEY, "left").unionByName(
        clean.withColumn("removed", F.lit(None).cast(marks.schema["removed"].dataType)))
    return with_null_ids(both.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, "
                                               "removed array<struct<start:int,end:int>>, kept_text string"))


def _hash_runs(width: int, buckets: int) -> Callable[[Batches], Batches]:
    """Sends the first occurrence of each run in a slice of documents to its hash's bucket.

    Later occurrences within the slice are already known to be repeats. They travel
    without hashes, so a run that fills the corpus still gives one hash per slice.
    """

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for part in text_slices(batch):
                yield from _slice_rows(part, width, buckets)

    return rows


def _slice_rows(part: pa.RecordBatch, width: int, buckets: int) -> Batches:
    ids, variants = (part.column(i).to_numpy() for i in (0, 1))
    order = np.lexsort((variants, ids))
    ids, variants = ids[order], variants[order]
    data, offsets = text_buffer(part.column("text").take(pa.array(order)))
    words = find_words(data, offsets)
    runs, texts = runs_within(words.first, width)
    again = np.zeros(len(ids), bool)
    again[1:] = (ids[1:] == ids[:-1]) & (variants[1:] == variants[:-1])
    if again.any():
        once = ~again[texts]
        runs, texts = runs[once], texts[once]
    if not len(runs):
        return
    hashes = rolling_hashes(hash_words(data, words), width)[runs]
    starts = runs - words.first[texts]
    by_hash = np.argsort(hashes, kind="stable")
    fresh = np.ones(len(by_hash), bool)
    fresh[1:] = hashes[by_hash[1:]] != hashes[by_hash[:-1]]
    leading = np.sort(by_hash[fresh])
    bucket = (hashes[leading] % np.uint64(buckets)).astype(np.int32)
    by_bucket = np.argsort(bucket, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(bucket[by_bucket], prepend=-1)), len(bucket)).tolist()
    groups = [(int(bucket[by_bucket[a]]), leading[by_bucket[a:b]], True) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    if not fresh.all():
        groups.append((int(ids[0]) % buckets, np.sort(by_hash[~fresh]), False))
    packed = [(b, *pack(ids[texts[own]], variants[texts[own]], starts[own])) for b, own, _ in groups]
    table = packed_table("bucket", packed).add_column(
        1, "hashes", pa.array([planes(hashes[own]) if hashed else None for _, own, hashed in groups], pa.binary()))
    yield from table.to_batches()


def _later_occurrences(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Of all runs in a bucket, those whose hash also occurs earlier; and the repeats found before.

    They leave packed by parts of the documents, so the number of rows does not
    depend on the number of repeats.
    """

    def find(table: pa.Table) -> pa.Table:
        hashed, found = [], []
        for batch in table.to_batches():
            for row in batch.to_pylist():
                if row["hashes"] is None:
                    found.append(unpack(row))
                else:
                    hashed.append((*unpack(row), unplanes(row["hashes"], np.uint64)))
        if hashed:
            found.append(_repeats(*(np.concatenate(x) for x in zip(*hashed, strict=True))))
        return packed_by_document(found, parts)

    return find


def _repeats(ids: np.ndarray, variants: np.ndarray, starts: np.ndarray,
             hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs but the first of each hash; a document given twice does not repeat itself."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(order), bool)
    shared[1:] |= same
    shared[:-1] |= same
    some = order[shared]
    some = some[np.lexsort((starts[some], variants[some], ids[some], hashes[some]))]
    ids, variants, starts, hashes = ids[some], variants[some], starts[some], hashes[some]
    leads = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    lead = np.repeat(leads, np.diff(leads, append=len(hashes)))
    later = (ids != ids[lead]) | (variants != variants[lead]) | (starts != starts[lead])
    return ids[later], variants[later], starts[later]


def _cut(batches: Batches) -> Batches:
    for batch in batches:
        for part in text_slices(batch):
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(part.column("text"), part.column("removed"), strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                for span in reversed(spans.as_py() or ()):
                    del words[span["start"]:span["end"]]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 part.column("removed"), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "removed", "kept_text"])
