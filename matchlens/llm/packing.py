"""Places in documents packed into few binary rows, so that shuffles carry few bytes for each.

A row holds the places of many documents: ``doc_ids`` and ``variants`` name each document
once, ``counts`` tells how many places follow for it, and ``starts`` holds the steps between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.words import mixed

KEY = ["doc_id", "variant"]
NO_ID = np.iinfo(np.int64).min
PLACES = "doc_ids binary, variants binary, counts binary, starts binary"


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc_id``, ``variant`` (tells apart texts that share an id) and ``text``."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"),
                       F.hash("text").alias("variant"), "text")


def with_null_ids(frame: DataFrame) -> DataFrame:
    return frame.withColumn("doc_id", F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")))


def buckets_for(docs: DataFrame, bytes_each: int) -> int:
    """How many buckets keep each one's share of the texts near ``bytes_each``."""
    return 1 + (docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // bytes_each


def planes(values: np.ndarray) -> bytes:
    """The values' lowest bytes, then the next bytes and so on: small numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unplanes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def pack(ids: np.ndarray, variants: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Places in order of document and start, each document named once."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (variants[1:] != variants[:-1])
    at = np.flatnonzero(new)
    steps = np.diff(starts, prepend=0)
    steps[at] = starts[at]
    return (planes(ids[at]), variants[at].tobytes(), planes(np.diff(at, append=len(ids)).astype(np.uint32)),
            planes(steps.astype(np.uint32)))


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = unplanes(row["counts"], np.uint32)
    sums = np.cumsum(unplanes(row["starts"], np.uint32), dtype=np.int64)
    at = np.cumsum(counts, dtype=np.int64) - counts
    starts = sums - np.repeat(np.where(at > 0, sums[at - 1], 0), counts)
    return (np.repeat(unplanes(row["doc_ids"], np.int64), counts),
            np.repeat(np.frombuffer(row["variants"], np.int32), counts), starts)


def packed_table(key: str, rows: list[tuple]) -> pa.Table:
    names = [key, "doc_ids", "variants", "counts", "starts"]
    return pa.table({name: pa.array([row[i] for row in rows], pa.binary() if i else pa.int32())
                     for i, name in enumerate(names)})


def packed_by_document(found: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], parts: int) -> pa.Table:
    """Places packed by parts of the documents, so the number of rows does not depend on that of places."""
    ids, variants, starts = (np.concatenate(x) for x in zip(*found, strict=True))
    part = (mixed(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((starts, variants, ids, part))
    ids, variants, starts, part = ids[order], variants[order], starts[order], part[order]
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)).tolist()
    return packed_table("part", [(int(part[a]), *pack(ids[a:b], variants[a:b], starts[a:b]))
                                 for a, b in zip(cuts[:-1], cuts[1:], strict=True)])


def merge_starts(width: int) -> Callable[[pa.Table], pa.Table]:
    """Joins each document's stretches of ``width`` places into maximal intervals."""

    def merge(table: pa.Table) -> pa.Table:
        ids, variants, starts = (np.concatenate(x) for x in zip(*map(unpack, table.to_pylist()), strict=True))
        order = np.lexsort((starts, variants, ids))
        ids, variants, starts = ids[order], variants[order], starts[order]
        other = np.ones(len(ids), bool)
        other[1:] = (ids[1:] != ids[:-1]) | (variants[1:] != variants[:-1])
        apart = other.copy()
        apart[1:] |= np.diff(starts) > width
        opens = np.flatnonzero(apart)
        ends = starts[np.append(opens[1:], len(starts)) - 1] + width
        spans = pa.StructArray.from_arrays([pa.array(starts[opens].astype(np.int32)), pa.array(ends.astype(np.int32))],
                                           ["start", "end"])
        at = np.flatnonzero(other)
        offsets = np.append(np.searchsorted(opens, at), len(opens)).astype(np.int32)
        return pa.table({"doc_id": ids[at], "variant": variants[at],
                         "removed": pa.ListArray.from_arrays(pa.array(offsets), spans)})

    return merge
