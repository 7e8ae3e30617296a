"""Removal of byte strings that an earlier document already holds, by sorting suffixes in buckets.

Each string of ``width`` bytes is anchored at the one of its substrings of ``GRAM`` bytes that has the
lowest hash, so equal strings have equal anchors. Strings whose anchor no other document has
cannot repeat and drop out. The rest travels, with its text, to the bucket of its anchor.

A bucket's suffixes are sorted by themselves, one bucket at a time. A difference cover keeps
that small: only suffixes at places whose remainder modulo ``PERIOD`` is in ``COVER`` are sorted by
all their bytes. For any two places, some short step leads both to covered ones, so two
strings are equal if the few bytes up to there are, and the ranks found there.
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
from matchlens.llm.words import mixed, rolling_hashes, text_buffer, text_slices

GRAM = 30
PERIOD, COVER = 3, (0, 1)
SLICE_BYTES = 4 << 20
ANCHOR_BUCKET_BYTES = 16 << 20
SUFFIX_BUCKET_BYTES = 4 << 20
COMMON_SLICES = 500
FILTER_BITS = 1 << 23

Batches = Iterator[pa.RecordBatch]
SPANS = "array<struct<start:int,end:int>>"


def remove_repeated_strings(docs: DataFrame, width: int = 50) -> DataFrame:
    """Removes each byte covered by a string of ``width`` bytes that also starts in a document with a smaller doc_id.

    ``docs`` needs ``doc_id`` (integer) and ``text``, read as UTF-8; other columns are ignored. Strings
    never cross documents and are judged on the input, not on what is left of it. ``width`` is more than ``GRAM``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal
    intervals of bytes, end exclusive) and ``kept`` (the other bytes, which may begin or end within
    a character). A NULL or empty text has no bytes. A NULL doc_id counts as smaller than any
    other. Rows that share a doc_id take nothing from each other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    buckets, parts = buckets_for(docs, ANCHOR_BUCKET_BYTES), buckets_for(docs, SUFFIX_BUCKET_BYTES)
    shared = staged(spark, texts.mapInArrow(_send_anchors(width, buckets), f"bucket int, hashes binary, {PLACES}")
                    .groupBy("bucket").applyInArrow(_shared_anchors(parts), f"part int, {PLACES}, common binary"), "shared-anchors")
    common = _slot_filter(shared.where("common is not null").select("common"))
    anchors = staged(spark, shared.where("common is null").drop("common").groupBy("part").applyInArrow(
        _anchors_by_document, "doc_id long, variant int, anchors binary"), "anchors")
    some, clean = split_by_keys(texts, anchors, KEY)
    spans = (some.join(anchors, KEY).mapInArrow(_send_suffixes(width, parts, common), f"bucket int, texts binary, sizes binary, {PLACES}")
             .groupBy("bucket").applyInArrow(_sort_bucket(width, parts), f"part int, {PLACES}")
             .groupBy("part").applyInArrow(merge_starts(width), f"doc_id long, variant int, removed {SPANS}"))
    both = some.join(spans, KEY, "left").unionByName(clean.withColumn("removed", F.lit(None).cast(SPANS)))
    return with_null_ids(both.mapInArrow(_cut, f"doc_id long, n_bytes long, n_removed long, removed {SPANS}, kept binary"))


class _Anchors:
    """The anchored strings of some texts: runs of neighbouring strings that share an anchor."""

    def __init__(self, part: pa.RecordBatch, width: int):
        self.data, self.offsets = text_buffer(part.column("text"))
        steps = width - GRAM + 1
        grams = rolling_hashes(self.data.astype(np.uint64) + np.uint64(1), GRAM)
        lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while 2 * size <= steps:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        if size < steps:
            lowest = np.minimum(lowest[:size - steps], lowest[steps - size:])
        anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.zeros(len(anchor) + width, np.int8)
        longer = np.diff(self.offsets) >= width
        np.add.at(whole, self.offsets[:-1][longer], 1)
        np.add.at(whole, self.offsets[1:][longer] - width + 1, -1)
        strings = np.flatnonzero(np.cumsum(whole, dtype=np.int8)[:len(anchor)])
        anchor = anchor[strings]
        at = np.flatnonzero(np.diff(anchor, prepend=-1))
        self.first = strings[at]
        self.counts = np.diff(at, append=len(anchor))
        self.places = anchor[at]
        self.hashes = grams[self.places]
        self.texts = np.searchsorted(self.offsets, self.first, side="right") - 1


def _columns(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return part.column("doc_id").to_numpy(), part.column("variant").to_numpy()


def _in_buckets(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order)).tolist()
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(bucket[order[a]]), order[a:b]


def _sorted_slices(batches: Batches) -> Batches:
    for batch in batches:
        for part in text_slices(batch, most_bytes=SLICE_BYTES):
            order = np.lexsort(_columns(part)[::-1])
            yield part.take(pa.array(order))


def _send_anchors(width: int, buckets: int) -> Callable[[Batches], Batches]:
    """Sends each anchor of a slice to its hash's bucket, but of each hash only those in the first two documents.

    Two documents are enough to prove it shared; its other places in the slice travel without hashes.
    """

    def rows(batches: Batches) -> Batches:
        for part in _sorted_slices(batches):
            found = _Anchors(part, width)
            if not len(found.first):
                continue
            ids, variants = (column[found.texts] for column in _columns(part))
            starts = found.places - found.offsets[found.texts]
            order = np.argsort(found.hashes, kind="stable")
            opens = np.diff(found.hashes[order], prepend=~found.hashes[order[:1]]) != 0
            nth = np.cumsum(opens | (np.diff(ids[order], prepend=0) != 0))
            proves = np.empty(len(order), bool)
            proves[order] = nth - np.repeat(nth[opens], np.diff(np.flatnonzero(opens), append=len(order))) < 2
            own = np.flatnonzero(proves)
            packed, hashes = [], []
            for bucket, some in _in_buckets((found.hashes[own] % np.uint64(buckets)).astype(np.int32)):
                some = own[some]
                packed.append((bucket, *pack(ids[some], variants[some], starts[some])))
                hashes.append(planes((found.hashes[some] >> np.uint64(32)).astype(np.uint32)))
            if len(own) < len(order):
                known = np.flatnonzero(~proves)
                packed.append((int(ids[0] % buckets), *pack(ids[known], variants[known], starts[known])))
                hashes.append(None)
            yield from packed_table("bucket", packed).add_column(1, "hashes", pa.array(hashes, pa.binary())).to_batches()

    return rows


def _shared_anchors(parts: int) -> Callable[[pa.Table], pa.Table]:
    """The anchors found in more than one document, packed by document; and which hashes very many slices sent."""

    def find(table: pa.Table) -> pa.Table:
        hashed, found, common = [], [], np.zeros(0, np.uint32)
        for row in table.to_pylist():
            if row["hashes"] is None:
                found.append(unpack(row))
            else:
                hashed.append((*unpack(row), unplanes(row["hashes"], np.uint32)))
        if hashed:
            ids, variants, starts, hashes = (np.concatenate(x) for x in zip(*hashed, strict=True))
            order = np.lexsort((ids, hashes))
            opens = np.flatnonzero(np.diff(hashes[order].astype(np.int64), prepend=-1))
            sizes = np.diff(opens, append=len(order))
            several = ids[order[opens]] != ids[order[opens + sizes - 1]]
            own = order[np.repeat(several, sizes)]
            found.append((ids[own], variants[own], starts[own]))
            common = hashes[order[opens[sizes > 2 * COMMON_SLICES]]]
        packed = packed_by_document(found, parts)
        packed = packed.append_column("common", pa.nulls(len(packed), pa.binary()))
        if len(common):
            row = {name: [None] for name in packed.column_names} | {"common": [common.tobytes()]}
            packed = pa.concat_tables([packed, pa.table(row, schema=packed.schema)])
        return packed

    return find


def _slot_filter(common: DataFrame) -> np.ndarray:
    """Marks the hashes of very common anchors in a table of fixed size; a wrong mark costs time, not results."""

    def slots(batches: Batches) -> Batches:
        for batch in batches:
            for hashes in batch.column(0).to_pylist():
                slot = np.unique(np.frombuffer(hashes, np.uint32) & np.uint32(FILTER_BITS - 1))
                yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32))], ["slot"])

    marked = np.zeros(FILTER_BITS, bool)
    marked[common.mapInArrow(slots, "slot int").distinct().toArrow()["slot"].to_numpy()] = True
    return np.packbits(marked)


def _anchors_by_document(table: pa.Table) -> pa.Table:
    ids, variants, starts = (np.concatenate(x) for x in zip(*map(unpack, table.to_pylist()), strict=True))
    order = np.lexsort((starts, variants, ids))
    ids, variants, starts = ids[order], variants[order], starts[order].astype(np.uint32)
    cuts = np.append(np.flatnonzero((np.diff(ids, prepend=~ids[:1]) != 0) | (np.diff(variants, prepend=~variants[:1]) != 0)), len(ids))
    return pa.table({"doc_id": ids[cuts[:-1]], "variant": variants[cuts[:-1]],
                     "anchors": pa.array([starts[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def _send_suffixes(width: int, buckets: int, common: np.ndarray) -> Callable[[Batches], Batches]:
    """Sends strings with shared anchors to their anchor's bucket; equal stretches of a slice travel once.

    Strings around very common anchors go one by one to the bucket of their own hash, so that
    different surroundings of a common passage spread over all buckets.
    """

    def rows(batches: Batches) -> Batches:
        for part in _sorted_slices(batches):
            found = _Anchors(part, width)
            listed = [np.frombuffer(anchors, np.uint32).astype(np.int64) + offset for anchors, offset
                      in zip(part.column("anchors").to_pylist(), found.offsets[:-1].tolist(), strict=True)]
            is_shared = np.zeros(len(found.data) + 1, bool)
            is_shared[np.concatenate(listed)] = True
            own = is_shared[found.places]
            first, counts, texts, hashes = found.first[own], found.counts[own], found.texts[own], found.hashes[own]
            slots = (hashes >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)
            single = (common[slots >> np.uint64(3)] << (slots & np.uint64(7)).astype(np.uint8)) & 128 == 128
            if single.any():
                spread = np.repeat(np.flatnonzero(single), counts[single])
                steps = np.arange(len(spread)) - np.repeat(np.cumsum(counts[single]) - counts[single], counts[single])
                alone = first[spread] + steps
                by_string = rolling_hashes(found.data.astype(np.uint64) + np.uint64(1), width)[alone]
                first, texts = np.append(first[~single], alone), np.append(texts[~single], texts[spread])
                counts = np.append(counts[~single], np.ones(len(alone), np.int64))
                hashes = np.append(hashes[~single], by_string)
            ids, variants = (column[texts] for column in _columns(part))
            starts, sizes = first - found.offsets[texts], counts + width - 1
            again = _held_earlier(found.data, first, sizes, ids)
            bucket = (mixed(hashes) % np.uint64(buckets)).astype(np.int32)
            packed, strings = [], []
            for number, some in _in_buckets(bucket[~again]):
                some = np.flatnonzero(~again)[some]
                some = some[np.lexsort((starts[some], variants[some], ids[some]))]
                packed.append((number, *pack(ids[some], variants[some], starts[some])))
                strings.append((found.data[_ranges(first[some], sizes[some])].tobytes(), planes(sizes[some].astype(np.uint32))))
            if again.any():
                packed.append((int(bucket[0]), *pack(*_ends(ids[again], variants[again], starts[again], counts[again]))))
                strings.append((None, None))
            if packed:
                table = packed_table("bucket", packed)
                for i, name in enumerate(("texts", "sizes")):
                    table = table.add_column(1 + i, name, pa.array([x[i] for x in strings], pa.binary()))
                yield from table.to_batches()

    return rows


def _ends(ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first and the last string of each stretch, in order of document; what they cover has no gap."""
    ids, variants = np.repeat(ids, 2), np.repeat(variants, 2)
    starts = np.stack([starts, starts + counts - 1], 1).ravel()
    order = np.lexsort((starts, variants, ids))
    return ids[order], variants[order], starts[order]


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), ">u8", padded, 0, (1,))


def _held_earlier(data: np.ndarray, first: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which stretches of a slice equal one of a document with a smaller id, byte for byte."""
    eights = _eights(data)
    steps = np.arange(0, max(sizes.max(initial=8) - 7, 1), 8)
    words = [eights[first + np.minimum(step, sizes - 8)].astype(np.uint64) for step in [*steps.tolist(), len(data)]]
    hashes = sizes.astype(np.uint64)
    for word in words:
        hashes = mixed(hashes ^ word)
    order = np.lexsort((ids, hashes))
    a, b = order[:-1], order[1:]
    same = (hashes[a] == hashes[b]) & (sizes[a] == sizes[b])
    for word in words:
        same &= word[a] == word[b]
    opens = np.flatnonzero(np.append(True, ~same)[:len(order)])
    lowest = np.repeat(ids[order[opens]], np.diff(opens, append=len(order)))
    held = np.zeros(len(order), bool)
    held[order] = ids[order] > lowest
    return held


def _sort_bucket(width: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    """The strings of a bucket that a document with a smaller id holds too, packed by document.

    Of stretches with equal text, only those with the smallest id need their strings sorted.
    """

    def find(table: pa.Table) -> pa.Table:
        found, sent = [], []
        for row in table.to_pylist():
            if row["texts"] is None:
                found.append(unpack(row))
            else:
                sent.append((*unpack(row), unplanes(row["sizes"], np.uint32).astype(np.int64), np.frombuffer(row["texts"], np.uint8)))
        if sent:
            ids, variants, starts, sizes, data = (np.concatenate(x) for x in zip(*sent, strict=True))
            counts = sizes - width + 1
            first = np.cumsum(sizes) - sizes
            again = _held_earlier(data, first, sizes, ids)
            found.append(_ends(ids[again], variants[again], starts[again], counts[again]))
            ids, variants, starts, counts, first = (x[~again] for x in (ids, variants, starts, counts, first))
            strings = _ranges(first, counts)
            owner = np.repeat(np.arange(len(ids)), counts)
            again = np.flatnonzero(held_by_smaller(data, strings, ids[owner], width))
            edge = np.ones(len(again), bool)
            edge[1:-1] = (np.diff(strings[again])[:-1] != 1) | (np.diff(strings[again])[1:] != 1)
            again = again[edge]
            own = owner[again]
            found.append((ids[own], variants[own], starts[own] + strings[again] - first[own]))
        return packed_by_document(found, parts)

    return find


def held_by_smaller(data: np.ndarray, strings: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """Which of the ``strings`` (places in ``data``) equal, over ``width`` bytes, one with a smaller id."""
    eights = _eights(np.append(data, np.zeros(width, np.uint8)))
    held = np.zeros(len(strings), bool)
    several = _may_repeat(eights, strings, width)
    if len(several):
        held[several] = _held_in_order(eights, strings[several], ids[several], width)
    return held


def _may_repeat(eights: np.ndarray, strings: np.ndarray, width: int) -> np.ndarray:
    """Leaves out strings whose hash no other one has: they equal none and need no place in the order."""
    hashes = np.zeros(len(strings), np.uint64)
    for step in [*range(0, width - 8, 8), width - 8]:
        hashes = mixed(hashes ^ eights[strings + step].astype(np.uint64))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    return np.sort(order[np.append(same, False) | np.append(False, same)]) if len(order) > 1 else order[:0]


def _held_in_order(eights: np.ndarray, strings: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    wanted = np.zeros(len(eights) + PERIOD, bool)
    for step in range(PERIOD):
        wanted[strings + step] = True
    covered = np.isin(np.arange(PERIOD), COVER)
    sample = np.flatnonzero(wanted)
    sample = sample[covered[sample % PERIOD]]
    steps = [*range(0, width - 8, 8), width - 8]
    order = np.lexsort([eights[sample + step].astype(np.uint64) for step in reversed(steps)])
    ranked = sample[order]
    held = np.zeros(len(strings), bool)
    ranks = np.zeros(len(wanted), np.uint64)
    for step in range(PERIOD):
        ranks[ranked] = _ranks(eights, ranked, width - step)
        own = np.flatnonzero(covered[(strings + step) % PERIOD])
        before = eights[strings[own]].astype(np.uint64) >> np.uint64(64 - 8 * step) if step else np.uint64(0)
        keys = (ranks[strings[own] + step] << np.uint64(8 * (PERIOD - 1))) | before
        order = np.argsort(keys)
        opens = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        if len(opens):
            lowest = np.minimum.reduceat(ids[own[order]], opens)
            held[own[order]] |= ids[own[order]] > np.repeat(lowest, np.diff(opens, append=len(order)))
    return held


def _ranks(eights: np.ndarray, ranked: np.ndarray, length: int) -> np.ndarray:
    """Numbers sorted suffixes so that those with equal first ``length`` bytes share a number."""
    new = np.ones(len(ranked), bool)
    new[1:] = False
    for step in [*range(0, length - 8, 8), length - 8]:
        words = eights[ranked + step]
        new[1:] |= words[1:] != words[:-1]
    return np.cumsum(new).astype(np.uint64)


def _cut(batches: Batches) -> Batches:
    for batch in batches:
        for part in text_slices(batch):
            n_bytes, n_removed, kept = [], [], []
            for text, spans in zip(part.column("text"), part.column("removed"), strict=True):
                data, left, at = (text.as_py() or "").encode(), [], 0
                for span in spans.as_py() or ():
                    left.append(data[at:span["start"]])
                    at = span["end"]
                left.append(data[at:])
                n_bytes.append(len(data))
                kept.append(b"".join(left))
                n_removed.append(len(data) - len(kept[-1]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), part.column("removed"),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "removed", "kept"])
