"""Benchmark items that leaked into documents, found in spite of edits.

An item with at most ``k`` edits, cut into ``k + 1`` runs of words, keeps one of them intact
wherever the edits fall. So every place in a document that holds a run of an item is a
candidate, and none is missed. Candidates with too few of the item's words are given up;
the edit distance decides about the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.words import find_words, hash_words, mixed, rolling_hashes, runs_within, text_buffer, text_slices

#: Items whose index goes to the tasks at once; more items take more passes.
ITEMS_AT_ONCE = 20_000
FILTER_BITS = 22
#: Candidates whose words are compared at once.
CANDIDATES_AT_ONCE = 1 << 18

IS_PUNCTUATION = np.zeros(256, bool)
IS_PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

Batches = Iterator[pa.RecordBatch]


class Runs(NamedTuple):
    """The items' runs of one width in order of their hashes, with item and place in it."""

    width: int
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class Index(NamedTuple):
    """Runs by width, a filter of their hashes, one of all pairs of item and word, and the items' lengths and most edits."""

    runs: list[Runs]
    run_filter: np.ndarray
    word_filter: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray


def find_leaks(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2, least_words: int = 5) -> DataFrame:
    """Documents that hold a benchmark item with at most ``most_edits`` of its words changed.

    ``docs`` needs ``doc_id`` (integer) and ``text``, ``benchmark`` ``item_id`` (integer) and ``text``;
    other columns are ignored. Words are compared in lower case without ASCII
    punctuation. An edit inserts, removes or replaces a word. Items under ``least_words`` words
    are taken for common phrases and match nothing; with 1, every item with a word is searched
    for. NULL and empty texts match nothing, and an empty table on either side gives an empty result.

    Returns one row per document row and leaked item: ``doc_id``, ``item_id``, ``edits``,
    ``item_words`` and ``first_word`` (about where in the document's words the item begins),
    for the best match of the item. Every such leak is found, whatever its length and edits.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    n_passes = max(-(-items.count() // ITEMS_AT_ONCE), 1)
    found = None
    for number in range(n_passes):
        part = items.where(F.pmod(F.hash("item_id"), F.lit(n_passes)) == number).toArrow()
        leaks = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
            _search(part.column("item_id").to_pylist(), _item_words(part.column("text").combine_chunks()), most_edits, least_words),
            "doc_id long, item_id long, edits int, item_words int, first_word int")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case without punctuation, and the first word of each text."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    kept = ~IS_PUNCTUATION[data]
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(kept)])[offsets]
    data = data[kept]
    words = find_words(data, offsets)
    return hash_words(data, words), words.first


def _item_words(texts: pa.Array) -> list[np.ndarray]:
    words, first = plain_words(texts)
    return [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - FILTER_BITS)


def _pairs(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Filter slots of pairs of a word and an item."""
    return _slots(mixed(words ^ mixed(items.astype(np.uint64) + np.uint64(1))))


def _index(items: list[np.ndarray], most_edits: float, least_words: int) -> Index:
    lengths = np.array([len(words) for words in items], np.int64)
    edits = np.minimum((most_edits * lengths).astype(np.int64), np.maximum(lengths - 1, 0))
    run_filter, word_filter = np.zeros(1 << FILTER_BITS, bool), np.zeros(1 << FILTER_BITS, bool)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for item, words in enumerate(items):
        if len(words) < max(least_words, 1):
            continue
        word_filter[_pairs(words, np.full(len(words), item))] = True
        n_runs = int(edits[item]) + 1
        width = len(words) // n_runs
        hashes = rolling_hashes(words, width)
        starts = [len(words) * i // n_runs for i in range(n_runs)]
        found.setdefault(width, []).extend((int(hashes[at]), item, at) for at in starts)
    runs = []
    for width, own in sorted(found.items()):
        own.sort()
        hashes = np.array([h for h, _, _ in own], np.uint64)
        run_filter[_slots(hashes)] = True
        runs.append(Runs(width, hashes, np.array([i for _, i, _ in own], np.int64), np.array([at for _, _, at in own], np.int64)))
    return Index(runs, run_filter, word_filter, lengths, edits)


def _search(ids: list[int], items: list[np.ndarray], most_edits: float, least_words: int) -> Callable[[Batches], Batches]:
    index = _index(items, most_edits, least_words)
    masks = [_positions(words) for words in items]

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for part in text_slices(batch):
                words, first = plain_words(part.column("text"))
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for text, item, begin, end in _candidates(words, first, index):
                    length = len(items[item])
                    if best.get((text, item), (length, 0))[0] == 0:
                        continue
                    edits, last = closest(masks[item], length, words[begin:end].tolist())
                    if edits <= index.edits[item] and edits < best.get((text, item), (length, 0))[0]:
                        best[text, item] = edits, max(int(begin - first[text]) + last - length, 0)
                keys = sorted(best)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array([text for text, _ in keys], pa.int64())),
                    pa.array([ids[item] for _, item in keys], pa.int64()),
                    pa.array([best[key][0] for key in keys], pa.int32()),
                    pa.array([len(items[item]) for _, item in keys], pa.int32()),
                    pa.array([best[key][1] for key in keys], pa.int32()),
                ], ["doc_id", "item_id", "edits", "item_words", "first_word"])

    return rows


def _candidates(words: np.ndarray, first: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, and the stretch of words that may hold the item; stretches of one item that overlap are joined."""
    parts = [part for runs in index.runs for part in _places(words, first, index, runs)]
    if not parts:
        return
    text, item, begin, end = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.lexsort((begin, item, text))
    last: list[int] = []
    for row in zip(*(column[order].tolist() for column in (text, item, begin, end)), strict=True):
        if last and last[:2] == [*row[:2]] and row[2] <= last[3]:
            last[3] = max(last[3], row[3])
            continue
        if last:
            yield tuple(last)
        last = [*row]
    if last:
        yield tuple(last)


def _places(words: np.ndarray, first: np.ndarray, index: Index, runs: Runs) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches around the runs of one width that hold enough of their item's words."""
    places, texts = runs_within(first, runs.width)
    if not len(places):
        return
    hashes = rolling_hashes(words, runs.width)[places]
    fits = np.flatnonzero(index.run_filter[_slots(hashes)])
    low = np.searchsorted(runs.hashes, hashes[fits], side="left")
    counts = np.searchsorted(runs.hashes, hashes[fits], side="right") - low
    ends = np.cumsum(counts)
    for start in range(0, int(ends[-1]) if len(ends) else 0, CANDIDATES_AT_ONCE):
        number = np.arange(start, min(start + CANDIDATES_AT_ONCE, int(ends[-1])))
        hit = np.searchsorted(ends, number, side="right")
        run = low[hit] + number - (ends[hit] - counts[hit])
        text, item = texts[fits[hit]], runs.items[run]
        length, edits = index.lengths[item], index.edits[item]
        begin = places[fits[hit]] - runs.offsets[run] - edits
        end = np.minimum(begin + length + 2 * edits, first[text + 1])
        begin = np.maximum(begin, first[text])
        shared = np.zeros(len(item), np.int64)
        for step in range(int((end - begin).max())):
            inside = np.flatnonzero(begin + step < end)
            shared[inside] += index.word_filter[_pairs(words[begin[inside] + step], item[inside])]
        enough = shared >= length - edits
        yield text[enough], item[enough], begin[enough], end[enough]


def _positions(words: np.ndarray) -> dict[int, int]:
    """For each word, a bit mask of its positions."""
    masks: dict[int, int] = {}
    for at, word in enumerate(words.tolist()):
        masks[word] = masks.get(word, 0) | 1 << at
    return masks


def closest(masks: dict[int, int], length: int, text: list[int]) -> tuple[int, int]:
    """The least edit distance between an item and any stretch of ``text``, and where that stretch ends.

    Keeps a column of the edit matrix as bits of its vertical differences (Myers' method).
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, edits = full, 0, length
    best, end = length, 0
    for at, word in enumerate(text, 1):
        same = masks.get(word, 0)
        carried = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(carried | up) & full, up & carried
        edits += bool(more & top) - bool(less & top)
        more, less = more << 1, less << 1
        up, down = (less | ~(same | down | more)) & full, more & (same | down) & full
        if edits < best:
            best, end = edits, at
    return best, end
