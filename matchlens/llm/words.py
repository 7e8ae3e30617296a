"""Words of whole texts as NumPy arrays: where they lie, and 64-bit hashes of words and word runs.

A word is a run of bytes other than space and the control characters tab to
carriage return, so every function works on UTF-8 bytes without decoding.
All functions take the texts of one Arrow batch at once; ``text_slices`` cuts a
batch so that the arrays made from it stay small whatever the texts' lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LONG_WORD = 256

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15 | 5
BASE_INVERSE = pow(BASE, -1, 1 << 64)
TAIL_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Byte positions of all words; text ``i`` owns words ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text",
                most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts ``batch`` into runs of rows with about ``most_bytes`` of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > begin and total + size > most_bytes:
            yield batch.slice(begin, row - begin)
            begin, total = row, 0
        total += size
    if begin < len(sizes):
        yield batch.slice(begin)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and the offset at which each text begins (NULL is empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Finds the words of the texts that ``text_buffer`` returned; no word spans two texts."""
    inside = ~IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), np.uint64, padded, 0, (1,))
    lengths = words.ends - words.starts
    hashes = mixed(lengths.astype(np.uint64) ^ (eights[words.starts] & TAIL_MASKS[np.minimum(lengths, 8)]) * np.uint64(BASE))
    longer, at = np.flatnonzero(lengths > 8), 8
    while len(longer) and at < LONG_WORD:
        left = np.minimum(lengths[longer] - at, 8)
        hashes[longer] = mixed(hashes[longer] * np.uint64(BASE) ^ (eights[words.starts[longer] + at] & TAIL_MASKS[left]))
        at += 8
        longer = longer[lengths[longer] > at]
    for word in longer.tolist():
        digest = hashlib.blake2b(data[words.starts[word]:words.ends[word]].tobytes(), digest_size=8)
        hashes[word] = int.from_bytes(digest.digest(), "little")
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``width`` values, from one running sum.

    Value ``i`` counts ``BASE ** i``; the difference of two running sums, divided by the
    power at its start, is the same for equal runs wherever they begin.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers = np.full(len(hashes), BASE, np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    unshifted = np.full(n, BASE_INVERSE, np.uint64).cumprod()
    return mixed((sums[width:] - sums[:-width]) * unshifted)


def runs_within(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the runs of ``width`` words that lie in one text, and the text of each."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    skipped = first[:-1] - (np.cumsum(counts) - counts)
    return np.arange(len(texts)) + skipped[texts], texts
