"""Stretches of text that repeat a block of words over and over, found and collapsed to one block.

A run is a stretch of words with a period: words that far apart are equal. Every run
starts a new block at a Lyndon word, the smallest rotation of the block, which is also the
longest Lyndon word at its place in alphabetical order or in the reversed one. So each place
in the text gives two candidates, and each is extended to both sides as far as its period
holds. How far two places agree is the depth of the lowest common ancestor of their leaves
in a suffix tree: one tree of the text answers it to the right, one of the reversed text to the left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlens.llm.words import find_words, text_buffer, text_slices

RUN = "struct<start:long,length:long,period:long>"

Batches = Iterator[pa.RecordBatch]


def collapse_periodic_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Finds every run of ``least_words`` words and ``least_periods`` periods or more, and keeps its first block.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are what white space
    separates. The period of a run is its smallest one, and no neighbouring word continues it.
    A word is dropped if it lies behind the first period of any run. ``least_periods`` is at least 2.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (start in words, length
    and period, by start, then period) and ``kept_text`` (the kept words joined by one space). A NULL
    or empty text has no words, no runs and an empty ``kept_text``. Repeated rows get equal
    results, a NULL doc_id stays NULL, and an empty table gives an empty result.

    Only stretches whose words all recur often enough to lie in a run get suffix trees. These
    take some 500 bytes for each word of the longest such stretch.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _collapse(least_words, least_periods), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                                               f"runs array<{RUN}>, kept_text string")


def _collapse(least_words: int, least_periods: int) -> Callable[[Batches], Batches]:
    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for part in text_slices(batch):
                found = _runs_of_texts(part.column("text"), least_words, least_periods)
                n_words, runs, kept = [], [], []
                for row, text in enumerate(part.column("text")):
                    words = (text.as_py() or "").encode().split()
                    n_words.append(len(words))
                    own = found.get(row, [])
                    runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own])
                    if own:
                        stays = np.ones(len(words), bool)
                        for start, length, period in own:
                            stays[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(stays).tolist()]
                    kept.append(b" ".join(words).decode())
                fields = [(name, pa.int64()) for name in ("start", "length", "period")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(pa.struct(fields))),
                     pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "kept_text"])

    return rows


def _runs_of_texts(texts: pa.Array, least_words: int, least_periods: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has any, by the text's place in ``texts``."""
    data, offsets = text_buffer(texts)
    words = find_words(data, offsets)
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), [
        None, pa.py_buffer(lengths), pa.py_buffer(_joined(data, words.starts, words.ends))])
    codes = strings.dictionary_encode().indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, end in _recurring_stretches(codes, owner, least_words, least_periods):
        text = int(owner[start])
        shift = start - int(words.first[text])
        found.setdefault(text, []).extend(
            (first + shift, length, period) for first, length, period in find_runs(codes[start:end], least_words, least_periods))
    return {text: sorted(runs, key=lambda run: (run[0], run[2])) for text, runs in found.items() if runs}


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    return data[np.cumsum(steps[:-1], dtype=np.int8).astype(bool)].tobytes()


def _recurring_stretches(codes: np.ndarray, owner: np.ndarray, least_words: int,
                         least_periods: int, passes: int = 8) -> list[tuple[int, int]]:
    """Stretches outside of which no run can lie.

    A run holds each of its words ``least_periods`` times or more. Words that are rarer within
    their stretch split it; what is left is judged again. Further passes only save work.
    """
    at, stretch = np.arange(len(codes)), owner
    for _ in range(passes):
        if not len(at):
            break
        _, place, counts = np.unique(stretch * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        recurs = counts[place] >= least_periods
        left, before = at[recurs], stretch[recurs]
        stretch = np.cumsum((np.diff(left, prepend=-2) != 1) | (np.diff(before, prepend=-1) != 0))
        long_enough = np.bincount(stretch)[stretch] >= least_words
        done = len(left) == len(at) and long_enough.all()
        at, stretch = left[long_enough], stretch[long_enough]
        if done:
            break
    begins = np.flatnonzero(np.diff(stretch, prepend=-1))
    ends = np.append(begins[1:], len(at))[:len(begins)] - 1
    return [(int(at[a]), int(at[b]) + 1) for a, b in zip(begins, ends, strict=True)]


def find_runs(codes: np.ndarray, least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    """All runs in a sequence of integers as (start, length, period)."""
    n = len(codes)
    symbols = np.unique(codes, return_inverse=True)[1] + 1
    right, left = SuffixTree(symbols.tolist()), SuffixTree(symbols[::-1].tolist())
    starts, nexts = [], []
    for ranks in (right.ranks, n - right.ranks):
        starts.append(np.arange(n))
        nexts.append(_next_smaller(ranks.tolist())[:n])
    start, other = np.concatenate(starts), np.concatenate(nexts)
    period = other - start
    fits = (other < n) & (least_periods * period <= n)
    start, other, period = start[fits], other[fits], period[fits]
    forth = right.common_prefixes(start, other)
    back = left.common_prefixes(n - start, n - other)
    length = period + forth + back
    enough = length >= np.maximum(least_length, least_periods * period)
    return [tuple(run) for run in np.unique(np.stack([start - back, length, period], 1)[enough], axis=0).tolist()]


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each place, the next one with a lower rank: there the longest Lyndon word from that place ends."""
    n = len(ranks)
    nexts = [n] * n
    for i in range(n - 2, -1, -1):
        rank, j = ranks[i], i + 1
        while j < n and ranks[j] > rank:
            j = nexts[j]
        nexts[i] = j
    return np.array(nexts)


class SuffixTree:
    """Ukkonen's suffix tree of a list of positive integers, ready for longest common prefixes.

    ``ranks`` holds the alphabetical rank of each suffix; the empty one at the end comes first.
    """

    def __init__(self, symbols: list[int]):
        self._build([*symbols, 0])
        self._tour()

    def _build(self, text: list[int]) -> None:
        n, width = len(text), max(text) + 1
        begins, ends, links = [0], [0], [0]
        edges: dict[int, int] = {}
        node, edge, length, pending = 0, 0, 0, 0
        for i, symbol in enumerate(text):
            unlinked = 0
            pending += 1
            while pending:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begins)
                    begins.append(i)
                    ends.append(n)
                    links.append(0)
                    parent = node
                else:
                    begin = begins[child]
                    size = ends[child] - begin
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    if text[begin + length] == symbol:
                        if unlinked:
                            links[unlinked] = node
                        length += 1
                        break
                    parent = len(begins)
                    edges[key] = parent
                    begins += (begin, i)
                    ends += (begin + length, n)
                    links += (0, 0)
                    begins[child] = begin + length
                    edges[parent * width + text[begin + length]] = child
                    edges[parent * width + symbol] = parent + 1
                if unlinked:
                    links[unlinked] = parent
                unlinked = parent
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        self._children = np.fromiter(edges.values(), np.int64, len(edges))[order]
        self._first = np.searchsorted(keys[order], np.arange(len(begins) + 1) * width)
        self._sizes = np.array(ends) - np.array(begins)
        self._n = n

    def _tour(self) -> None:
        """Walks the tree in alphabetical order and notes the shallowest node between neighbouring leaves."""
        children, first, sizes = self._children.tolist(), self._first.tolist(), self._sizes.tolist()
        suffixes, lowest, meeting = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, meets = stack.pop()
            if meets >= 0:
                meeting = meets
            depth = above + sizes[node]
            a, b = first[node], first[node + 1]
            if a == b:
                suffixes.append(self._n - depth)
                lowest.append(meeting)
                continue
            for at in range(b - 1, a, -1):
                stack.append((children[at], depth, depth))
            stack.append((children[a], depth, -1))
        self.ranks = np.empty(self._n, np.int64)
        self.ranks[suffixes] = np.arange(self._n)
        self._minima = [np.array(lowest, np.int32)]
        while 2 << len(self._minima) - 1 <= self._n:
            last, step = self._minima[-1], 1 << len(self._minima) - 1
            self._minima.append(np.minimum(last[:-step], last[step:]))

    def common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the longest common prefix of the suffixes at each pair of different places."""
        low, high = np.minimum(self.ranks[a], self.ranks[b]) + 1, np.maximum(self.ranks[a], self.ranks[b]) + 1
        level = np.frexp(high - low)[1] - 1
        common = np.zeros(len(low), np.int64)
        for k, minima in enumerate(self._minima):
            own = np.flatnonzero(level == k)
            common[own] = np.minimum(minima[low[own]], minima[high[own] - (1 << k)])
        return common
