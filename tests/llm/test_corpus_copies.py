"""Repeated passages and near-duplicates against brute force."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from matchlens.llm import near_duplicates
from matchlens.llm.components import components
from matchlens.llm.near_duplicates import near_duplicate_groups
from matchlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import documents, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_removal(rows, width=20):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        cut = [False] * len(words)
        for i in range(len(words) - width + 1):
            run = tuple(words[i:i + width])
            if run in seen:
                cut[i:i + width] = [True] * width
            seen.add(run)
        out[doc_id] = (len(words), sum(cut), " ".join(w for w, c in zip(words, cut, strict=True) if not c))
    return out


def test_repeated_passages_equal_brute_force(spark):
    rows = documents()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert got == expected_removal(rows)
    assert sum(r[1] for r in got.values()) > 500


def test_repeated_and_unnamed_rows(spark):
    text = " ".join(f"v{i}" for i in range(25))
    rows = [(5, text), (5, text), (None, text), (7, f"{text} end")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"], r["kept_text"]) for r in got) == [
        (0, 0, text), (5, 25, ""), (5, 25, ""), (7, 25, "end")]


def expected_groups(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(sets[d]), root(d), root(d) == d) for d in ids}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rows = documents(seed=2)
    # A made-up chain: each text changes one more word, so only neighbours are similar.
    words = [f"c{i}" for i in range(60)]
    for step in range(12):
        words[5 * step] = f"changed{step}"
        rows.append((1000 + step, " ".join(words), None, None, None, None))
    want = expected_groups(rows)
    for block in (near_duplicates.BLOCK_SHINGLES, 100):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(frame(spark, rows)).collect()}
        assert got == want
    assert want[1011][1] == 1000


def test_large_bands_and_hot_nodes_lose_no_link(spark, monkeypatch):
    """Made-up near copies of one text, so that every band is large, compared in small blocks."""
    words = [f"n{i}" for i in range(80)]
    rows = [(i, " ".join([*words[:i % 70], f"own{i}", *words[i % 70 + 1:]]), None, None, None, None) for i in range(1, 200)]
    rows += documents(seed=3)[:60]
    rows = list({r[0]: r for r in rows}.values())
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 40)
    monkeypatch.setattr(near_duplicates, "SIZED_BY", 2)
    sets = spark.createDataFrame([(i, [7, i], b"s") for i in range(100)], "node long, bands array<long>, sketch binary")
    parts = near_duplicates._banded(sets).groupBy("band").agg({"node": "collect_set"}).collect()
    assert max(len(r[1]) for r in parts) < 100
    met = {(a, b) for r in parts for a in r[1] for b in r[1]}
    assert len(met) == 100 * 100
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(frame(spark, rows)).collect()}
    assert got == expected_groups(rows)


def test_a_band_keeps_its_links_over_many_small_batches():
    """Made-up sketches in a chain, of which each agrees with its neighbours alone."""
    rng = np.random.default_rng(1)
    bits = [rng.integers(0, 2, 128).astype(np.uint8)]
    for step in range(30):
        bits.append(bits[-1].copy())
        bits[-1][4 * step:4 * step + 16] ^= 1
    order = rng.permutation(len(bits))
    rows = pa.table({"band": np.zeros(len(bits), np.int64), "node": np.arange(len(bits)),
                     "sketch": pa.array([np.packbits(bits[i]).tobytes() for i in order], pa.binary())})

    def groups(size):
        root = list(range(len(bits)))
        for batch in near_duplicates._likely_links(iter(rows.to_batches(max_chunksize=size))):
            for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                root = [root[a] if r == root[b] else r for r in root]
        return len(set(root))

    assert groups(1) == groups(2) == groups(7) == groups(100) < len(bits)


def test_documents_without_id_are_kept(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in got) == [(0, None, True), (4, 4, True), (9, 4, False)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).count() == 0
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {n: c for n, c in got.items() if n != c} == {**{i: 100 for i in range(101, 161)}, **{i: 500 for i in range(501, 700)}}
