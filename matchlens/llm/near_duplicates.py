"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Two fixed permutations give a whole signature: the first places each shingle on a ring, the
second ranks the ring's places, and coordinate ``k`` reads the ranks shifted by ``k`` places.
Documents that agree on a band of coordinates are candidates. Their full shingle sets
decide. Equal sets are one node from the start, so exact copies never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.components import components
from matchlens.llm.staging import split_by_keys, staged
from matchlens.llm.words import (LOWER_ASCII, find_words, hash_words, mixed, rolling_hashes, runs_within,
                                 text_buffer, text_slices)

RING = 1 << 20
BANDS, ROWS = 32, 4
COORDINATES = BANDS * ROWS
#: Coordinates whose lowest bits must agree, of 128. At a similarity of 0.75, 112 agree on
#: average, with a standard deviation of 3.7; without similarity, 64 do.
LIKELY = 93
SHINGLES_AT_ONCE = 4096
#: Shingles that one task compares exactly; larger candidate groups are compared block by block.
BLOCK_SHINGLES = 4_000_000
#: Sets that one task compares by their sketches within a band; larger bands are compared block by block.
BLOCK_SETS = 100_000
#: Bands are sized by one set in this many. This only decides how work is dealt out, never what is compared.
SIZED_BY = 16
#: Most bands that can be listed as large. Beyond that, only bands with a larger share of all sets are.
LARGE_BANDS = 1 << 16

Batches = Iterator[pa.RecordBatch]


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Groups documents whose shingle sets are similar, directly or through others.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Texts are
    compared in lower case (A-Z only). A document's set holds its distinct runs of
    ``words`` words; with fewer words, the whole sequence is its one member. Two
    documents are linked if ``100 * intersection >= percent * union``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable over links, itself included) and ``kept``
    (``doc_id = component_id``). A NULL or blank text has an empty set and links with nothing.
    Rows that share a doc_id are one node. A row without a doc_id has a NULL
    ``component_id``, links with nothing and is kept. An empty table gives an empty result.

    A pair at the threshold of 75 is missed as a candidate with probability 5e-6; more
    similar pairs are missed far more rarely.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(spark, texts.mapInArrow(
        _sign(words), "doc_id long, n_shingles int, set_a long, set_b long, bands array<long>, sketch binary"), "signatures")
    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                 F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    sets = staged(spark, sets, "distinct-sets")
    likely = components(
        _banded(sets)
        .repartition("band").sortWithinPartitions("band", "node")
        .mapInArrow(_likely_links, "a long, b long").distinct())
    groups = staged(spark, _blocks(sets, likely), "candidate-groups")
    candidates, _ = split_by_keys(texts.withColumnRenamed("doc_id", "node"), groups, ["node"])
    links = (candidates.join(groups, "node")
             .groupBy("component", "block", "other").applyInArrow(_exact_links(words, percent), "a long, b long"))
    labels = components(links)
    resolved = (sets.select("set_a", "set_b", "node").join(labels, "node", "left")
                .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(resolved, ["set_a", "set_b"], "left")
            .select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _banded(sets: DataFrame) -> DataFrame:
    """Each set once per band: ``band``, ``node``, ``sketch``.

    A large band is cut into blocks, and each pair of its blocks becomes a band of its own, so that
    any two of its sets still meet but no task holds them all.
    """
    banded = sets.select(F.explode("bands").alias("band"), "node", "sketch")
    least = max(BLOCK_SETS, BANDS * sets.count() // LARGE_BANDS)
    seen = sets.where(F.pmod(F.xxhash64("node"), F.lit(SIZED_BY)) == 0).select(F.explode("bands").alias("band"))
    large = (seen.groupBy("band").agg((F.count("*") * SIZED_BY).alias("size")).where(F.col("size") > least)
             .select("band", F.ceil(F.col("size") / BLOCK_SETS).cast("int").alias("n_blocks")))
    large = staged(sets.sparkSession, large, "large-bands")
    if large.isEmpty():
        return banded
    own = F.pmod(F.hash("node"), F.col("n_blocks"))
    paired = (banded.join(F.broadcast(large), "band").withColumn("own", own)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .select(F.xxhash64("band", F.least("own", "with"), F.greatest("own", "with")).alias("band"), "node", "sketch"))
    return banded.join(F.broadcast(large), "band", "left_anti").unionByName(paired)


def _blocks(sets: DataFrame, likely: DataFrame) -> DataFrame:
    """Candidate groups, the large ones cut into blocks so that each pair of blocks fits one task."""
    sized = likely.join(sets.select("node", "n_shingles"), "node")
    with_first = sized.unionByName(
        likely.select(F.col("component").alias("node"), "component").distinct().join(sets.select("node", "n_shingles"), "node"))
    totals = with_first.groupBy("component").agg(
        F.ceil(F.sum(F.col("n_shingles").cast("long")) / F.lit(BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    return (with_first.select("node", "component").distinct().join(totals, "component")
            .withColumn("own", F.pmod(F.hash("node"), F.col("n_blocks")))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .select("node", "component", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other")))


def _shingles(part: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    data, offsets = text_buffer(part.column("text"))
    data = LOWER_ASCII[data]
    found = find_words(data, offsets)
    hashes = hash_words(data, found)
    runs, texts = runs_within(found.first, words)
    rolled = rolling_hashes(hashes, words)[runs]
    cuts = np.searchsorted(texts, np.arange(len(offsets)))
    for text in range(len(offsets) - 1):
        own = rolled[cuts[text]:cuts[text + 1]]
        if not len(own):
            few = hashes[found.first[text]:found.first[text + 1]]
            own = mixed(rolling_hashes(few, len(few)) + np.uint64(len(few))) if len(few) else few
        own = np.sort(own)
        new = np.ones(len(own), bool)
        new[1:] = own[1:] != own[:-1]
        yield own[new]


def _sign(words: int) -> Callable[[Batches], Batches]:
    """Fingerprints, band hashes and a 128-bit sketch of each document's shingle set."""

    def rows(batches: Batches) -> Batches:
        ranks = np.random.default_rng(20).permutation(RING).astype(np.uint32)
        ring = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES]]), COORDINATES)
        seeds = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            for part in text_slices(batch):
                sizes, firsts, seconds, lows = [], [], [], []
                for own in _shingles(part, words):
                    placed = mixed(own)
                    places = (placed >> np.uint64(44)).astype(np.int64)
                    low = np.full(COORDINATES, RING, np.uint32)
                    for at in range(0, len(places), SHINGLES_AT_ONCE):
                        np.minimum(low, ring[places[at:at + SHINGLES_AT_ONCE]].min(axis=0), out=low)
                    sizes.append(len(own))
                    firsts.append(own.sum(dtype=np.uint64))
                    seconds.append(placed.sum(dtype=np.uint64))
                    lows.append(low)
                low = np.array(lows, np.uint32).reshape(len(lows), COORDINATES)
                bands = np.tile(seeds, (len(lows), 1))
                for row in range(ROWS):
                    bands = mixed(bands * np.uint64(31) + low[:, row::ROWS].astype(np.uint64))
                sketches = np.packbits(low & 1, axis=1)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(sizes, pa.int32()),
                    pa.array(np.array(firsts, np.uint64).view(np.int64)), pa.array(np.array(seconds, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(lows) + 1, dtype=np.int32) * BANDS),
                                             pa.array(bands.view(np.int64).ravel())),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return rows


def _likely_links(batches: Batches) -> Batches:
    """Links sets that share a band and whose sketches agree.

    Rows come sorted by band. The links of a band only join up its clusters, so
    there are hardly more links than sets. A band that runs over several batches is
    clustered batch by batch, each time with every different sketch that came before.
    """
    open_band, open_nodes, open_sketches = None, np.zeros(0, np.int64), np.zeros((0, 2), np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        bands, nodes = batch.column("band").to_numpy(), batch.column("node").to_numpy()
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(-1, 2)
        if len(open_nodes) and bands[0] == open_band:
            bands = np.concatenate([np.full(len(open_nodes), open_band), bands])
            nodes, sketches = np.concatenate([open_nodes, nodes]), np.concatenate([open_sketches, sketches])
        cuts = np.append(np.flatnonzero(np.diff(bands, prepend=~bands[:1])), len(bands))
        lower, upper = [], []
        twos = cuts[:-1][np.diff(cuts) == 2]
        agree = COORDINATES - np.bitwise_count(sketches[twos] ^ sketches[twos + 1]).sum(axis=1) >= LIKELY
        lower.append(nodes[twos[agree]])
        upper.append(nodes[twos[agree] + 1])
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if end - begin > 2:
                roots = _clusters(sketches[begin:end])
                own = nodes[begin:end]
                joined = roots != np.arange(len(roots))
                lower.append(own[roots[joined]])
                upper.append(own[joined])
        last = slice(cuts[-2], None)
        different = np.unique(sketches[last], axis=0, return_index=True)[1]
        open_band, open_nodes, open_sketches = bands[-1], nodes[last][different], sketches[last][different]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(upper)), pa.array(np.concatenate(lower))], ["a", "b"])


def _clusters(sketches: np.ndarray) -> np.ndarray:
    """For each sketch, the first sketch that it reaches over agreeing pairs."""
    roots = np.arange(len(sketches))
    left = roots.copy()
    while len(left):
        root, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = COORDINATES - np.bitwise_count(sketches[left] ^ sketches[at]).sum(axis=1) >= LIKELY
            new = left[close]
            roots[new] = root
            reached.extend(new.tolist())
            left = left[~close]
    return roots


def _exact_links(words: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Joins up the documents of a candidate group by links between their full shingle sets."""

    def link(table: pa.Table) -> pa.Table:
        nodes, sets = [], []
        for batch in table.select(["node", "text"]).to_batches():
            for part in text_slices(batch):
                nodes.append(part.column("node").to_numpy())
                sets.extend(_shingles(part, words))
        nodes = np.concatenate(nodes)
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(-sizes, kind="stable")
        a, b = [], []
        left = order[sizes[order] > 0]
        members = np.concatenate([sets[i] for i in left] or [np.zeros(0, np.uint64)])
        while len(left) > 1:
            reached = [left[0]]
            members, left = members[sizes[left[0]]:], left[1:]
            while reached and len(left):
                at = reached.pop()
                own = sets[at]
                spot = np.minimum(np.searchsorted(own, members), len(own) - 1)
                starts = np.cumsum(sizes[left]) - sizes[left]
                shared = np.add.reduceat((own[spot] == members).astype(np.int64), starts)
                linked = 100 * shared >= percent * (sizes[at] + sizes[left] - shared)
                if linked.any():
                    new = left[linked]
                    a.append(nodes[new])
                    b.append(np.full(len(new), nodes[at]))
                    reached.extend(new.tolist())
                    members = members[np.repeat(~linked, sizes[left])]
                    left = left[~linked]
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    return link
