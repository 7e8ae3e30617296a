"""Phrases whose words occur together more often than their parts would by chance.

Phrases are counted with suffix trees cut off after a few words, which are built in independent
parts. First, words, pairs and triples of words too rare for any counted phrase are ruled out. What is
left of the text after each word, down to the depth of the tree, is one suffix. Prefixes of
suffixes are then grouped so that each group fits into one task's memory; prefixes too frequent
for that are extended by a word. Each group builds its own subtree, and the count of a
phrase is the total of the leaves below its node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.packing import buckets_for, planes, unplanes
from matchlens.llm.staging import staged
from matchlens.llm.words import LOWER_ASCII, Words, hash_words, mixed, text_buffer, text_slices

SLICE_BYTES = 4 << 20
FILTER_BITS = 1 << 23
BUCKET_BYTES = 16 << 20
HELD_PHRASES = 400_000
SUFFIX = "struct<lang:string,phrase:string,n:long>"

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[0x20, 0x09]] = True

Batches = Iterator[pa.RecordBatch]


def mine_collocations(docs: DataFrame, least: int = 100, most_words: int = 5, top: int = 2000,
                      suffixes_per_part: int = 500_000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored. Letters A-Z are lowered,
    texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and
    tabs. Candidates are runs of 2 to ``most_words`` words within a piece that occur ``least``
    times or more in their language. Cutting a candidate in two compares its count ``a`` with
    those of its parts, ``l`` and ``r``: ``floor(1000 * a * n / (l * r))``, where ``n`` counts the
    language's words. The lowest-scoring cut counts, ties going to the shorter first part.
    Candidates that never occur outside one longer candidate are left out.

    Returns ``lang``, ``rank`` (from 1; ties by higher ``a``, then by phrase), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``. A NULL language is ``und``; a NULL or empty text has no words;
    repeated rows count each time; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = staged(spark, texts.mapInArrow(_count_words, "lang string, phrase string, n long")
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("f")), "word-counts")
    frequent = words.where(F.col("f") >= least)
    word_filter = _bit_filter(frequent.mapInArrow(_word_slots, "slot long"))
    buckets = buckets_for(docs, BUCKET_BYTES)
    grams = (texts.mapInArrow(_send_grams(word_filter, buckets), "bucket int, hashes binary, counts binary")
             .groupBy("bucket").applyInArrow(_frequent_grams(least, buckets), "slot long"))
    gram_filter = _bit_filter(grams)
    suffixes = staged(spark, texts.mapInArrow(_suffixes(gram_filter, most_words, buckets), f"bucket int, suffixes array<{SUFFIX}>")
                      .groupBy("bucket").applyInArrow(_unpacked, "lang string, phrase string, n long"), "suffixes")
    nodes = (_in_parts(suffixes, most_words, suffixes_per_part).groupBy("depth", "bin", "part")
             .applyInArrow(_subtree(least, most_words), "lang string, phrase string, f long")
             .groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    candidates = staged(spark, nodes, "phrase-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    scored = _lowest_cuts(_not_within_longer(candidates), candidates.unionByName(frequent), totals)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _not_within_longer(candidates: DataFrame) -> DataFrame:
    """Leaves out phrases that a longer one contains equally often.

    If any longer phrase does, so does one that is longer by a single word.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "),
                    F.array_join(F.slice(words, F.lit(2), F.size(words) - 1), " "))
    within = candidates.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), "f").distinct()
    return candidates.join(within, ["lang", "phrase", "f"], "left_anti")


def _lowest_cuts(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    def exact(column: str) -> Column:
        return F.col(column).cast("decimal(19,0)")

    cuts = (phrases.withColumn("words", F.split("phrase", " "))
            .select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest")))
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    joined = (cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(totals, "lang")
              .withColumn("together", exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"))
              .withColumn("apart", exact("l") * exact("r"))
              .withColumn("score", F.expr("together div apart")))
    return (joined.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score"))


def _bit_filter(slots: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bit of every ``slot`` set; unset bits rule a value out."""
    masks = (slots.select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("mask"))
             .groupBy("at").agg(F.bit_or("mask").alias("mask")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[masks["at"].to_numpy()] = masks["mask"].to_numpy()
    return bits.view(np.uint8)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(strings)
    return hash_words(data, Words(offsets[:-1], offsets[1:], offsets))


def _in_language(words: np.ndarray, languages: np.ndarray) -> np.ndarray:
    return mixed(words ^ mixed(languages))


def _word_slots(batches: Batches) -> Batches:
    for batch in batches:
        hashes = _in_language(_hash_strings(batch.column("phrase")), _hash_strings(batch.column("lang")))
        yield pa.RecordBatch.from_arrays([pa.array((hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64))], ["slot"])


class _Slice:
    """The words of some texts: as strings, hashed, with their language, and whether the next one follows in the piece."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = text_buffer(part.column("text"))
        data = LOWER_ASCII[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~ENDS_WORD[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.data = data
        self.texts = np.searchsorted(offsets, self.starts, side="right") - 1
        piece = np.cumsum(ENDS_PIECE[data], dtype=np.int64)[self.starts]
        self.followed = np.zeros(len(piece), bool)
        self.followed[:-1] = (piece[1:] == piece[:-1]) & (self.texts[1:] == self.texts[:-1])
        lengths = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        self.words = pa.LargeStringArray.from_buffers(
            len(piece), pa.py_buffer(lengths), pa.py_buffer(data[inside[1:-1]].tobytes()))
        self.langs = part.column("lang")

    def lang_column(self, at: np.ndarray | slice = slice(None)) -> pa.Array:
        return self.langs.dictionary_encode().take(pa.array(self.texts[at]))

    def hashes(self) -> np.ndarray:
        words = hash_words(self.data, Words(self.starts, self.ends, self.starts))
        return _in_language(words, _hash_strings(self.langs)[self.texts])



def _slices(batches: Batches) -> Iterator[_Slice]:
    for batch in batches:
        for part in text_slices(batch, most_bytes=SLICE_BYTES):
            words = _Slice(part)
            if len(words.starts):
                yield words


def _counted(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Batches:
    """Counts equal phrases of a language, over as many slices as fit into memory."""
    held: list[pa.Table] = []
    for langs, phrases in parts:
        counted = pa.table({"lang": langs, "phrase": phrases}).group_by(["lang", "phrase"]).aggregate([([], "count_all")])
        held.append(pa.table({"lang": counted["lang"].cast(pa.string()), "phrase": counted["phrase"].cast(pa.string()),
                              "n": counted["count_all"]}))
        if sum(map(len, held)) > HELD_PHRASES:
            held = [_added_up(held)]
            if len(held[0]) > HELD_PHRASES // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _added_up(held).to_batches()


def _added_up(tables: list[pa.Table]) -> pa.Table:
    return (pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
            .rename_columns(["lang", "phrase", "n"]))


def _count_words(batches: Batches) -> Batches:
    yield from _counted((part.lang_column(), part.words) for part in _slices(batches))


def _gram_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pair and of the three words that begin at each word, as far as there are any."""
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    return pairs, mixed(pairs[:-1] * np.uint64(5) + words[2:])


def _slots(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """What is left of hashes after their bucket is known: 32 bits tell the few of a bucket apart."""
    return (hashes // np.uint64(buckets)).astype(np.uint32)


def _send_grams(word_filter: np.ndarray, buckets: int) -> Callable[[Batches], Batches]:
    """Counts pairs and triples of neighbouring frequent words by hash and packs them by bucket."""

    def count(batches: Batches) -> Batches:
        for part in _slices(batches):
            words = part.hashes()
            frequent = _passes(word_filter, words)
            two = part.followed[:-1] & frequent[:-1] & frequent[1:]
            pairs, triples = _gram_hashes(words)
            hashes, counts = np.unique(np.concatenate([pairs[two], triples[two[:-1] & two[1:]]]), return_counts=True)
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order)).tolist()
            rows = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            slots, counts = _slots(hashes, buckets), counts.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[[own[0] for own in rows]] if rows else [], pa.int32()),
                 pa.array([planes(slots[own]) for own in rows], pa.binary()),
                 pa.array([planes(counts[own]) for own in rows], pa.binary())], ["bucket", "hashes", "counts"])

    return count


def _frequent_grams(least: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Equal hashes only raise a count, so no frequent pair or triple is missed."""

    def find(table: pa.Table) -> pa.Table:
        slots = np.concatenate([unplanes(x, np.uint32) for x in table["hashes"].to_pylist()])
        counts = np.concatenate([unplanes(x, np.uint32) for x in table["counts"].to_pylist()])
        order = np.argsort(slots, kind="stable")
        begins = np.flatnonzero(np.diff(slots[order].astype(np.int64), prepend=-1))
        often = np.add.reduceat(counts[order].astype(np.int64), begins) >= least
        found = slots[order[begins[often]]].astype(np.int64) * buckets + table["bucket"][0].as_py()
        return pa.table({"slot": found & (FILTER_BITS - 1)})

    return find


def _suffixes(gram_filter: np.ndarray, most_words: int, buckets: int) -> Callable[[Batches], Batches]:
    """From each word on, the text up to the depth of the tree or the first words too rare for any phrase.

    Equal suffixes of all tasks meet in one bucket; a task sends each bucket one row.
    """

    def phrases(part: _Slice) -> tuple[pa.Array, pa.Array]:
        n = len(part.starts)
        pairs, triples = (_passes(gram_filter, hashes) for hashes in _gram_hashes(part.hashes()))
        follows, goes_on = np.zeros(n + most_words, bool), np.zeros(n + most_words, bool)
        follows[:n - 1] = part.followed[:-1] & pairs
        goes_on[:len(triples)] = triples
        at = np.flatnonzero(follows)
        columns, open_ = [part.words.take(pa.array(at))], np.ones(len(at), bool)
        for depth in range(1, most_words):
            open_ = open_ & follows[at + depth - 1]
            if depth > 1:
                open_ = open_ & goes_on[at + depth - 2]
            columns.append(part.words.take(pa.array(at + depth, mask=~open_)))
        return part.lang_column(at), pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string()), null_handling="skip")

    def cut(batches: Batches) -> Batches:
        for counted in _counted(phrases(part) for part in _slices(batches)):
            bucket = (_hash_strings(counted.column("phrase")) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
            rows = counted.take(pa.array(order)).to_struct_array()
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[order[cuts[:-1]]]), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), rows)], ["bucket", "suffixes"])

    return cut


def _unpacked(table: pa.Table) -> pa.Table:
    rows = pa.chunked_array([chunk.flatten() for chunk in table["suffixes"].chunks])
    return _added_up([pa.Table.from_struct_array(rows)])


def _in_parts(suffixes: DataFrame, most_words: int, budget: int) -> DataFrame:
    """Gives each suffix the group of its prefix: ``depth`` (words in the prefix), ``bin`` and ``part``.

    Groups hold at most ``budget`` suffixes and one more prefix of up to as many. Bins only
    let the running totals behind the groups be computed side by side.
    """
    bins = 1 + suffixes.count() // (64 * budget)
    running = Window.partitionBy("bin").orderBy("lang", "prefix").rowsBetween(Window.unboundedPreceding, -1)
    placed, rest = [], suffixes
    for depth in range(1, most_words + 1):
        rest = rest.withColumn("prefix", F.substring_index("phrase", " ", depth))
        sizes = rest.groupBy("lang", "prefix").agg(F.count("*").alias("size"))
        parts = (sizes.where(F.col("size") <= budget).withColumn("bin", F.pmod(F.hash("lang", "prefix"), F.lit(bins)))
                 .select("lang", "prefix", "bin", F.floor(F.coalesce(F.sum("size").over(running), F.lit(0)) / budget).alias("part")))
        placed.append(rest.join(parts, ["lang", "prefix"]).select("lang", "phrase", "n", F.lit(depth).alias("depth"), "bin", "part"))
        larger = sizes.where(F.col("size") > budget)
        if larger.isEmpty():
            break
        rest = rest.join(larger, ["lang", "prefix"], "left_semi").select(*suffixes.columns)
    whole = placed[0]
    for more in placed[1:]:
        whole = whole.unionByName(more)
    return whole


def _subtree(least: int, most_words: int) -> Callable[[pa.Table], pa.Table]:
    """Sorts a group's suffixes into a tree and returns its nodes of two words or more with their leaf totals.

    Nodes above the group's prefixes have further leaves in other groups; all others are complete.
    """

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words = pc.split_pattern(table["phrase"], " ").combine_chunks()
        codes = words.flatten().dictionary_encode().indices.to_numpy()
        first, sizes = words.offsets.to_numpy()[:-1], pc.list_value_length(words).to_numpy()
        levels = [table["lang"].combine_chunks().dictionary_encode().indices.to_numpy()]
        for depth in range(most_words):
            present = sizes > depth
            levels.append(np.where(present, codes[np.where(present, first + depth, 0)], -1))
        order = np.lexsort(levels[::-1])
        leaves = table["n"].to_numpy()[order]
        prefix = table["depth"][0].as_py()
        begins = np.zeros(len(order), bool)
        begins[0] = True
        found = []
        for depth, level in enumerate(levels):
            begins[1:] |= level[order[1:]] != level[order[:-1]]
            if depth < 2:
                continue
            at = np.flatnonzero(begins)
            totals = np.add.reduceat(leaves, at)
            kept = (sizes[order[at]] >= depth) & ((totals >= least) | (depth < prefix))
            rows = pa.array(order[at[kept]])
            phrases = pc.binary_join(pc.list_slice(words.take(rows), 0, depth), " ")
            found.append(pa.table({"lang": table["lang"].take(rows), "phrase": phrases, "f": totals[kept]}))
        return pa.concat_tables(found)

    return build
