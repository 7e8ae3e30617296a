"""Exact top-k search by inner product, reading sorted lists without random access.

For every component there is a list of the vectors in order of that component. All lists are read
from both ends, deeper and deeper, by all queries of a group together. What has been read,
and the values where reading stands, give each vector a lower and an upper bound of its score
for every query, by a few matrix products. A query stops reading when all but a few vectors have an
upper bound below its k-th best lower bound; the few are then scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_AT_ONCE = 8192
QUERIES_AT_ONCE = 8192
QUERIES_A_PRODUCT = 256
#: How far lists are read from each end, as shares of their length; at a half they are read in full.
DEPTHS = (1 / 8, 1 / 4, 3 / 8, 1 / 2)


def top_k_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Both frames need ``vec_id`` (integer) and ``vector`` (array of integers); other columns are
    ignored. Rows with a NULL id, a NULL vector or a NULL component take no part. A
    query does not find vectors with its own id, nor vectors of another length. Ties go to
    the smaller vec_id. Queries that are equal in id and vector are asked once.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows if fewer
    vectors qualify.

    Vectors and queries meet in blocks of bounded size. Each block returns its own ``k`` best.
    """
    valid = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    columns = ["cast(vec_id as long) vec_id", "cast(vector as array<long>) vector", "size(vector) as dims"]
    vectors = vectors.where(valid).selectExpr(*columns)
    queries = queries.where(valid).selectExpr(*columns, "xxhash64(vector) variant").distinct()
    n_blocks = -(-vectors.count() // VECTORS_AT_ONCE)
    n_groups = -(-queries.count() // QUERIES_AT_ONCE)
    keys = ["dims", "block", "group"]

    def dealt(frame: DataFrame, own: str, others: str, n_own: int, n_others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.hash("vec_id"), F.lit(max(n_own, 1))))
                .withColumn(others, F.explode(F.sequence(F.lit(0), F.lit(max(n_others, 1) - 1)))))

    found = (dealt(vectors, "block", "group", n_blocks, n_groups).groupBy(*keys)
             .cogroup(dealt(queries, "group", "block", n_groups, n_blocks).groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, variant long, vec_id long, score long"))
    best = Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], []]
        if len(vectors) and len(queries):
            ids, values = vectors.column("vec_id").to_numpy(), _matrix(vectors)
            lists = SortedLists(values)
            query_ids, variants, asked = queries.column("vec_id").to_numpy(), queries.column("variant").to_numpy(), _matrix(queries)
            for begin in range(0, len(queries), QUERIES_A_PRODUCT):
                part = slice(begin, begin + QUERIES_A_PRODUCT)
                own = ids[:, None] == query_ids[part]
                for at, rows in lists.candidates(asked[part], own, k):
                    at += begin
                    rows = rows[ids[rows] != query_ids[at]]
                    scores = values[rows] @ asked[at]
                    best = np.lexsort((ids[rows], -scores))[:k]
                    for column, found in zip(out, (np.full(len(best), query_ids[at]), np.full(len(best), variants[at]),
                                                   ids[rows[best]], scores[best]), strict=True):
                        column.append(found)
        return pa.table({name: np.concatenate(column) if column else pa.array([], pa.int64())
                         for name, column in zip(("query_id", "variant", "vec_id", "score"), out, strict=True)})

    return search


class SortedLists:
    """Vectors (rows of ``values``) with, for each component, their order by it."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(float)
        lists = np.argsort(values, axis=0, kind="stable")
        self.ordered = np.take_along_axis(self.values, lists, axis=0)
        self.places = np.empty_like(lists)
        np.put_along_axis(self.places, lists, np.arange(len(values))[:, None], axis=0)

    def candidates(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the vectors that may be among its ``k`` best once outsiders can't qualify any more.

        ``own`` marks vectors that a query must not find.
        """
        n = len(self.values)
        if n <= 4 * k:
            yield from ((at, np.arange(n)) for at in range(len(queries)))
            return
        open_, weights, known = np.arange(len(queries)), queries.astype(float), np.zeros((n, len(queries)))
        unread = np.ones(self.values.shape, bool)
        for share in DEPTHS:
            depth = -int(-n * share // 1)
            left = (self.places >= depth) & (self.places < n - depth)
            known += np.where(unread & ~left, self.values, 0) @ weights.T
            unread = left
            ends = weights * self.ordered[depth - 1], weights * self.ordered[n - depth]
            upper = known + left @ np.maximum(*ends).T
            lower = np.where(own[:, open_], -np.inf, known + left @ np.minimum(*ends).T)
            bar = np.partition(lower, n - k, axis=0)[n - k]
            # Floating-point sums may be off by far less than this.
            may_qualify = upper >= bar - 1e-9 * np.abs(upper).max(axis=0)
            stops = (may_qualify.sum(axis=0) <= max(4 * k, n // 32)) | (share == DEPTHS[-1])
            yield from ((int(open_[at]), np.flatnonzero(may_qualify[:, at])) for at in np.flatnonzero(stops))
            open_, weights, known = open_[~stops], weights[~stops], known[:, ~stops]
            if not len(open_):
                return
