"""Token files, token counts and top-k search against direct computation."""

from __future__ import annotations

import os

import numpy as np
import pytest

from matchlens.llm import varints
from matchlens.llm.token_counts import section_of, section_token_counts
from matchlens.llm.token_files import default_tokenizer, read_token_files, write_token_files
from matchlens.llm.top_k import top_k_by_inner_product
from tests.llm.texts import documents, frame


def test_varints_round_trip():
    rng = np.random.default_rng(1)
    for bits in (1, 8, 9, 16, 17, 24, 32):
        for n in (0, 1, 3, 4, 1001):
            values = rng.integers(0, 1 << bits, n, dtype=np.uint64).astype(np.uint32)
            assert (varints.decode(*varints.encode(values), n) == values).all()


def whole_ids(rows, path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_return_the_ids_of_whole_texts(spark, name):
    path = os.path.join(os.path.dirname(default_tokenizer()), name)
    rows = [*documents(seed=3), (2, "ends with <|endoftext|> it's 12,5 é é", None, None, None, None)]
    want = whole_ids(rows, path)
    got = read_token_files(write_token_files(frame(spark, rows), path)).orderBy("doc_id").collect()
    start = 0
    for row in got:
        assert row["ids"] == [*want[row["doc_id"]], 2]
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]))
        start += row["n_tokens"]
    assert len(got) == len(rows)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_section_counts_add_up(spark, name):
    path = os.path.join(os.path.dirname(default_tokenizer()), name)
    rows = documents(seed=4)
    totals = {r["doc_id"]: r["n"] for r in section_token_counts(frame(spark, rows), path).groupBy("doc_id").agg({"n_tokens": "sum"})
              .withColumnRenamed("sum(n_tokens)", "n").collect()}
    assert totals == {d: len(ids) for d, ids in whole_ids(rows, path).items()}


def test_crossing_tokens_go_to_the_larger_share():
    spans = np.array([[0, 4], [4, 10], [12, 14]])
    starts, ends = np.array([0, 3, 2, 3, 10, 9, 13]), np.array([4, 6, 6, 5, 12, 13, 20])
    assert section_of(starts, ends, spans).tolist() == [0, 1, 0, 0, -1, 1, 2]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (900, 12))
    vectors[100:400] = vectors[7]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [1, None]), (5002, [1, 2]), (None, [1] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = table.where("vec_id % 100 = 7 or vec_id = 5002")
    got = {}
    for r in top_k_by_inner_product(table, queries).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = {}
    for q in range(7, 900, 100):
        scores = vectors @ vectors[q]
        want[q] = [(i, scores[i]) for i in sorted(range(900), key=lambda i: (-scores[i], i)) if i != q][:10]
    assert got == want
