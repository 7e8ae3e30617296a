"""Periodic runs, repeated byte strings and phrase mining against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlens.llm import suffix_repeats
from matchlens.llm.collocations import mine_collocations
from matchlens.llm.periodic_runs import collapse_periodic_runs, find_runs
from matchlens.llm.suffix_repeats import held_by_smaller, remove_repeated_strings
from tests.llm.texts import documents, frame

EMPTY = "doc_id long, text string, lang string"


def expected_runs(words, least, periods):
    found = []
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            block = words[start:end]
            shorter = any(all(a == b for a, b in zip(block, block[q:])) for q in range(1, period))
            if length >= max(least, periods * period) and not shorter:
                found.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 40))]
        words += words[:rng.randrange(1, 7)] * rng.randrange(8)
        for least, periods in ((1, 2), (6, 3)):
            got = sorted(find_runs(np.array(words), least, periods), key=lambda run: (run[0], run[2]))
            assert got == expected_runs(words, least, periods)


def test_collapsed_texts_equal_brute_force(spark):
    rows = documents(seed=4)
    rng = random.Random(5)
    for i in range(20):
        block = [f"b{rng.randrange(9)}" for _ in range(rng.randrange(1, 12))]
        rows.append((2000 + i, " ".join(["start", *block * rng.randrange(2, 30), *block[:2], "end"]), None, None, None, None))
    rows += [rows[-1], (None, "go " * 30, None, None, None, None)]
    got = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["kept_text"])
           for r in collapse_periodic_runs(frame(spark, rows)).collect()]
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = expected_runs(words, 24, 3) if len(words) < 5000 else []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(len(w[2]) for w in want) > 10


def expected_strings(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first = {}
    for doc_id, text in texts:
        for i in range(len(text) - width + 1):
            key = text[i:i + width]
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in texts:
        cut = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if first[text[i:i + width]] < doc_id:
                cut[i:i + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", cut)]
        out.append((doc_id, len(text), spans, bytes(b for b, c in zip(text, cut, strict=True) if not c)))
    return sorted(out)


@pytest.mark.parametrize("common_slices", [500, 0])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, common_slices):
    """Also with every anchor taken for a very common one, and many small slices and buckets."""
    monkeypatch.setattr(suffix_repeats, "COMMON_SLICES", common_slices)
    monkeypatch.setattr(suffix_repeats, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(suffix_repeats, "SUFFIX_BUCKET_BYTES", 50_000)
    monkeypatch.setattr(suffix_repeats, "ANCHOR_BUCKET_BYTES", 50_000)
    rows = documents(seed=6)
    rows += [(5000, rows[3][1], *rows[3][2:]), (5000, rows[3][1], *rows[3][2:]), (5001, "é" * 40, *rows[0][2:]), (5002, "xé" + "é" * 30, *rows[0][2:])]
    got = sorted((r["doc_id"], r["n_bytes"], [tuple(s) for s in r["removed"] or ()], bytes(r["kept"]))
                 for r in remove_repeated_strings(frame(spark, rows)).collect())
    want = expected_strings(rows, 50)
    assert got == want
    assert sum(len(w[2]) for w in want) > 20


def test_strings_without_id_come_first(spark):
    text = "a passage that is well over fifty bytes long, and is given several times"
    rows = [(None, text), (4, text), (4, text + " and goes on"), (9, text[:50])]
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in got) == [(0, text), (4, ""), (4, " and goes on"), (9, "")]


def test_cover_finds_equal_strings_at_any_two_places():
    rng = np.random.default_rng(7)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    strings, ids = np.arange(2900), rng.integers(0, 50, 2900)
    for width in (12, 17, 23):
        lowest = {}
        for i in strings:
            key = data[i:i + width].tobytes()
            lowest[key] = min(lowest.get(key, 99), ids[i])
        want = [ids[i] > lowest[data[i:i + width].tobytes()] for i in strings]
        assert held_by_smaller(data, strings, ids, width).tolist() == want


def expected_phrases(rows, least, top):
    n, counts = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and candidates[p[i:j]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("budget", [500_000, 20])
def test_phrases_equal_brute_force(spark, budget):
    """Also with parts so small that most prefixes are extended."""
    rng = random.Random(8)
    rows = [(d, t, rng.choice(["xx", "yy", None]), *rest) for d, t, _, *rest in documents(seed=9)] * 2
    got = sorted(tuple(r) for r in mine_collocations(frame(spark, rows), least=6, top=60, suffixes_per_part=budget).collect())
    assert got == expected_phrases(rows, 6, 60)
    assert {len(r[2].split(" ")) for r in got} >= {2, 3, 5}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], EMPTY)
    assert collapse_periodic_runs(empty).count() == 0
    assert remove_repeated_strings(empty).count() == 0
    assert mine_collocations(empty).count() == 0
