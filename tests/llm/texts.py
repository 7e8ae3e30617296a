"""Small made-up documents with every kind of oddity, shared by the tests."""

from __future__ import annotations

import random

WORDS = "the of and river stone light über café naïve run, (code) x1 Grün 東京 zebra".split() + [f"w{i}" for i in range(300)]
SCHEMA = "doc_id long, text string, lang string, bucket int, node string, _word string"


def sentence(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "\t", "  "]) for _ in range(n))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents with shared passages, exact and near copies, NULLs, blanks and a very long text."""
    rng = random.Random(seed)
    passage = sentence(rng, 30)
    texts = [sentence(rng, rng.randrange(1, 90)) for _ in range(n)]
    texts += [texts[i] for i in range(0, 12, 3)] + [f"{t} more words" for t in texts[:10]]
    texts += [f"{sentence(rng, 15)} {passage} {sentence(rng, 15)}" for _ in range(8)]
    texts += [None, "", " \n\t", "one", "One two three four", "one two three four", "a b c d e", sentence(rng, 30_000), "same " * 100]
    rng.shuffle(texts)
    # Further columns have names that the operators use inside.
    return [(3 * i + 1, t, "xx", 1, "extra", "clash") for i, t in enumerate(texts)]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
