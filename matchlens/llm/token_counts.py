"""Token counts of the sections of documents, from one encoding of each whole text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlens.llm.tokenizing import TextEncoder, shared_encoder
from matchlens.llm.words import text_slices

Sections = Callable[[str], list[tuple[int, int]]]


def lines(text: str) -> list[tuple[int, int]]:
    """Character spans of the lines that are not empty, without their line ends."""
    found, at = [], 0
    for line in text.split("\n"):
        if line:
            found.append((at, at + len(line)))
        at += len(line) + 1
    return found


def section_token_counts(docs: DataFrame, tokenizer: str, sections: Sections = lines) -> DataFrame:
    """Counts the tokens of each section as they are in the whole text.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. ``sections`` gives
    the character spans of a text's sections, in order and without overlap. A token belongs
    to the section that holds most of its characters, and to the earlier one in a tie.

    Returns ``doc_id``, ``section`` (from 1), ``start``, ``end`` and ``n_tokens``. Tokens that touch no
    section are counted in a further row whose ``section`` is NULL; a document without
    sections, such as one with a NULL or empty text, has that row alone. The counts of a
    document thus add up to its length in tokens. Repeated rows give repeated results;
    an empty table gives an empty result.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                yield _count(part, encoder, sections)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        rows, "doc_id long, section int, start int, end int, n_tokens long")


def _count(part: pa.RecordBatch, encoder: TextEncoder, sections: Sections) -> pa.RecordBatch:
    tokens = encoder.encode(part.column("text"))
    owners, numbers, spans, counts = [], [], [], []
    for text, value in enumerate(part.column("text").to_pylist()):
        found = sections(value or "")
        own = slice(tokens.first[text], tokens.first[text + 1])
        per = section_of(tokens.starts[own], tokens.ends[own], np.array(found, np.int64).reshape(-1, 2))
        sums = np.bincount(per + 1, minlength=len(found) + 1).tolist()
        outside = [None] if sums[0] or not found else []
        numbers += [*range(1, len(found) + 1), *outside]
        spans += [*found, *((None, None) for _ in outside)]
        counts += [*sums[1:], *(sums[0] for _ in outside)]
        owners += [text] * (len(found) + len(outside))
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id").take(pa.array(owners, pa.int64())), pa.array(numbers, pa.int32()),
         pa.array([a for a, _ in spans], pa.int32()), pa.array([b for _, b in spans], pa.int32()), pa.array(counts, pa.int64())],
        ["doc_id", "section", "start", "end", "n_tokens"])


def section_of(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The index of the section that holds most of each token, -1 if none holds any of it."""
    if not len(spans):
        return np.full(len(starts), -1)
    first = np.searchsorted(spans[:, 1], starts, side="right")
    last = np.searchsorted(spans[:, 0], ends, side="left") - 1
    owner = np.where(first <= last, first, -1)
    for token in np.flatnonzero(first < last).tolist():
        some = np.arange(first[token], last[token] + 1)
        shares = np.minimum(spans[some, 1], ends[token]) - np.maximum(spans[some, 0], starts[token])
        owner[token] = some[np.argmax(shares)]
    return owner
