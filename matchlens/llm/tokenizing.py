"""Whole texts to token ids, encoding each distinct word once per task."""

from __future__ import annotations

import os
import sys
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchlens.llm.words import find_words, hash_words, text_buffer

#: Words remembered by one Python worker; beyond it the memory starts anew.
MOST_WORDS = 2_000_000
#: Texts whose encodings are held at once; each is far larger than its ids.
ENCODINGS_AT_ONCE = 4096
PROBE = "Two words, it's a  test.\n<x> ok"


class Tokens(NamedTuple):
    """Ids of all tokens, text ``i``'s own from ``first[i]`` to ``first[i + 1]``, and their characters if asked for."""

    ids: np.ndarray
    first: np.ndarray
    starts: np.ndarray | None
    ends: np.ndarray | None


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``first[i] ... first[i] + counts[i] - 1`` for each ``i``, one after another."""
    skipped = first - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(skipped, counts)


def shared_encoder(path: str, spans: bool = True) -> TextEncoder:
    """The worker's encoder for a tokenizer file.

    Spark runs many tasks in one Python worker, but unpickles their functions, and with them
    this module's variables, anew. What should outlive a task is kept in a module of its own.
    """
    memory = vars(sys.modules.setdefault("matchlens_worker_memory", ModuleType("matchlens_worker_memory")))
    key = f"{path}:{spans}"
    if key not in memory:
        memory[key] = TextEncoder(path, spans)
    return memory[key]


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, without special tokens.

    If the tokenizer drops white space, no token or merge spans two words. The ids of a
    text are then those of its words, each encoded once and remembered. Other
    tokenizers get every text whole. Either way the ids equal those of the whole text. Without ``spans``, which is
    faster, the tokens' characters are not known.
    """

    def __init__(self, path: str, spans: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.spans = spans
        whole = self._encode([PROBE])[0]
        self.by_word = whole.ids == [i for e in self._encode(PROBE.split()) for i in e.ids] and not any(
            c.isspace() for t in self.tokenizer.get_added_tokens_decoder().values() for c in t.content)
        self._forget()

    def _encode(self, texts: list[str]) -> list:
        encode = self.tokenizer.encode_batch if self.spans else self.tokenizer.encode_batch_fast
        return encode(texts, add_special_tokens=False)

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.entries = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)
        self.table = np.zeros((3 if self.spans else 1, 0), np.int32)

    def _learn(self, texts: list[str]) -> None:
        counts, tables = [np.zeros(0, np.int64)], [self.table]
        for at in range(0, len(texts), ENCODINGS_AT_ONCE):
            found = self._encode(texts[at:at + ENCODINGS_AT_ONCE])
            counts.append(np.fromiter((len(e) for e in found), np.int64, len(found)))
            table = np.zeros((len(self.table), counts[-1].sum()), np.int32)
            table[0] = np.fromiter((i for e in found for i in e.ids), np.int32, table.shape[1])
            if self.spans and table.size:
                table[1:] = np.array([s for e in found for s in e.offsets], np.int32).T
            tables.append(table)
        self.table = np.concatenate(tables, axis=1)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(counts))])

    def encode(self, texts: pa.Array) -> Tokens:
        """Ids and character spans of the tokens of each text; a NULL text has none."""
        if not self.by_word:
            self._forget()
            self._learn([t or "" for t in texts.to_pylist()])
            return Tokens(self.table[0], self.first, *(self.table[1:] if self.spans else (None, None)))
        data, offsets = text_buffer(texts)
        words = find_words(data, offsets)
        hashes, at, which = np.unique(hash_words(data, words), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > MOST_WORDS:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, 0)[place] != hashes)
        if len(new):
            raw = data.tobytes()
            entries = np.arange(len(self.first) - 1, len(self.first) - 1 + len(new), dtype=np.int32)
            self._learn([raw[a:b].decode() for a, b in zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist(), strict=True)])
            self.entries = np.insert(self.entries, place[new], entries)
            self.known = np.insert(self.known, place[new], hashes[new])
            place = np.searchsorted(self.known, hashes)
        entry = self.entries[place][which]
        counts = self.first[entry + 1] - self.first[entry]
        chosen = spread(self.first[entry], counts)
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        if not self.spans:
            return Tokens(self.table[0, chosen], total[words.first], None, None)
        ids, starts, ends = self.table[:, chosen]
        characters = np.cumsum((data & 0xC0) != 0x80)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        begins = np.concatenate([np.zeros(1, np.int64), characters])[offsets[:-1]]
        shift = np.repeat(characters[words.starts] - 1 - begins[text_of], counts)
        return Tokens(ids, total[words.first], starts + shift, ends + shift)
