"""Secrets in texts: single patterns, and weak parts that only count when they occur together.

An assignment, an access key id or a long hexadecimal string is reported by itself. A user
name, a bare high-variety string or a host is harmless alone. They are reported only where an
identifier, a secret and an endpoint lie within one scope: their intervals are joined by
position, within one paragraph and a limited distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchlens.llm.words import text_slices

#: Kinds in order of report: the pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
HEX = re.compile(r"[0-9a-f]{24,}")
#: Parts that are too weak to report alone.
PARTS = {
    "identifier": re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}|\bAKIA[A-Z0-9]{12,}""",
                             re.IGNORECASE | re.ASCII),
    "secret": re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/_-]*[0-9])(?=[A-Za-z0-9+/_-]*[a-z])(?=[A-Za-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{16,}+={0,2}(?![A-Za-z0-9+/=_-])"),
    "endpoint": re.compile(r"""\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}""",
                           re.IGNORECASE | re.ASCII),
}
#: Any text with a match of the patterns above matches one of these; they are much faster to test.
HINTS = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}"
PART_HINT = r"(?i:://|host|endpoint|server)"
SCOPE = 400


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Finds the secrets of every whole text.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns ``doc_id`` and
    ``spans``, an array of ``kind``, ``start`` and ``end`` (code points, end exclusive) ordered by start and
    then kind: ``assign``, ``access``, ``hex``, ``identifier``, ``secret``, ``endpoint``. The last three
    are only reported in complementary groups. A NULL or empty text has an empty array.
    Repeated rows give repeated results; an empty table gives an empty result.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _scan, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for part in text_slices(batch):
            texts = part.column("text")
            single = pc.fill_null(pc.match_substring_regex(texts, HINTS), False).to_pylist()
            linked = pc.fill_null(pc.match_substring_regex(texts, PART_HINT), False).to_pylist()
            found = []
            for row, (one, many) in enumerate(zip(single, linked, strict=True)):
                text = texts[row].as_py() if one or many else ""
                spans = sorted([*(base_spans(text) if one else ()), *(linked_parts(text) if many else ())], key=_order)
                found.append([{"kind": s.kind, "start": s.start, "end": s.end} for s in spans])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def _order(span: Span) -> tuple[int, int]:
    return span.start, [*PATTERNS, *PARTS].index(span.kind)


def base_spans(text: str) -> list[Span]:
    """Matches of the single patterns, leftmost and without overlap per kind; too short ones are dropped."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "hex":  # a run of hexadecimal digits is matched as a whole either way
            pattern = HEX
        found += [Span(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def linked_parts(text: str) -> list[Span]:
    """Identifiers, secrets and endpoints that have both other kinds of part within their scope.

    A scope is a stretch of ``SCOPE`` characters around a secret, cut at blank lines.
    """
    parts = {kind: [Span(m.start(), m.end(), kind) for m in pattern.finditer(text)] for kind, pattern in PARTS.items()}
    if not all(parts.values()):
        return []
    breaks = [m.start() for m in re.finditer(r"\n[\x20\t]*\n", text)]
    found: set[Span] = set()
    first = {"identifier": 0, "endpoint": 0}
    at = 0
    for secret in parts["secret"]:
        while at < len(breaks) and breaks[at] < secret.start:
            at += 1
        low = max(secret.start - SCOPE, breaks[at - 1] if at else 0)
        high = min(secret.end + SCOPE, breaks[at] if at < len(breaks) else len(text))
        near = []
        for kind in first:
            spans = parts[kind]
            while first[kind] < len(spans) and spans[first[kind]].start < low:
                first[kind] += 1
            close, i = [], first[kind]
            while i < len(spans) and spans[i].end <= high:
                if spans[i].end <= secret.start or spans[i].start >= secret.end:
                    close.append(spans[i])
                i += 1
            near.append(close)
        if all(near):
            found.update([secret], *near)
    return sorted(found)
