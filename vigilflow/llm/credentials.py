"""Secrets in texts, with parts of one credential linked across a scope.

Some findings stand alone: a named assignment, a cloud access key id, a long
hexadecimal run. Others are weak by themselves: a user name, a random-looking
token, a named assignment of a short value, the address of a service. These are
reported only where parts that complement each other lie in one scope: within
``REACH`` characters of a secret part and not beyond a blank line. A hexadecimal run
is as often a checksum and links nothing; a short value that could be a word only
counts beside a user name or key id.

Positions are code points, ends exclusive. Null and empty texts hold no secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How far from a secret part the other parts of its credential may lie.
REACH = 300
REDACTED = "[REDACTED]"
#: Length from which an assigned value counts as a secret by itself.
LONG_VALUE = 12

_ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.ASCII | re.IGNORECASE)
#: One of these stands in every assignment; looking for them first spares most texts the slow pattern.
_ASSIGNMENT_HINTS = ("passw", "secret", "token", "api")
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")  # runs are taken whole, so shorter ones can be skipped at once

_IDENTIFIER = re.compile(r"""\b(?:user(?:name|_?id)?|login|account|client_?id|key_?id)["']?[ ]*[:=][ ]*["']?[\w.@+-]{3,}""",
                         re.ASCII | re.IGNORECASE)
_IDENTIFIER_HINTS = ("user", "login", "account", "client", "key")
_RANDOM_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_ENDPOINT = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]*://[^\s"'<>]+""")
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

BASE_KINDS = ("assign", "access", "hex")
LINKED_KINDS = ("identifier", "secret", "endpoint")
_ORDER = {kind: i for i, kind in enumerate(BASE_KINDS + LINKED_KINDS)}

Span = tuple[str, int, int]


def _random_looking(token: str) -> bool:
    """Digits and letters of both cases, with few repeats: unlikely to be a word or a number."""
    return (any(map(str.isdigit, token)) and any(map(str.isupper, token)) and any(map(str.islower, token))
            and len(set(token)) >= 12)


def _assignments(text: str) -> Iterator[re.Match]:
    lower = text.lower()
    return _ASSIGNMENT.finditer(text) if any(hint in lower for hint in _ASSIGNMENT_HINTS) else iter(())


def base_spans(text: str) -> list[Span]:
    """Findings that stand alone."""
    found = [("assign", *m.span()) for m in _assignments(text) if len(m[2]) >= LONG_VALUE]
    found += [("access", *m.span()) for m in _ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts that complement each other, leaving out what ``base`` covers."""
    covered = sorted(span[1:] for span in base)
    reached = list(accumulate((end for _, end in covered), max))

    def free(match: re.Match) -> bool:
        at = bisect_left(covered, (match.end(), 0))
        return not at or reached[at - 1] <= match.start()

    secrets = [("secret", *m.span()) for m in _RANDOM_TOKEN.finditer(text) if _random_looking(m[0]) and free(m)]
    # What looks like a short value may be the beginning of an address.
    short = {("secret", *m.span()): m[2].rstrip(".-").isalpha() for m in _assignments(text)
             if len(m[2]) < LONG_VALUE and not text.startswith("://", m.end()) and free(m)}
    anchors = sorted([*secrets, *short, *(s for s in base if s[0] == "assign")], key=lambda s: s[1])
    if not anchors:
        return []
    others = [s for s in base if s[0] == "access"]
    if "://" in text:
        others += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text) if free(m)]
    lower = text.lower()
    if any(hint in lower for hint in _IDENTIFIER_HINTS):
        others += [("identifier", *m.span()) for m in _IDENTIFIER.finditer(text) if free(m)]
    if not others:
        return []
    others.sort(key=lambda s: s[1])
    starts = [s[1] for s in others]
    breaks = [m.start() for m in _BLANK_LINE.finditer(text)]
    linked: set[Span] = set()
    for anchor in anchors:
        at = bisect_left(breaks, anchor[1])
        low = max(anchor[1] - REACH, breaks[at - 1] if at else 0)
        high = min(anchor[2] + REACH, breaks[at] if at < len(breaks) else len(text))
        first = bisect_left(starts, low)
        last = bisect_left(starts, high, first)
        if last > first and not (short.get(anchor) and all(s[0] == "endpoint" for s in others[first:last])):
            linked.add(anchor)
            linked.update(others[first:last])
    return sorted(linked.difference(base), key=lambda s: s[1])


def find_spans(text: str | None) -> list[Span]:
    """All findings by start, then by kind."""
    base = base_spans(text or "")
    return sorted(base + linked_spans(text or "", base), key=lambda s: (s[1], _ORDER[s[0]], s[2]))


def spans(text: Column) -> Column:
    """The findings of a text column as ``array<struct<kind, start, end>>``."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py())]
                            for t in texts], pa.list_(kind))

    return found(text)


def redact(text: Column) -> Column:
    """The text with every finding replaced by ``REDACTED``; findings that overlap are replaced as one. Null stays null."""

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in find_spans(text):
            if start >= at:
                parts += [text[at:start], REDACTED]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([clean(t.as_py()) for t in texts], pa.string())

    return redacted(text)
