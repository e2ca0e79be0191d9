"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding each section by itself would give other tokens at its edges. Here the
whole text is encoded once; the tokens' lengths place each of them in the text,
and these spans are joined with the sections' spans. A token that crosses an edge
is counted by one of three rules:

* ``start``: it belongs to the section where it starts;
* ``end``: it belongs to the section where it ends;
* ``share``: each section gets the part of it that lies inside, by bytes.

Under every rule the counts add up to the tokens of the whole text.

Sections are the lines of a text, each with its line end. A null or empty text
has no sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilflow.llm.byte_bpe import codec

RULES = ("start", "end", "share")


def tokens_before(edges: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens count for what lies before each edge; ``ends`` are the tokens' last bytes plus one."""
    if rule == "start":
        return np.searchsorted(np.r_[0, ends[:-1]], edges, "left").astype(float) if len(ends) else np.zeros(len(edges))
    if rule == "end":
        return np.searchsorted(ends, edges, "right").astype(float)
    return np.interp(edges, np.r_[0, ends], np.arange(len(ends) + 1))


def line_edges(data: bytes) -> np.ndarray:
    """Byte positions where lines start, and the end of the text."""
    after = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    return np.unique(np.r_[0, after, len(data)])


def line_tokens(text: Column, rank_lines: bytes, rule: str = "start") -> Column:
    """``array<struct<start, end, tokens>>`` with one entry per line; positions are code points."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf("array<struct<start: long, end: long, tokens: double>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(rank_lines)
        for texts in batches:
            parts = [np.empty((0, 3))]
            for text in texts.to_pylist():
                data = (text or "").encode()
                edges = line_edges(data)
                counts = tokens_before(edges, np.cumsum(bpe.lengths[bpe.encode(text or "")]), rule)
                # Bytes that continue a character do not count as code points.
                begins = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)][edges]
                parts.append(np.stack([begins[:-1], begins[1:], np.diff(counts)], axis=1))
            rows = np.concatenate(parts)
            fields = [pa.array(rows[:, 0].astype(np.int64)), pa.array(rows[:, 1].astype(np.int64)), pa.array(rows[:, 2])]
            ends = np.cumsum([0, *map(len, parts[1:])], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "end", "tokens"]))

    return counted(text)
