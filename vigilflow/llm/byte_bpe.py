"""Byte-level BPE encoding and decoding with a lazily built finite-state transducer.

The merge ranks are never applied to whole texts. They define a transducer that
walks from token to token: a step is allowed if merging the bytes of both tokens
gives back just these two. A sequence of tokens is the BPE encoding of its bytes if
and only if all its neighbours pass this test, so exactly one path spells a text.
Which step to take for the next bytes is worked out when first needed and then
looked up. Texts of any length, runs of one letter included, take time in
proportion to their length.

Null text encodes as the empty text: no tokens, and decodes to the empty text.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilflow.llm.memo import Memo

#: Where this family of vocabularies cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space with a non-space on each side always starts a piece, so texts can be cut there first.
_INNER_SPACE = regex.compile(r"(?<=\S) (?=\S)")
_SPACE_RUN = regex.compile(r"\s[ ]|[ ]\s|^[ ]|[ ]$")

#: Bytes of tokens decoded at a time.
DECODE_BLOCK = 65_536


class Transducer:
    """Encodes byte strings by merge ranks; ``limit`` bounds the arcs that are kept.

    Its states are tokens: the one written last. An arc from one token to the next
    reads the bytes of the next, and exists if merging would keep the two apart.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 200_000):
        self.ranks = ranks
        self.words = {i: w for w, i in ranks.items()}
        # For everything that begins a token, the longest token that begins it.
        self.spelled: dict[bytes, int] = {}
        for start in sorted({w[:n] for w in ranks for n in range(1, len(w) + 1)}, key=len):
            self.spelled[start] = ranks[start] if start in ranks else self.spelled[start[:-1]]
        self.shorter = Memo(self._shorter, limit=len(ranks) + 1)
        self.halves = Memo(self._halves, limit=len(ranks) + 1)
        self.arcs = Memo(self._arc, limit=limit)

    def _shorter(self, token: int) -> int | None:
        """The longest token that begins ``token`` and is shorter."""
        word = self.words[token]
        return next((self.ranks[word[:n]] for n in range(len(word) - 1, 0, -1) if word[:n] in self.ranks), None)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        word = self.words[token]
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks) + 1), i)
                        for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two neighbours gives back just these two tokens.

        Undo the latest merge beside the border again and again. The tokens that
        then touch would have merged across the border if that merge ranks before
        the one that was undone; of equal merges the leftmost goes first.
        """
        after_left = after_right = len(self.ranks) + 1  # ranks of the merges that use up left and right
        while True:
            across = self.ranks.get(self.words[left] + self.words[right])
            if across is not None and across < after_left and across <= after_right:
                return False
            a, b = self.halves[left], self.halves[right]
            if a and (not b or left >= right):
                after_left, left = left, a[1]
            elif b:
                after_right, right = right, b[0]
            else:
                return True

    def _arc(self, ends: tuple[int, int]) -> int | None:
        """The longest token that may follow the first of ``ends`` and begins the second."""
        state, token = ends
        while token is not None and not self.apart(state, token):
            token = self.shorter[token]
        return token

    def encode(self, data: bytes) -> list[int]:
        """The token ids of one piece of text.

        The longest possible arc is taken first. Where no arc leads on, the last
        one is taken back for a shorter one, so a token is certain once the bytes
        after it have been read as far as a longer token could reach. No place is
        left twice in vain, so time grows with the length only.
        """
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        spelled, words, arcs = self.spelled, self.words, self.arcs
        path: list[int] = []
        dead: set[int] = set()
        at, end = 0, len(data)
        while at < end:
            token = spelled[data[at:at + 1]]  # becomes the longest token that the next bytes spell
            for stop in range(at + 2, end + 1):
                longer = spelled.get(data[at:stop])
                if longer is None:
                    break
                token = longer
            while True:
                if path:
                    token = arcs[path[-1], token]
                if token is None:
                    dead.add(at)
                    last = path.pop()
                    at -= len(words[last])
                    token = self.shorter[last]
                elif at + len(words[token]) in dead:
                    token = self.shorter[token]
                else:
                    break
            path.append(token)
            at += len(words[token])
        return path


class ByteBPE:
    """Encodes and decodes texts with the ranks of one vocabulary."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, rank_lines.splitlines())}
        self.transducer = Transducer(ranks)
        self.bytes_of = [self.transducer.words.get(i, b"") for i in range(max(ranks.values(), default=-1) + 1)]
        self.lengths = np.array([len(w) for w in self.bytes_of], np.int64)
        self.pieces = regex.compile(pattern).findall
        self.spaced = Memo(lambda word: self._packed(" " + word), limit=500_000)

    def _packed(self, text: str) -> bytes:
        encode = self.transducer.encode
        return array("i", [i for piece in self.pieces(text) for i in encode(piece.encode())]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        words = _INNER_SPACE.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        return np.frombuffer(self._packed(words[0]) + b"".join(map(self.spaced.__getitem__, words[1:])), np.int32)

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of a row of ids, in parts.

        Tokens can end inside a character, so the UTF-8 decoder keeps its state
        from one block to the next and gives out only whole characters.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), DECODE_BLOCK):
            yield machine.decode(b"".join([self.bytes_of[i] for i in ids[at:at + DECODE_BLOCK].tolist()]))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> ByteBPE:
    """One codec per vocabulary and Python worker, so that tasks share what it has learned."""
    return ByteBPE(rank_lines)


def _id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*rows, np.empty(0, np.int32)]))


def token_ids(text: Column, rank_lines: bytes) -> Column:
    """The ids of a text column as an array of integers."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(rank_lines)
        for texts in batches:
            yield _id_lists([bpe.encode(t.as_py() or "") for t in texts])

    return encoded(text)


def text_of_ids(ids: Column, rank_lines: bytes) -> Column:
    """The text that a column of id arrays stands for; null ids stand for the empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(rank_lines)
        for rows in batches:
            ends, ids = rows.offsets.to_numpy(), rows.values.to_numpy()
            yield pa.array(["".join(bpe.decode(ids[a:b])) for a, b in zip(ends, ends[1:], strict=False)], pa.string())

    return decoded(ids)


def round_trip(text: Column, rank_lines: bytes) -> Column:
    """``(token_ids, decoded)``: the ids of a text and the text that these decode to, in one pass over the rows."""

    @F.arrow_udf("token_ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(rank_lines)
        for texts in batches:
            rows = [bpe.encode(t.as_py() or "") for t in texts]
            decoded = pa.array(("".join(bpe.decode(ids)) for ids in rows), pa.string())
            yield pa.StructArray.from_arrays([_id_lists(rows), decoded], ["token_ids", "decoded"])

    return there_and_back(text)
