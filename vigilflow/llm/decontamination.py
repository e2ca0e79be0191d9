"""Test items that occur in training texts, whole or edited.

Every test item is broken into runs of ``SEED_WORDS`` words. How many documents
hold each run is counted over the whole corpus, and only the rarest runs of an
item are its seeds: just so many that a copy with up to ``1 - LEAST`` of its
words edited must still hold one of them. Documents with a seed are aligned with
the item around it (Smith-Waterman over words), and the alignment decides.

Words are compared without case and surrounding punctuation. Null and empty
texts match nothing, and neither do items of fewer than ``SEED_WORDS`` words,
which could not be told from ordinary speech; edited copies are sure to be found for
items of eight words or more. Repeated items each match.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vigilflow.llm.memo import Memo

SEED_WORDS = 3
#: Least share of an item's words that a copy keeps in place.
LEAST = 0.8
#: Alignment scores of an equal word, a changed word, and a word added or left out.
MATCH, CHANGE, GAP = 2, -1, -1
#: Items that are searched for at a time; more are searched for in turn, so that what tasks hold stays small.
BLOCK_ITEMS = 20_000

_STRIP = string.punctuation + "«»„“”‚‘’¿¡…–—"


def _plain(word: str) -> str:
    return word.lower().strip(_STRIP)


class Items:
    """Some test items, with their word runs by place."""

    def __init__(self, items: list[tuple[object, str | None]]):
        vocabulary: dict[str, int] = {}
        self.ids, self.words = [], []
        for item, text in items:
            plain = [w for w in map(_plain, (text or "").split()) if w]
            if len(plain) >= SEED_WORDS:
                self.ids.append(item)
                self.words.append(np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain], np.int64))
        # A word's number; 0 for words of no item, -1 for what is only punctuation.
        self.number = Memo(lambda w: vocabulary.get(p, 0) if (p := _plain(w)) else -1)
        self.width = max(len(vocabulary) + 1, 2).bit_length()
        places = defaultdict(list)
        for k, words in enumerate(self.words):
            for at, run in enumerate(self.runs(words).tolist()):
                places[run].append((k, at))
        self.places = dict(places)
        self.known = np.array(sorted(places), np.uint64)

    def edits(self, k: int) -> int:
        """Edited words that a copy of item ``k`` may have."""
        return int(round((1 - LEAST) * len(self.words[k]), 9))

    def runs(self, words: np.ndarray) -> np.ndarray:
        """A number for every run of words; exact as long as ``SEED_WORDS`` word numbers fit into 64 bits."""
        count = max(0, len(words) - SEED_WORDS + 1)
        out = np.zeros(count, np.uint64)
        for i in range(SEED_WORDS):
            out = out << np.uint64(self.width) | words[i:i + count].astype(np.uint64)
        return out

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text's word numbers, and where runs of items begin in it."""
        words = np.fromiter(map(self.number.__getitem__, text.split()), np.int64)
        words = words[words >= 0]
        runs = self.runs(words)
        if not len(runs) or not len(self.known):
            return words, np.empty(0, np.int64)
        near = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        return words, np.flatnonzero(self.known[near] == runs)


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment's score, as the share of words kept if the others were changed."""
    at = np.arange(1, len(passage) + 1)
    above, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        here = np.maximum(0, above[:-1] + np.where(passage == word, MATCH, CHANGE))
        here = np.maximum(here, above[1:] + GAP)
        above[1:] = np.maximum.accumulate(here - GAP * at) + GAP * at  # words added to the passage
        best = max(best, int(above.max()))
    return (best / len(item) - CHANGE) / (MATCH - CHANGE)


def matches(items: Items, seeds: set[tuple[int, int]], text: str) -> dict[int, float]:
    """Items that a text holds, with the share of their words that it keeps."""
    words, begins = items.read(text)
    runs = items.runs(words)
    spots = defaultdict(set)
    for at in begins.tolist():
        for k, place in items.places[int(runs[at])]:
            if (k, place) in seeds:
                spots[k].add(at - place)
    found = {}
    for k, starts in spots.items():
        item, spare = items.words[k], items.edits(k) + 1
        done = -1
        for start in sorted(starts):
            if start > done:  # else the passage before has covered it
                done = start + spare
                passage = words[max(0, start - spare):start + len(item) + 2 * spare]
                found[k] = max(found.get(k, 0.0), align(item, passage))
    return {k: share for k, share in found.items() if share >= LEAST - 1e-9}


def _rare_seeds(docs: DataFrame, items: Items, text_column: str) -> set[tuple[int, int]]:
    """For each item, the places of its rarest runs, as many as edits could spoil and one more."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(items.known), np.int64)
        for frame in frames:
            for text in frame["text"]:
                words, begins = items.read(text)
                counts[np.searchsorted(items.known, np.unique(items.runs(words)[begins]))] += 1
        run = np.flatnonzero(counts)
        yield pd.DataFrame({"run": run, "documents": counts[run]})

    # One row per run of the items at most.
    rows = (docs.filter(F.col(text_column).isNotNull()).select(F.col(text_column).alias("text"))
            .mapInPandas(counted, "run long, documents long")
            .groupBy("run").agg(F.sum("documents").alias("documents")).toPandas())
    documents = dict(zip(items.known[rows["run"]].tolist(), rows["documents"], strict=True))
    seeds = set()
    for k, words in enumerate(items.words):
        rare = sorted((documents.get(run, 0), at) for at, run in enumerate(items.runs(words).tolist()))
        seeds.update((k, at) for _, at in rare[:SEED_WORDS * items.edits(k) + 1])
    return seeds


def leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
          item_text_column: str = "text") -> Column:
    """A column for ``docs``: the items each text holds, as ``array<struct<item_id, kept>>``."""
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64(item_column, item_text_column), F.lit(blocks))
    item_type = benchmark.schema[item_column].dataType
    columns = []
    for number in range(blocks):
        rows = benchmark.filter(block == number).select(item_column, item_text_column).collect()
        items = Items([tuple(row) for row in rows])
        columns.append(_matched(item_type, items, _rare_seeds(docs, items, text_column))(F.col(text_column)))
    return F.concat(*columns) if blocks > 1 else columns[0]


def _matched(item_type: DataType, items: Items, seeds: set[tuple[int, int]]):
    arrow_type = to_arrow_type(item_type)

    @F.arrow_udf(f"array<struct<item_id: {item_type.simpleString()}, kept: double>>")
    def matched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [matches(items, seeds, t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            pairs = [(items.ids[k], share) for row in found for k, share in row.items()]
            rows = pa.StructArray.from_arrays(
                [pa.array([item for item, _ in pairs], arrow_type), pa.array([kept for _, kept in pairs], pa.float64())],
                ["item_id", "kept"])
            yield pa.ListArray.from_arrays(ends, rows)

    return matched
