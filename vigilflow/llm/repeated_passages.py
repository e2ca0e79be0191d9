"""Text that occurs more than once in a corpus, found by refining buckets of suffixes.

Every byte that lies in a string of ``WIDTH`` bytes which also starts anywhere
else, in the same document or another, counts as repeated. Suffixes are sorted
only as far as that takes, by bucket-pointer refinement: buckets of short strings
come first, and a bucket is then split by the bucket identifiers found further on
in the text, so that each identifier, once known, serves all longer strings. The
identifiers are hashes of the strings instead of ranks, so that tasks agree on
them without a global sort.

Most positions never need a row of their own. A string of ``WIDTH`` bytes is
filed under the least bucket of ``GRAMS[0]`` bytes inside it; neighbouring strings
mostly share that place and travel as one segment. Then, for each gram length:

* a bucket with a single segment holds nothing repeated and is done;
* segments of a bucket that are equal throughout are repeated and are done;
* what differs somewhere goes on, one segment of each kind, to longer grams. At
  ``WIDTH`` bytes a segment is a single string, so every question is settled.

Counting happens in sums by key, so a passage that a third of all documents share
is one row per task. Strings of different content fall together only if two 64-bit
hashes agree.

Documents are told apart by their id and a hash of their text: rows that agree in
both are copies of each other and get the same answer. Null and empty texts, and
those shorter than ``WIDTH`` bytes, hold nothing repeated. Matches never cross
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilflow.llm.frames import stored

WIDTH = 200
#: Lengths of the strings that name a bucket, from the first buckets to whole strings.
GRAMS = (64, 160, WIDTH)
#: Strings looked at together; longer texts are taken in steps of this size.
STEP = 2**18

_MIX, _STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
_SEGMENT = ("id {id}, twin long, at long, windows int, span int, copies long, parent long, bucket long, whole long, "
            "passage binary")


def _refine(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of buckets split by the identifiers found further on."""
    x = bucket * _MIX + later
    x = (x ^ x >> np.uint64(32)) * _STIR
    return x ^ x >> np.uint64(29)


class Buckets:
    """Bucket identifiers of all strings of a given length in a text."""

    def __init__(self, text: np.ndarray):
        exact = text.astype(np.uint64)
        for size in (1, 2, 4):
            exact = exact[:-size] | exact[size:] << np.uint64(8 * size)
        self.known, self.size = {8: exact}, len(text)

    def of(self, length: int) -> np.ndarray:
        if length not in self.known:
            half = 1 << (length - 1).bit_length() - 1  # two halves cover the string, overlapping if need be
            first = self.of(half)
            self.known[length] = _refine(first[:self.size - length + 1], first[length - half:])
        return self.known[length]


def segments(text: np.ndarray, first: np.ndarray, last: np.ndarray, gram: int) -> tuple[np.ndarray, ...]:
    """Cut ranges of strings into runs filed under the same place.

    ``first`` and ``last`` bound the starting points in ascending ranges. Returns
    the first and last starting point of each segment, its bucket and the hash of
    its whole text.
    """
    buckets = Buckets(text)
    short, full = buckets.of(gram), buckets.of(WIDTH)
    # The least bucket inside each string; of equal ones, the leftmost.
    least = short & _HIGH | np.arange(len(short), dtype=np.uint64)
    places, reach = WIDTH - gram + 1, 1
    while reach * 2 <= places:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    if reach < places:
        least = np.minimum(least[:reach - places], least[places - reach:])
    place = (least & _LOW).astype(np.int64)
    wanted = np.zeros(len(place) + 1, np.int8)
    wanted[first] += 1
    wanted[last + 1] -= 1
    wanted = np.cumsum(wanted[:-1], dtype=np.int8) > 0
    opens = np.append(True, place[1:] != place[:-1])
    opens[first] = True
    closes = np.append(opens[1:], True)
    closes[last] = True
    start, end = np.flatnonzero(opens & wanted), np.flatnonzero(closes & wanted)
    return start, end, short[place[start]], _refine(full[start], full[end])


def _ranges(sizes: np.ndarray) -> Iterator[list[tuple[int, int, int]]]:
    """Groups of (row, first, last) starting points, about ``STEP`` to a group; long texts are cut at fixed places."""
    group, held = [], 0
    for row in np.flatnonzero(sizes >= WIDTH):
        windows = int(sizes[row]) - WIDTH + 1
        for at in range(0, windows, STEP):
            size = min(STEP, windows - at)
            if group and (held + size > STEP or at):
                yield group
                group, held = [], 0
            group.append((int(row), at, at + size - 1))
            held += size + WIDTH
    if group:
        yield group


def _cut(pieces: DataFrame, gram: int) -> DataFrame:
    """The segments of all pieces of text, as rows of ``_SEGMENT``.

    A segment that follows itself, as in a run of one letter, is one row with
    several copies; ``span`` counts the strings of them all. Passages are kept
    for the next grams once few are left.
    """
    inner, keep = gram > GRAMS[0], GRAMS[0] < gram < WIDTH

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, twins, offsets, copies, parents, texts = batch.columns
            if not len(texts) or texts.buffers()[2] is None:
                continue
            bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)
            twins, offsets, copies = (np.asarray(c) for c in (twins, offsets, copies))
            parents = np.asarray(parents).view(np.uint64)
            for group in _ranges(np.diff(bounds)):
                rows, first, last = np.array(group).T
                base = bounds[rows[0]] + first[0]
                shift = bounds[rows].astype(np.int64) - base
                text = data[base:base + shift[-1] + last[-1] + WIDTH]
                start, end, bucket, whole = segments(text, first + shift, last + shift, gram)
                of = np.searchsorted(first + shift, start, side="right") - 1
                same = np.append(False, (bucket[1:] == bucket[:-1]) & (whole[1:] == whole[:-1]) & (of[1:] == of[:-1]))
                runs = np.flatnonzero(~same)
                closing = end[np.append(runs[1:], len(same)) - 1]
                start, end, bucket, whole, of = (x[runs] for x in (start, end, bucket, whole, of))
                row = rows[of]
                passages = [text[a:b + WIDTH].tobytes() for a, b in zip(start, end, strict=True)] if keep else [None] * len(row)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(row)), pa.array(twins[row]), pa.array(offsets[row] + start - shift[of]),
                    pa.array((end - start + 1).astype(np.int32)), pa.array((closing - start + 1).astype(np.int32)),
                    pa.array(copies[row] * np.diff(np.append(runs, len(same)))), pa.array(parents[row].view(np.int64)),
                    pa.array((_refine(parents[row], bucket) if inner else bucket).view(np.int64)),
                    pa.array(whole.view(np.int64)), pa.array(passages, pa.binary())],
                    ["id", "twin", "at", "windows", "span", "copies", "parent", "bucket", "whole", "passage"])

    return (pieces.select("id", "twin", "at", "copies", "parent", "text")
            .mapInArrow(cut, _SEGMENT.format(id=pieces.schema["id"].dataType.simpleString())))


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("twin"), text.cast("binary").alias("text"))


def _same_document(one: DataFrame, other: DataFrame) -> Column:
    return one["id"].eqNullSafe(other["id"]) & (one["twin"] == other["twin"])


def repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where repeated strings start: per document (``id``, ``twin``) the ranges ``at`` to ``at + span - 1``."""
    texts = _texts(docs, id_column, text_column)
    pieces = texts.withColumns({"at": F.lit(0).cast("long"), "copies": F.lit(1).cast("long"), "parent": F.lit(0).cast("long")})
    found, bucket = [], ["parent", "bucket"]
    for gram in GRAMS:
        cut = _cut(pieces, gram)
        sizes = cut.groupBy(*bucket).agg(F.sum("copies").alias("size")).filter(F.col("size") > 1)
        shared = stored(cut.join(sizes.drop("size"), bucket))
        if gram == WIDTH:  # a bucket holds one string only
            found.append(shared.select("id", "twin", "at", "span"))
            break
        kinds = stored(shared.groupBy(*bucket, "whole").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("id", "twin", "at", "windows", "passage")).alias("one")))
        several = kinds.filter(F.col("copies") > 1).drop("copies", "one")
        found.append(shared.join(several, [*bucket, "whole"]).select("id", "twin", "at", "span"))
        mixed = kinds.groupBy(*bucket).agg(F.count("*").alias("kinds")).filter(F.col("kinds") > 1).drop("kinds")
        # Whether a kind has one copy or more is all that matters from here on.
        open_kinds = kinds.join(mixed, bucket).select("one.*", F.least("copies", F.lit(2)).alias("copies"),
                                                      F.col("bucket").alias("parent"))
        if gram > GRAMS[0]:
            pieces = open_kinds.withColumnRenamed("passage", "text")
            continue
        places = open_kinds.groupBy("id", "twin").agg(F.collect_list(F.struct("at", "windows", "copies", "parent")).alias("places"))
        pieces = stored(texts.join(places, _same_document(texts, places)).select(
            texts["id"], texts["twin"], "text", F.explode("places").alias("place")).select(
            "id", "twin", "place.at", "place.copies", "place.parent",
            F.substring("text", F.col("place.at").cast("int") + 1, F.col("place.windows") + WIDTH - 1).alias("text")))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Ranges of bytes (start, end) covered by ranges of strings, overlapping and adjoining ones joined."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    ends = np.maximum.accumulate(ranges[:, 1])
    opens = np.append(True, ranges[1:, 0] > ends[:-1])
    return np.column_stack([ranges[opens, 0], ends[np.append(opens[1:], True)]])


def _without(text: Column, places: Column) -> Column:
    """A text without the ranges of strings in ``places``, and the ranges of bytes cut out."""

    @F.arrow_udf("struct<removed array<struct<start long, end long>>, kept binary>")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for texts, found_in in batches:
            rows = []
            for text, found in zip(texts.to_pylist(), found_in.to_pylist(), strict=True):
                spans = _merged(np.array([(p["at"], p["at"] + p["span"] - 1 + WIDTH) for p in found])).tolist() if found else []
                edges = [0, *chain(*spans), len(text)]
                rows.append({"removed": [{"start": a, "end": b} for a, b in spans],
                             "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))})
            yield pa.array(rows, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    return without(text, places)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut all repeated text out of every document.

    Returns one row per row of ``docs``: its id, ``n_bytes`` of its text, the
    ``removed`` ranges of bytes and the ``kept`` bytes. A cut may fall inside a
    character, so these are bytes, not text.
    """
    texts = _texts(docs, id_column, text_column)
    places = repeats(docs, id_column, text_column).groupBy("id", "twin").agg(F.collect_set(F.struct("at", "span")).alias("places"))
    return (texts.join(places, _same_document(texts, places), "left")
            .select(texts["id"].alias(id_column), F.octet_length("text").cast("long").alias("n_bytes"),
                    _without("text", "places").alias("cut"))
            .select(id_column, "n_bytes", "cut.removed", "cut.kept"))
