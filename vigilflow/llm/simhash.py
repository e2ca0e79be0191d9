"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
the text's word shingles. To find all pairs within ``max_bits`` differing bits,
the 64 bits are cut into so few segments that any such pair differs by at most
one bit in one of them. Every fingerprint is indexed once for each bit, under
its segment without that bit; partners then meet under an equal key and are
verified over all 64 bits.

Equal fingerprints are merged first. Each bucket hands on only links that join
its members, never all pairs of them, and a bucket larger than
``BUCKET_ROWS`` is compared in blocks dealt over many tasks, so no link is lost
and no task holds a whole hot group.

A text without words (null, empty or blank) has fingerprint zero and is linked
like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilflow.llm.components import smallest_reachable
from vigilflow.llm.frames import free_name

#: Largest number of fingerprints of one bucket that are compared in one go.
BUCKET_ROWS = 4096

#: Hashes whose bits are counted at a time, so that long texts need little memory.
HASH_BLOCK = 65_536


def fingerprint_of(text: str | None, words_per_shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text: lower-cased A-Z, words between ASCII blanks, repeats counted."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(words_per_shingle, len(words))
    hashed = xxhash.xxh64_intdigest
    total = len(words) - width + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, total, HASH_BLOCK):
        ends = starts[at + width:min(at + HASH_BLOCK, total) + width]
        hashes = np.array([hashed(line[a:b - 1], seed) for a, b in zip(starts[at:], ends, strict=False)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprint(text: Column, words_per_shingle: int = 4, seed: int = 42) -> Column:
    """Fingerprints of a text column as (signed) longs."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint_of(t.as_py(), words_per_shingle, seed) for t in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return hashed(text)


def _masks(max_bits: int) -> list[int]:
    """For each bit, the other bits of its segment (as signed longs)."""
    segments = max_bits // 2 + 1  # with two differing bits in each there would be more than max_bits
    cuts = [64 * k // segments for k in range(segments + 1)]
    masks = []
    for low, high in zip(cuts, cuts[1:], strict=False):
        whole = (1 << high) - (1 << low)
        masks += [whole & ~(1 << bit) for bit in range(low, high)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # signed values would be counted by their magnitude


def _spanning_links(values: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links within ``max_bits`` bits that join all values so connected; fewer links than values."""
    rest = values
    while len(rest):
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = _bits_apart(rest, here) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.stack([np.repeat(here, len(found)), found])
                queue += np.split(found, len(found))


def _bucket_links(bucket: np.ndarray, value: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between values of equal buckets; the rows are sorted by bucket."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(bucket)])
    links = [np.empty((2, 0), np.int64)]
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8], strict=True):
        links += _spanning_links(value[start:start + size], max_bits)
    small = np.repeat((sizes > 1) & (sizes <= 8), sizes)
    bucket, value = bucket[small], value[small]
    for apart in range(1, 8):  # small buckets all at once: each row with the next, the next but one, ...
        a, b = value[:-apart], value[apart:]
        near = (bucket[:-apart] == bucket[apart:]) & (_bits_apart(a, b) <= max_bits)
        links.append(np.stack([a[near], b[near]]))
    return np.concatenate(links, axis=1)


def _compare(buckets: DataFrame, max_bits: int, cut: bool) -> DataFrame:
    """Links ``(one, other)`` within buckets.

    With ``cut``, a bucket that outgrows ``BUCKET_ROWS`` is compared block by
    block, and its rows also come out with their ``bucket`` and ``block``.
    """

    def rows(links: np.ndarray, members: np.ndarray, bucket: int, block: int | None) -> pd.DataFrame:
        found = pd.DataFrame({"one": links[0], "other": links[1], "bucket": 0, "block": -1})
        if block is None:
            return found
        return pd.concat([found, pd.DataFrame({"one": members, "other": 0, "bucket": bucket, "block": block})])

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket = value = np.empty(0, np.int64)
        block = None  # number of the next block if the open bucket has been cut
        for frame in frames:
            bucket = np.r_[bucket, frame["bucket"].to_numpy()]
            value = np.r_[value, frame["value"].to_numpy()]
            while len(bucket):
                first_ends = int(np.searchsorted(bucket, bucket[0], "right"))
                last_starts = int(np.searchsorted(bucket, bucket[-1], "left"))
                if block is not None and last_starts:
                    done, number, block = first_ends, block, None
                elif last_starts:
                    done, number = last_starts, None
                elif cut and len(bucket) >= BUCKET_ROWS:
                    done, number, block = len(bucket), block or 0, (block or 0) + 1
                else:
                    break
                yield rows(_bucket_links(bucket[:done], value[:done], max_bits), value[:done], bucket[0], number)
                bucket, value = bucket[done:], value[done:]
        if len(bucket):
            yield rows(_bucket_links(bucket, value, max_bits), value, bucket[0], block)

    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(compared, "one long, other long, bucket long, block int"))


def near_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links that connect the distinct ``fingerprint`` values whenever steps of ``max_bits`` bits do."""
    masks = F.array(*[F.lit(m) for m in _masks(max_bits)])
    buckets = (fingerprints.select("fingerprint", F.posexplode(masks).alias("bit", "mask"))
               .select(F.xxhash64("bit", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"),
                       F.col("fingerprint").alias("value")))
    found = _compare(buckets, max_bits, cut=True).checkpoint()
    blocks = found.filter("block >= 0")
    pairs = (blocks.join(blocks.groupBy("bucket").agg(F.max("block").alias("last")), "bucket")
             .select("bucket", "block", F.col("one").alias("value"), F.explode(F.sequence(F.lit(0), "last")).alias("with"))
             .filter("with != block")
             .select(F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with")).alias("bucket"), "value"))
    return (found.filter("block < 0").select("one", "other")
            .union(_compare(pairs, max_bits, cut=False).select("one", "other")).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``.

    The component is the smallest id among all documents reachable over links
    of at most ``max_bits`` differing bits. Documents without an id link others
    but never name a component.
    """
    prints = docs.select(F.col(id_column), fingerprint(F.col(text_column), words_per_shingle).alias("fingerprint"))
    prints = prints.checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(id_column).alias("lowest"))
    reached = smallest_reachable(near_links(classes.select("fingerprint"), max_bits), "one", "other")
    joined = (classes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    named = joined.groupBy("component").agg(F.min("lowest").alias("component_id"))
    classes = joined.join(named, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_column, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id.

    Rows with equal ids are told apart by their texts and then by their places in
    the table; a row without an id stays only if its whole group has none.
    """
    rank = free_name(docs, "rank")
    order = F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"),
                     F.xxhash64(text_column).alias("text"), F.monotonically_increasing_id().alias("row"))
    ranked = docs.withColumn(rank, order).checkpoint()  # row numbers could change if they were made again
    groups = near_duplicates(ranked, rank, text_column, words_per_shingle, max_bits)
    spare = groups.filter(F.col(f"{rank}.row") != F.col("component_id.row")).select(F.col(f"{rank}.row").alias("spare"))
    return ranked.join(spare, ranked[rank]["row"] == spare["spare"], "left_anti").drop(rank)
