"""Fingerprints under edits and resharding, against plain versions."""

from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from vigilflow.llm import order_minhash, resharding


def test_order_minhash_under_edits(spark):
    rng = random.Random(11)
    texts = {3 * i: " ".join(f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 3, 80, 400]))) for i in range(40)}
    texts |= {500: None, 501: "", 502: " \n ", 503: texts[0], 504: texts[0], 505: "é" * 7, 506: "a b " * 500}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, version string")
    rows = {r.doc_id: r for r in order_minhash.under_splices(docs).collect()}
    assert set(rows) == set(texts)
    order = sorted(texts, reverse=True)
    for doc, following in zip(order, [*order[1:], order[0]], strict=True):
        text, after = texts[doc] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[doc].n_chars == len(text)
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[doc].near_edited <= 1
        assert (rows[doc].near_next == 1) == (rows[doc].fingerprint == rows[following].fingerprint)
    assert rows[503].fingerprint == rows[504].fingerprint == rows[0].fingerprint
    long = [r for r in rows.values() if r.n_chars > 1000 and r.doc_id < 500]
    assert sum(r.near_edited for r in long) / len(long) > 0.05 > sum(r.near_next for r in long) / len(long)


def test_order_minhash_notices_order(spark):
    words = [f"w{i}" for i in range(600)]
    blocks = [words[i:i + 20] for i in range(0, 600, 20)]
    moved = [w for b in blocks[::-1] for w in b]
    texts = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(moved)), (2, " ".join([*words[:300], "new", *words[300:]]))],
                                  "doc_id long, text string")
    prints = {r.doc_id: r.fingerprint for r in order_minhash.with_fingerprint(texts, "text", "fingerprint").collect()}
    near = lambda a, b: spark.range(1).select(order_minhash.likeness(F.lit(prints[a]), F.lit(prints[b]))).first()[0]
    assert near(0, 0) == 1 and near(0, 2) > 0.9 and near(0, 1) < 0.7


def plain_fingerprint(text: str | None) -> str:
    """The fingerprint by its definition: every component looks through all k-mers from its own starting point on."""
    signed = lambda h: h - 2**64 if h >= 2**63 else h
    long = lambda value, seed: xxhash.xxh64_intdigest(struct.pack("<q", value), seed)
    seen, kmers = Counter(), []
    words = (text or "").split()
    for at in range(max(len(words) - 1, min(len(words), 1))):
        value = 42
        for word in words[at:at + 2]:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        value = signed(value) >> 31
        numbered = xxhash.xxh64_intdigest(struct.pack("<i", seen[value]), long(value, 42))
        kmers.append((signed(numbered) >> 31, at))
        seen[value] += 1
    parts = []
    for component in range(64):
        start = (component - 32) * 2**27
        first = sorted(kmers, key=lambda kmer: (kmer[0] < start, kmer))[:2]
        one, other = (h for h, _ in sorted(first * (3 - len(first)), key=lambda kmer: kmer[1])[:2]) if first else (0, 0)
        parts.append(f"{long(other, long(one, 42)):016x}"[-4:] if first else "----")
    return "".join(parts)


def test_order_minhash_by_definition(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "one", "two words", "a a a a a a", *[" ".join(rng.choices("abcdefghijk", k=n)) for n in (3, 9, 40, 300, 3000)]]
    rows = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, kmers_of_text string")
    for r in order_minhash.with_fingerprint(rows, "text", "fingerprint").collect():
        assert r.fingerprint == plain_fingerprint(texts[r.doc_id]), texts[r.doc_id]


def test_order_minhash_keeps_rows_with_equal_ids(spark):
    rows = [(1, "a b c"), (1, "d e f"), (1, "d e f"), (None, "x y"), (2, None)]
    found = order_minhash.under_splices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == [(0, 3), (1, 5), (1, 5), (1, 5), (2, 0)]
    assert order_minhash.under_splices(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("length", [20, 50, 100])
def test_order_minhash_notices_order_in_short_texts(spark, length):
    # Both halves keep their word pairs when they change places, so only the order tells the texts apart.
    words = [f"w{i}" for i in range(length)]
    half = length // 2
    rows = [(n, v, " ".join(f"{n}{w}" for w in text)) for n in range(20)
            for v, text in enumerate((words, words[half:] + words[:half]))]
    texts = spark.createDataFrame(rows, "doc_id long, version int, text string")
    prints = order_minhash.with_fingerprint(texts, "text", "fingerprint").groupBy("doc_id").pivot("version", [0, 1]).agg(F.first("fingerprint"))
    near = prints.select(F.avg(order_minhash.likeness(F.col("0"), F.col("1")))).first()[0]
    # Two k-mers of one half keep their order, which holds for about half of all pairs.
    assert 0.3 < near < 0.56


@pytest.mark.parametrize("held", [{0: 90}, {0: 10, 1: 80, 2: 0}, {0: 30, 1: 30, 2: 30}, {5: 40, 1: 50}, {0: 7, 1: 1, 2: 82}])
def test_transfers_move_the_fewest_bytes(held):
    capacity = {0: 30, 1: 30, 2: 30}
    flow = resharding.cheapest_transfers(held, capacity)
    assert {i: sum(size for _, size in parts) for i, parts in flow.items()} == held
    filled = Counter()
    for parts in flow.values():
        filled.update(dict(parts))
    assert filled == capacity
    moved = sum(size for i, parts in flow.items() for j, size in parts if i != j)
    assert moved == sum(max(0, size - capacity.get(i, 0)) for i, size in held.items())


def test_documents_fill_shards_evenly(spark, scratch):
    rng = random.Random(12)
    texts = [None, "", "é", *("x" * rng.randint(0, 300) for _ in range(3000))]
    rows = [(i, t, rng.choice([0, 0, 0, 1, 2, None])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old_shard int")
    placed, changed = resharding.place(docs, 4)
    assert changed == {0, 1, 2, 3}
    found = resharding.rewrite(placed, changed, 4, f"{scratch}/shards").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, t) for i, t, _ in rows)
    sizes, slots = Counter(), defaultdict(list)
    for row in found:
        assert row["size"] == len((row.text or "").encode()) + 1
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 4 * 301
    even = spark.createDataFrame([(i, "abc", i % 2) for i in range(100)], "doc_id long, text string, old_shard int")
    placed, changed = resharding.place(even, 2)
    assert changed == set()
    assert resharding.rewrite(placed, changed, 2, f"{scratch}/even").filter("shard = old_shard").count() == 100
    assert resharding.place(docs.limit(0), 4)[0].count() == 0
