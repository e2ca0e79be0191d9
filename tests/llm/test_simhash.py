"""SimHash near-duplicates against a walk over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vigilflow.llm import simhash


def brute_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c
                                for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], max_bits: int = 4) -> dict[int, int]:
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)] + ["É", "ÀB", "x y"]
    texts = [None, "", " \t\n", "One", "one", "a b c"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([5, 60, 400]))
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy).upper())
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, component string")
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == brute_components(prints)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(brute_components(prints).values())


@pytest.mark.parametrize("block", [50, 4096])
def test_large_buckets_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", block)
    rng = random.Random(6)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for _ in range(400)}
    values |= {rng.getrandbits(64) for _ in range(100)}
    prints = {int(np.uint64(v).astype(np.int64)): v for v in values}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    try:
        links = [(r.one, r.other) for r in simhash.near_links(frame).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in links)
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        a, b = sorted((top(prints[a]), top(prints[b])))
        root[b] = a
    expected = brute_components({v: v for v in values})
    assert {v: top(v) for v in values} == expected


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (2, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, one), (None, two), (2, three)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_of_each(docs.withColumn("lang", F.lit("en"))).count() == 0
