"""Repeated passages against a plain search over all strings of the given width."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilflow.llm import repeated_passages
from vigilflow.llm.repeated_passages import WIDTH


def plain(texts: list[str | None]) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Removed ranges and kept bytes of each text, string by string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + WIDTH] for d in data for i in range(len(d) - WIDTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WIDTH + 1):
            if seen[d[i:i + WIDTH]] > 1:
                gone[i:i + WIDTH] = b"\1" * WIDTH
        edges = [i for i in range(len(d) + 1) if (i and gone[i - 1]) != (i < len(d) and gone[i])]
        out.append((list(zip(edges[::2], edges[1::2], strict=True)), bytes(c for c, g in zip(d, gone, strict=True) if not g)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts that share passages of many lengths, cut and joined in many ways."""
    rng = random.Random(seed)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 8))) for _ in range(n))
    shared = [words(60) for _ in range(4)]
    texts: list[str | None] = [None, "", "a" * 199, "a" * 200, "b" * 201, "xy" * 700, "c" * 5000, "é" * 100, "é" * 100]
    for _ in range(25):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(shared)
            at = rng.randrange(len(passage))
            parts += [words(rng.randrange(0, 40)), passage[at:at + rng.randrange(150, 400)]]
        texts.append("".join(parts))
    return [*texts, texts[-1], texts[-2], texts[-3][:-1], *[shared[0] + str(n) for n in range(6)]]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_match_a_plain_search(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(n, t, "x", 0) for n, t in enumerate(texts)], "doc_id long, text string, bucket string, twin int")
    rows = {r.doc_id: r for r in repeated_passages.without_repeats(docs.repartition(5)).collect()}
    assert len(rows) == len(texts)
    for n, (text, (spans, kept)) in enumerate(zip(texts, plain(texts), strict=True)):
        assert rows[n].n_bytes == len((text or "").encode())
        assert [(s.start, s.end) for s in rows[n].removed] == spans, n
        assert bytes(rows[n].kept) == kept


def test_long_texts_are_taken_in_steps(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "STEP", 300)
    texts = made_up_texts(3)
    for first, group in enumerate(repeated_passages._ranges(np.array([len((t or "").encode()) for t in texts]))):
        assert sum(last - start + 1 for _, start, last in group) <= 300, first


def test_equal_ids_and_missing_ids(spark):
    passage = "".join(random.Random(4).choices("abcdefgh ", k=300))
    rows = [(None, passage), (None, passage), (1, "short"), (1, passage + "!"), (1, "short")]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted((r.doc_id or 0, bytes(r.kept)) for r in found.collect())
    assert kept == [(0, b""), (0, b""), (1, b"!"), (1, b"short"), (1, b"short")]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeats(docs).agg(F.count("*")).first()[0] == 0
