"""Collocations against counts of every phrase by itself."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vigilflow.llm import collocations


def plain(rows: list[tuple], least: int, most: int, inside: int) -> set[tuple]:
    counts: Counter = Counter()
    for _, lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", ()] += len(words)
            for size in range(1, 6):
                counts.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    phrases = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    found = {}
    for (lang, words), a in phrases.items():
        longer = [b for (other, w), b in phrases.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * b >= inside * a for b in longer):
            continue
        n = counts[lang, ()]
        score, _, l, r = min((1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k, counts[lang, words[:k]],
                              counts[lang, words[k:]]) for k in range(1, len(words)))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, n))
    return {(lang, rank, phrase.decode(), -a, l, r, n, -score)
            for lang, all_of in found.items() for rank, (score, a, phrase, l, r, n) in enumerate(sorted(all_of)[:most], 1)}


def made_up_rows(seed: int) -> list[tuple]:
    """Invented texts over few words, so that many phrases repeat."""
    rng = random.Random(seed)
    words = ["New", "york", "is", "éa", "the", "BIG", "apple", "a", " x", "\x1cq", *[f"rare{i}" for i in range(60)]]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]
    text = lambda n: "".join(rng.choice(words[:10] if rng.random() < 0.8 else words) + rng.choice(ends) for _ in range(n))
    rows = [(i, rng.choice(["en", "en", "de", None]), text(rng.choice([1, 5, 60]))) for i in range(150)]
    fixed = "new york is the big apple of the east. "
    return [*rows, *[(900 + i, "en", fixed * 2) for i in range(6)], (None, "en", fixed), (2, "en", fixed), (2, "en", fixed),
            (1000, "fr", None), (1001, "fr", ""), (1002, "xx", " \t. ,")]


@pytest.mark.parametrize(("seed", "most", "inside"), [(1, 2000, 100), (2, 7, 60)])
def test_collocations_match_plain_counts(spark, seed, most, inside):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, n int, w1 string")
    found = collocations.collocations(docs.repartition(4), least=5, most=most, inside=inside).collect()
    expected = plain(rows, 5, most, inside)
    assert len(found) == len(expected) > 20
    assert {tuple(r) for r in found} == expected


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.collocations(docs).collect() == []
