"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

Features are the words of a text, its word pairs, its pairs with one word
between, and word beginnings (which stand for inflected forms), each present or
not, hashed into ``2**FEATURE_BITS`` places. The weights are learned with
FTRL-proximal: a learning rate of its own for every coordinate, and an L1
penalty that leaves most weights at exactly zero, so the model fits into a
small broadcast.

Training runs on ``SHARDS`` tasks side by side. After every round the states of
each coordinate are averaged over the shards that met it, and all go on from
there.

A null or empty text has no features and gets the score of the bias alone.
Training rows with a null label or text are left out; without any usable row
every score is 0.5.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilflow.llm.frames import free_name
from vigilflow.llm.memo import Memo

FEATURE_BITS = 20
#: A word's first letters, as a stand-in for its stem.
STEM_LETTERS = 5
SHARDS = 4
#: Places whose state travels in one row.
BLOCK = 4096
ROUNDS = 4
#: Learning happens on at most about this many labelled documents, drawn by a hash of their ids.
TRAINING_DOCUMENTS = 24_000
#: FTRL-proximal: learning rate (alpha, beta) and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.1

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STRIP = string.punctuation + "«»„“”‚‘’¿¡…"


def _hash_word(word: str) -> tuple[int, int]:
    word = word.lower().strip(_STRIP)
    return zlib.crc32(word.encode()), zlib.crc32(word[:STEM_LETTERS].encode(), 1)


_word_hashes = Memo(_hash_word)


def places_of(text: str | None) -> np.ndarray:
    """Feature places of a whole text, repeats included; place 0 is the bias."""
    words = (text or "").split()
    if not words:
        return np.zeros(1, np.uint64)
    word, stem = np.array(list(map(_word_hashes.__getitem__, words)), np.uint64).T
    both = [word * _MIX, stem * _MIX ^ np.uint64(1)]
    for gap, salt in ((1, 2), (2, 3)):
        both.append((word[:-gap] * _MIX ^ word[gap:] ^ np.uint64(salt)) * _MIX)
    return np.append(np.concatenate(both) >> np.uint64(64 - FEATURE_BITS), np.uint64(0))


def features(text: str | None) -> np.ndarray:
    """The distinct feature places of a text."""
    return np.unique(places_of(text)).astype(np.int32)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """FTRL-proximal's weights in closed form: zero wherever |z| stays within the L1 penalty."""
    return -np.where(np.abs(z) > L1, z - np.sign(z) * L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)


def _score(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def _learn(state: Broadcast):
    """One pass over a shard, starting from the averaged state; gives out the state in blocks of places."""

    def learned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        z, n = state.value.copy()
        met = np.zeros(len(z), bool)
        for frame in frames:
            for places, label in zip(frame["places"], frame["label"], strict=True):
                zs, ns = z[places], n[places]
                w = _weights(zs, ns)
                slope = _score(w.sum()) - label
                z[places] = zs + slope - (np.sqrt(ns + slope**2) - np.sqrt(ns)) / ALPHA * w
                n[places] = ns + slope**2
                met[places] = True
        for at in np.flatnonzero(met.reshape(-1, BLOCK).any(axis=1)):
            block = slice(at * BLOCK, (at + 1) * BLOCK)
            yield pd.DataFrame({"block": [at], "met": [np.packbits(met[block]).tobytes()],
                                "state": [_packed(np.stack([z[block], n[block]]), met[block])]})

    return learned


def _met(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)


def _packed(state: np.ndarray, met: np.ndarray) -> bytes:
    """The state of the places that were met, and of no others."""
    return state[:, met].astype(np.float32).tobytes()


def _unpacked(state: bytes) -> np.ndarray:
    return np.frombuffer(state, np.float32).reshape(2, -1)


def _averaged(shards: pd.DataFrame) -> pd.DataFrame:
    """A block's state, averaged at each place over the shards that met it: ``SHARDS`` rows at most."""
    met = np.stack([_met(m) for m in shards["met"]])
    mean = np.zeros((2, BLOCK))
    for places, state in zip(met, shards["state"], strict=True):
        mean[:, places] += _unpacked(state)
    mean /= np.maximum(met.sum(axis=0), 1)
    return pd.DataFrame({"block": shards["block"][:1], "met": [np.packbits(met.any(axis=0)).tobytes()],
                         "state": [_packed(mean, met.any(axis=0))]})


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> dict[int, float]:
    """Learn the weights (place to weight, zeros left out) from documents with a 0/1 label.

    Documents and labels with equal ids are paired each with each, and every pair trains once more.
    """
    known = labels.filter(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    share = TRAINING_DOCUMENTS / max(known.count(), TRAINING_DOCUMENTS)
    drawn = known.filter(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share * 1_000_000)
    drawn = drawn.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))

    @F.arrow_udf("array<int>")
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int32()))

    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(F.col("text").isNotNull())
            .join(F.broadcast(drawn), "id")  # about TRAINING_DOCUMENTS short rows at most
            .select("id", "label", places(F.col("text")).alias("places"))
            .repartition(SHARDS, "id").sortWithinPartitions(F.xxhash64("id", F.lit(7))).checkpoint())
    blocks = "block int, met binary, state binary"
    state = np.zeros((2, 2**FEATURE_BITS))
    for _ in range(ROUNDS):
        # All of the state goes on, so that rare words add up over the rounds: 8 bytes a place.
        shared = docs.sparkSession.sparkContext.broadcast(state)
        learned = rows.mapInPandas(_learn(shared), blocks).groupBy("block").applyInPandas(_averaged, blocks)
        state = state.copy()
        for row in learned.toLocalIterator():
            met, at = _met(row["met"]), row["block"] * BLOCK
            state[:, at:at + BLOCK][:, met] = _unpacked(row["state"])
        shared.unpersist()
    weights = _weights(*state)
    return {int(p): float(weights[p]) for p in np.flatnonzero(weights)}


def score(text: Column, weights: dict[int, float]) -> Column:
    """The chance (0 to 1) that a text is toxic."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = np.zeros(2**FEATURE_BITS)
        dense[list(weights)] = list(weights.values())
        for texts in batches:
            scores = []
            for text in texts:
                places = places_of(text.as_py())
                scores.append(_score(dense[np.unique(places[dense[places] != 0])].sum()))
            yield pa.array(scores, pa.float64())

    return scored(text)


def without_toxic(docs: DataFrame, weights: dict[int, float], least: float = 0.3, text_column: str = "text") -> DataFrame:
    """The documents that score below ``least``, with their columns as they are."""
    name = free_name(docs, "toxicity")
    return docs.withColumn(name, score(F.col(text_column), weights)).filter(F.col(name) < least).drop(name)
