"""Phrases whose words occur together far more often than apart, per language.

Only the longest windows are counted: at every word, that word and the next
``LONGEST - 1`` of its piece of text, padded with nulls at the piece's end. A
``ROLLUP`` over these lead columns sums the windows by ever shorter beginnings, which
gives the count of every shorter phrase, of single words and of all words, without
listing n-grams of each length.

Before that, windows are shortened where no frequent phrase can go on. Every task
counts the phrases it meets, of all lengths, into ``CELLS`` shared counters that stop
at the limit; a phrase whose counter stays below is rarer than that itself. These
counters, and the map of the full ones, have the same size for any corpus. If they
fill up (at about ``CELLS`` times the limit in words), fewer windows are shortened;
the result is the same.

A phrase is scored at each of its cuts into two parts: how often it occurs, over
how often it would if its parts were unrelated; the lowest score counts. Phrases
that (nearly) only occur inside a longer one are dropped.

Null texts count as empty, a null language as ``und``. Repeated rows count each
time. Only A to Z are lower-cased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilflow.llm.frames import stored

LONGEST = 5
CELLS = 2**26
#: Counters that travel in one row, between the tasks that count and those that add up.
PART = 2**16
#: Tasks that rank one language's phrases side by side before the last ranking.
RANKING_TASKS = 64
#: Bytes of text whose windows are counted together in a task.
BLOCK = 2 * 2**20

_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + _ENDS, string.ascii_lowercase.encode() + b" " + b"\n" * len(_ENDS))
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Block:
    """Texts of one language as numbered words, with number 0 after every piece of text."""

    def __init__(self, lang: str, texts: list[bytes]):
        words = [w for w in b"\n".join([*texts, b""]).translate(_PLAIN).replace(b"\n", b" \n ").split(b" ") if w]
        numbers = dict.fromkeys([b"\n", *words])
        self.lang, self.words = lang, list(numbers)
        numbers.update(zip(numbers, range(len(numbers)), strict=True))
        self.ids = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        digests = np.array([xxhash.xxh64_intdigest(w, len(lang)) for w in self.words], np.uint64)
        self.digests = (digests ^ np.uint64(xxhash.xxh64_intdigest(lang))) * _MIX

    def counters(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, two and so on: which places start so many words of a piece, and the counter of each such phrase."""
        word, whole = self.digests[self.ids], self.ids != 0
        phrase, fits = word, whole
        for _ in range(LONGEST):
            yield fits, (phrase >> np.uint64(65 - CELLS.bit_length())).astype(np.int32)
            word, whole = np.append(word[1:], word[:1]), np.append(whole[1:], False)
            phrase, fits = (phrase ^ word >> np.uint64(7)) * _MIX, fits & whole


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            held.setdefault(lang, []).append(text.as_py())
            sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
            if sizes[lang] > BLOCK:
                yield Block(lang, held.pop(lang))
                del sizes[lang]
        for lang, texts in held.items():
            yield Block(lang, texts)


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for every counter that reaches ``least``: ``CELLS / 8`` bytes."""
    kind = np.min_scalar_type(2 * least)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(CELLS, kind)
        for block in _blocks(batches):
            for fits, cells in block.counters():
                met, sizes = np.unique(cells[fits], return_counts=True)
                held[met] = np.minimum(held[met] + sizes, least)
        for part in range(CELLS // PART):
            counts = held[part * PART:(part + 1) * PART]
            if counts.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": pa.array([counts.tobytes()])})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.frombuffer(counts, kind)
                sums[part] = np.minimum(sums[part] + counts, least).astype(kind) if part in sums else counts
        for part, counts in sums.items():
            bits = np.packbits(counts >= least, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": pa.array([bits])})

    full = (texts.mapInArrow(counted, "part int, counts binary").repartition("part").mapInArrow(added, "part int, bits binary"))
    bits = np.zeros((CELLS // PART, PART // 8), np.uint8)
    for row in full.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def windows(texts: DataFrame, least: int) -> DataFrame:
    """The longest windows with their counts: ``lang``, the lead columns and ``n``."""
    shared = texts.sparkSession.sparkContext.broadcast(_frequent(texts, least))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for block in _blocks(batches):
            going, lead, columns = np.ones(len(block.ids), bool), block.ids, []
            for fits, cells in block.counters():
                going = going & fits & (marked[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 1)
                columns.append(np.where(going, lead, 0))
                lead = np.append(lead[1:], np.int32(0))
            # Most windows hold one word, or none if it is rare: it still counts as a word.
            table = np.column_stack(columns)[block.ids != 0]
            long = table[:, 1] != 0
            single = np.bincount(table[~long, 0])
            alone = np.flatnonzero(single)
            found, sizes = np.unique(table[long], axis=0, return_counts=True)
            found = np.concatenate([np.pad(alone[:, None], ((0, 0), (0, LONGEST - 1))), found])
            sizes = np.concatenate([single[alone], sizes])
            names = pa.array([None, *block.words[1:]], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.lang] * len(found), pa.string()), *[names.take(pa.array(c)) for c in found.T], pa.array(sizes)],
                ["lang", *_WORDS, "n"])

    return (texts.mapInArrow(counted, f"lang string, {', '.join(f'{w} string' for w in _WORDS)}, n long")
            .groupBy("lang", *_WORDS).agg(F.sum("n").alias("n")))


def phrase_counts(docs: DataFrame, least: int, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """All phrases of up to ``LONGEST`` words with at least ``least`` occurrences: ``lang``, ``phrase``, ``size``, ``n``.

    The empty phrase (size 0) has the number of all words of a language.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    summed = stored(windows(texts, least)).rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    size = LONGEST - F.bit_count("left_out")
    # Padding gives the same nulls as summing up; such windows are part of the shorter phrase already.
    return (summed.withColumn("size", size.cast("int"))
            .filter((F.col("size") >= 0) & ((F.col("n") >= least) | (F.col("size") == 0))
                    & (F.size(F.array_compact(F.array(*_WORDS))) == F.col("size")))
            .select("lang", F.concat_ws(" ", *_WORDS).alias("phrase"), "size", "n"))


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, inside: int = 100, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """Each language's first ``most`` phrases: ``lang``, ``rank``, ``phrase``, counts ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts at its weakest cut and ``n``
    all words; the score is ``floor(1000 a n / (l r))``. Phrases occur at least
    ``least`` times, and less than ``inside`` percent of that inside a longer one.
    """
    counts = stored(phrase_counts(docs, least, text_column, lang_column))
    phrases = counts.filter("size > 1").withColumnRenamed("n", "a")
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    totals = counts.filter("size = 0").select("lang", "n")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumns({"first": _part(F.lit(1), F.col("cut")), "rest": _part(F.col("cut") + 1, F.col("size") - F.col("cut"))})
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
            .withColumns({"expected": exact("l") * exact("r"), "found": (F.col("a") * 1000).cast("decimal(19,0)") * exact("n")}))
    scored = (cuts.groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct(F.expr("found div expected").alias("score"), "cut", "l", "r")).alias("weakest")))
    ranges = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: F.struct(first.alias("first"), size.alias("size")))))
    inner = (phrases.filter("size > 2").select("lang", "phrase", F.col("a").alias("longer"), F.explode(ranges).alias("range"))
             .groupBy("lang", _part(F.col("range.first"), F.col("range.size")).alias("phrase")).agg(F.max("longer").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score",
                    F.pmod(F.xxhash64("phrase"), F.lit(RANKING_TASKS)).alias("share")))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = lambda df, *keys: (df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long"))
                                .filter(F.col("rank") <= most))
    return ranked(ranked(kept, "lang", "share").drop("rank"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
