"""Language identification with multinomial naive Bayes over hashed character n-grams.

Counts of one, two and three letter sequences per language give a matrix of log
probabilities (n-gram places by languages), which is small and broadcast. Texts
are scored in numpy: their n-grams are hashed all at once and the matching rows
of the matrix summed.

A text that is null or holds no letter is ``und`` with score 0. Without any
labelled text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 2**16
#: Learning happens on about this many labelled documents, drawn by a hash of their ids,
TRAINING_DOCUMENTS = 20_000
#: and on about this many of each language at least, or all that it has.
LEAST_OF_EACH = 100
UNKNOWN = "und"
#: Characters hashed at a time, so that long texts need little memory.
BLOCK = 1 << 16

_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_places(text: str) -> Iterator[np.ndarray]:
    """Hashed places of all n-grams, block by block; runs of other characters count as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_IS_LETTER[codes], codes, 32)
    codes = codes[(codes != 32) | np.r_[True, codes[:-1] != 32]]
    for at in range(0, len(codes), BLOCK):
        one = codes[max(0, at - 2):at + BLOCK]
        new = at - max(0, at - 2)
        two = one[1:] * np.uint32(0x9E3779B1) ^ one[:-1]
        three = two[1:] * np.uint32(0x85EBCA6B) ^ one[:-2]
        for grams, first in ((one, new), (two, max(new - 1, 0)), (three, max(new - 2, 0))):
            yield (grams[first:] * np.uint32(0xC2B2AE35)) >> np.uint32(16)


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities, learned from the labelled documents given."""
    known = docs.filter(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    sizes = known.groupBy(language_column).count().collect()
    languages = sorted(row[0] for row in sizes)
    share = TRAINING_DOCUMENTS / max(sum(row[1] for row in sizes), TRAINING_DOCUMENTS)
    rates = known.sparkSession.createDataFrame([(row[0], max(share, LEAST_OF_EACH / row[1])) for row in sizes],
                                               "language string, rate double")
    number = {language: i for i, language in enumerate(languages)}

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), PLACES), np.int64)
        for frame in frames:
            for text, language in zip(frame["text"], frame["language"], strict=True):
                for places in ngram_places(text):
                    counts[number[language]] += np.bincount(places, minlength=PLACES)
        row, place = counts.nonzero()
        yield pd.DataFrame({"row": row, "place": place, "count": counts[row, place]})

    draw = F.pmod(F.xxhash64(id_column), F.lit(1_000_000))
    drawn = (known.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"), draw.alias("draw"))
             .join(F.broadcast(rates), "language").filter(F.col("draw") < F.col("rate") * 1_000_000)
             .select("text", "language"))
    # At most PLACES rows for each language, whatever the number of documents.
    found = (drawn.mapInPandas(counted, "row int, place int, count long")
             .groupBy("row", "place").agg(F.sum("count").alias("count")).toPandas())
    counts = np.full((PLACES, len(languages)), 0.5)
    counts[found["place"], found["row"]] += found["count"]
    return languages, np.log(counts / counts.sum(axis=0, keepdims=True)).astype(np.float32)


def predict(text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """``(lang_pred, score)``: the likeliest language and its probability."""
    languages, logs = model

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for text in texts.to_pylist():
                name, chance = UNKNOWN, 0.0
                if languages and text and any(map(str.isalpha, text)):
                    counts = sum(np.bincount(places, minlength=PLACES) for places in ngram_places(text))
                    used = np.flatnonzero(counts)
                    total = counts[used] @ logs[used].astype(np.float64)
                    odds = np.exp(total - total.max())
                    name, chance = languages[int(total.argmax())], float(1 / odds.sum())
                names.append(name)
                scores.append(chance)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])

    return predicted(text)
