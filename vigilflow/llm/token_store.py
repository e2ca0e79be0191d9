"""Token ids in Parquet files that can be read selectively.

``write`` encodes whole documents and stores them in ascending order of their
ids: a list column of token ids, dictionary-encoded (two bytes for most ids
instead of four), and metadata columns with rising values, delta-encoded. Row
groups and pages have a set size, and the page indexes with the least and
greatest document id of each page let a reader skip all others. ``read`` gives
the documents of a range, or all; columns that are not selected are not read.

Every document ends with ``END_OF_DOCUMENT``, also a null or empty text.
Documents without an id come first; rows with equal ids lie side by side.
"""

from __future__ import annotations

import re
import string
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from vigilflow.llm.memo import Memo

END_OF_DOCUMENT = 2
ROW_GROUP_BYTES = 32 * 2**20
PAGE_BYTES = 256 * 2**10
#: Documents encoded between two output batches.
BATCH = 1000

#: Marks that are tokenized apart from letters before them; an apostrophe may begin a token such as "'s".
_PUNCTUATION = string.punctuation.replace("'", "")
#: Characters at which Python splits words although they are not white space to tokenizers.
_CONTROL_SPACE = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts word by word; white space always ends a token of these vocabularies."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        self.encode_all = tokenizer.encode_batch_fast
        self.merge = tokenizer.model.tokenize
        self.spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.words = Memo(self._word, limit=500_000)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():  # one piece already: only merges are left
            return array("i", [token.id for token in self.merge(word)]).tobytes()
        core = word.rstrip(_PUNCTUATION)
        if core.isalpha() and "Σ" not in core:  # its lower case depends on what follows
            if core != word:  # letters and the marks after them are tokenized apart
                return self.words[core.lower()] + self.words[word[len(core):]]
            if word == word.lower() and unicodedata.is_normalized("NFC", word):
                return array("i", [token.id for token in self.merge(self.spell(word)[0][0])]).tobytes()
        return array("i", self.encode_all([word], add_special_tokens=False)[0].ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if _CONTROL_SPACE.search(text):
            return np.array(self.encode_all([text], add_special_tokens=False)[0].ids, np.int32)
        lower = text.lower()
        if text.isascii() or "Σ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower):
            text = lower  # case does not matter to these vocabularies, and fewer words are new
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.split())), np.int32)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker."""
    return WordEncoder(tokenizer_json)


def write(docs: DataFrame, path: str, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode ``docs`` into a new folder of files.

    Columns: ``doc_id``, ``part`` (number of the file), ``first`` (ids before
    the document in its file), ``n_tokens`` and ``tokens``.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        end, first, part = np.array([END_OF_DOCUMENT], np.int32), 0, TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows = batch.slice(at, BATCH)
                ids = [x for text in rows.column(1).to_pylist() for x in (encode(text or ""), end)]
                ends = np.cumsum([0, *map(len, ids)])[::2]
                starts = first + ends[:-1]
                first += int(ends[-1])
                tokens = pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(rows), part, np.int32)), pa.array(starts),
                     pa.array(np.diff(ends)), tokens], ["doc_id", "part", "first", "n_tokens", "tokens"])

    (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encoded, f"doc_id {id_type}, part int, first long, n_tokens long, tokens array<int>")
     .write
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#first", "false")
     .option("parquet.enable.dictionary#n_tokens", "false")
     .option("parquet.block.size", str(ROW_GROUP_BYTES))
     .option("parquet.page.size", str(PAGE_BYTES))
     .parquet(path))


def read(spark: SparkSession, path: str, least=None, most=None) -> DataFrame:
    """Stored documents, all or those with ids from ``least`` to ``most``.

    ``start`` counts the ids of all documents before, over all files. Only the
    metadata columns are read for it: one sum per file.
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    if least is not None:
        stored = stored.filter(F.col("doc_id") >= least)
    if most is not None:
        stored = stored.filter(F.col("doc_id") <= most)
    return (stored.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "tokens"))


def crc32_of_ids(tokens: Column) -> Column:
    """Checksum of ids as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def summed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            ends, ids = rows.offsets.to_numpy(), memoryview(rows.values.to_numpy().astype("<u4").tobytes())
            yield pa.array([crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())

    return summed(tokens)
