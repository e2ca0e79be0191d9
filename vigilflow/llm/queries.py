"""The operators of this package over a folder of tables.

Queries are functions of ``(spark, folder)``; stages of the corpus pipeline are
functions of ``(spark, docs, folder)``. Tokenizer files come from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilflow.llm import (
    byte_bpe,
    collocations,
    credentials,
    decontamination,
    fill_in_middle,
    language_id,
    order_minhash,
    repeated_passages,
    resharding,
    simhash,
    token_counts,
    token_store,
    toxicity,
)
from vigilflow.llm.frames import send_package, shared_folder

#: A document that scores this much counts as toxic.
TOXIC = 0.3
SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    send_package(spark)
    shared_folder(spark)  # operators checkpoint there
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _held_out() -> Column:
    """A quarter of the documents, by a checksum of their ids, is kept out of all learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _toxicity_weights(spark: SparkSession, docs: DataFrame, folder: str) -> dict[int, float]:
    return toxicity.fit(docs.filter(~_held_out()), _table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the chance that it is toxic, learned from the labels of those not held out."""
    docs = _table(spark, folder, "documents")
    score = toxicity.score(F.col("text"), _toxicity_weights(spark, docs, folder))
    return (docs.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return toxicity.without_toxic(docs, _toxicity_weights(spark, docs, folder), TOXIC)


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its tokens and how they spread over its lines, from one encoding of the whole text."""
    lines = token_counts.line_tokens(F.col("text"), _tokenizer("byte_bpe_50k.tiktoken"))
    return (_table(spark, folder, "documents").select("doc_id", lines.alias("lines"))
            .select("doc_id", F.aggregate("lines", F.lit(0.0), lambda n, x: n + x["tokens"]).cast("long").alias("n_tokens"),
                    F.size("lines").alias("n_lines"), "lines"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document a digest of its token ids and of the text that they decode to."""
    found = byte_bpe.round_trip(F.col("text"), _tokenizer("byte_bpe_50k.tiktoken"))
    docs = _table(spark, folder, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, ready for training."""
    ids = byte_bpe.token_ids(F.col("text"), _tokenizer("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", ids.alias("token_ids"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item, whole or edited, with the share of its words that they keep."""
    docs = _table(spark, folder, "documents")
    leaks = decontamination.leaks(docs, _table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.inline(leaks))


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item."""
    return docs.filter(F.size(decontamination.leaks(docs, _table(spark, folder, "benchmark"))) == 0)


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the secrets found in it: those that stand alone, and all with linked parts."""
    found = _table(spark, folder, "documents").select("doc_id", credentials.spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.BASE_KINDS],
        F.sha2(listed(of(*credentials.BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and their lengths adjusted."""
    return (docs.withColumn("text", credentials.redact(F.col("text")))
            .withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast("long"))))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest id of its group of near copies."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def fingerprints_under_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its order-sensitive fingerprint, and how far it follows an edit of half the text."""
    return order_minhash.under_splices(_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, read these back and give each document's place and checksum."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_store.write(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json").decode())
    return token_store.read(spark, path).select(
        "doc_id", "start", "n_tokens", token_store.crc32_of_ids(F.col("tokens")).alias("ids_crc32"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its likeliest language, learned from the labels of those not held out."""
    docs = _table(spark, folder, "documents")
    found = language_id.predict(F.col("text"), language_id.fit(docs.filter(~_held_out())))
    return docs.select("doc_id", _held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from the files that hold them now into evenly filled shards.

    The file names, dealt out in order, make the present shards.
    """
    docs = _table(spark, folder, "documents")
    names = sorted(path.rsplit("/", 1)[-1] for path in docs.inputFiles())
    dealt = F.element_at(F.split("_metadata.file_path", "/"), -1)
    old = F.pmod(F.array_position(F.array(*map(F.lit, names)), dealt) - 1, F.lit(SHARDS)).cast("int")
    placed, changed = resharding.place(docs.select("doc_id", "text", old.alias("old_shard")), SHARDS)
    path = f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}"
    return resharding.rewrite(placed, changed, SHARDS, path).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how its fill-in-the-middle text is cut, with digests of that text and of the text restored from it."""
    made = _table(spark, folder, "documents").select(
        "doc_id", fill_in_middle.transformed(F.coalesce("text", F.lit("")), F.col("doc_id"), seed=7).alias("made"))
    back = fill_in_middle.restored(F.col("made.output"), F.col("made.form"))
    return made.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                       F.sha2("made.output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much of its text also stands elsewhere, and a digest of the rest."""
    cut = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def typical_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"), least=100, most=2000, inside=100)
