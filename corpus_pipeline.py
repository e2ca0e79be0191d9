"""Prepare a text corpus for training: a chain of stages over a table of documents.

Each stage takes ``(spark, docs, folder)``, works on all that its predecessor
kept and returns the documents with the same columns; only the last returns
token ids instead. ``run`` writes each result as Parquet and rereads it, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigilflow.llm import queries
from vigilflow.llm.frames import shared_folder

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", queries.without_toxic),
    ("near copies", queries.without_near_copies),
    ("benchmark leaks", queries.without_leaks),
    ("secrets", queries.without_secrets),
    ("encoding", queries.encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the results stay under the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
