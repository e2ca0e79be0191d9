"""Distributed numbering agrees with a plain sort over many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vigilflow.operators.analytics import ordered_rank


def test_ordered_rank_matches_python_sort(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"name{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "score int, name string").repartition(13)
    ranked = ordered_rank(df, [F.col("score").desc(), F.col("name").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.score, r.name) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
