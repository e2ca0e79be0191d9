"""Fact-to-dimension joins that stay fast when keys are null or skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Null keys never match; they are spread over this many shuffle buckets instead
# of landing in one partition.
NULL_KEY_SPREAD = 1024


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, spread_by: tuple[str, ...],
                   how: str = "left", moment: str | None = None) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``key`` with the key column first.

    Spark picks the join by the dimension's size in bytes. If it shuffles, fact
    rows with a null key spread over many partitions by a hash of ``spread_by``
    (varied columns that are read anyway, so that pruning keeps working),
    and adaptive execution splits partitions of hot keys.

    With ``moment``, a time column of ``fact``, a dimension row matches only from
    its ``valid_from`` up to, but not at, its ``valid_to``; null means no limit.
    """
    fact_cols = [c for c in fact.columns if c != key]
    dim_cols = [c for c in dim.columns if c != key and not (moment and c in ("valid_from", "valid_to"))]
    salt = F.when(F.col(key).isNull(),
                  F.pmod(F.xxhash64(*spread_by), F.lit(NULL_KEY_SPREAD))
                  ).otherwise(F.lit(0))
    f = fact.withColumn("__salt", salt).alias("f")
    d = dim.withColumn("__salt", F.lit(0).cast("bigint")).alias("d")
    cond = (F.col(f"f.{key}") == F.col(f"d.{key}")) & (F.col("f.__salt") == F.col("d.__salt"))
    if moment:
        at, start, end = F.col(f"f.{moment}"), F.col("d.valid_from"), F.col("d.valid_to")
        cond = cond & (start.isNull() | (start <= at)) & (end.isNull() | (at < end))
    joined = f.join(d, cond, how)
    key_col = F.col(f"f.{key}") if how in ("left", "left_outer", "inner") else F.coalesce(F.col(f"f.{key}"), F.col(f"d.{key}"))
    return joined.select(key_col.alias(key), *[F.col(f"f.{c}") for c in fact_cols],
                         *[F.col(f"d.{c}") for c in dim_cols])
