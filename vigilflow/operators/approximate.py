"""Sketch-based summaries and sampling for the full report history.

Distinct counts use HyperLogLog++ and percentiles use Spark's quantile
summaries: both merge partial sketches map-side, so memory per group stays
fixed however many reports a drug or class holds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilflow.functions.scoring import is_high_risk
from vigilflow.functions.text import symptom_set

# Relative standard deviation of the distinct-patient estimate.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error is at most rows / accuracy.
PERCENTILE_ACCURACY = 10_000

DEFAULT_TIER_FRACTIONS: Mapping[str, float] = {"LOW": 0.01, "MEDIUM": 0.01, "HIGH": 0.1, "CRITICAL": 1.0}
SAMPLE_COLUMNS = ["patient_id", "drug_id", "event_date", "symptoms", "outcome", "received_at",
                  "total_score", "risk_tier", "fda_reportable"]


def approx_unique_patients(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per drug: exact report count and an estimate of distinct patients."""
    return (events.where(F.col("drug_id").isNotNull()).groupBy("drug_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("patient_id", rsd).cast("double").alias("approx_patients")))


def approx_score_quantiles(silver: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per stored drug class: report count and approximate 50th, 90th and 99th percentile of total score."""
    q = F.percentile_approx("total_score", [0.5, 0.9, 0.99], accuracy)
    agg = silver.groupBy("drug_class").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    return agg.select("drug_class", "events", *[F.col("q")[i].cast("int").alias(n)
                                                 for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_symptoms(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Symptoms making up more than ``share`` of symptom mentions in HIGH/CRITICAL reports.

    Mentions are counted per term with map-side combining (the number of
    distinct terms bounds the shuffle), which gives exact counts, within any
    error a sketch would be allowed.
    """
    terms = (silver.where(is_high_risk(F.col("risk_tier")))
             .select(F.explode(symptom_set(F.col("symptoms"))).alias("symptom"))
             .groupBy("symptom").agg(F.count(F.lit(1)).alias("n")))
    total = terms.select(F.sum("n")).scalar()
    return terms.where(F.col("n") > total * share).select(
        "symptom", F.col("n").cast("double").alias("approx_events"))


def stratified_event_sample(silver: DataFrame, seed: int = 42,
                            fractions: Mapping[str, float] = DEFAULT_TIER_FRACTIONS) -> DataFrame:
    """Rows kept with their tier's fraction (1.0 keeps the whole tier).

    The draw is a hash of the seed and the row, so it does not depend on how the
    data is split into tasks. Exact copies of a row are kept or left out together.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *silver.columns), F.lit(2**40)) / 2**40
    f = F.lit(0.0)
    for tier, frac in fractions.items():
        f = F.when(F.col("risk_tier") == tier, F.lit(float(frac))).otherwise(f)
    return silver.where(draw < f).select(*SAMPLE_COLUMNS)
