"""Sketch results stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vigilflow import queries
from vigilflow.sources.tables import Inputs


def test_approx_unique_patients_within_bounds(spark, small_tables):
    events = Inputs(spark, small_tables).adverse_events
    exact = {r.drug_id: (r.events, r.patients) for r in events.where(F.col("drug_id").isNotNull())
             .groupBy("drug_id").agg(F.count(F.lit(1)).alias("events"),
                                     F.count_distinct("patient_id").alias("patients")).collect()}
    approx = {r.drug_id: r for r in queries.approx_unique_patients(spark, small_tables).collect()}
    assert set(approx) == set(exact)
    errors = []
    for drug, (n, p) in exact.items():
        assert approx[drug].events == n
        if p == 0:
            assert approx[drug].approx_patients == 0
        else:
            errors.append(abs(approx[drug].approx_patients - p) / p)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
