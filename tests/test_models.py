"""Properties of the learned views, which have no single expected output."""

from __future__ import annotations
from pyspark.sql import functions as F

from vigilflow import queries
from vigilflow.operators import models
from vigilflow.sources.tables import Inputs


def test_symptom_profile_clusters(spark, small_tables):
    inp = Inputs(spark, small_tables)
    first = {r.drug_id: r.cluster for r in models.symptom_profile_clusters(inp.adverse_events, inp.drugs).collect()}
    again = {r.drug_id: r.cluster for r in models.symptom_profile_clusters(inp.adverse_events, inp.drugs).collect()}
    drugs = {r.drug_id for r in inp.adverse_events.where(F.col("drug_id").isNotNull()).select("drug_id").distinct()
             .collect()}
    assert first == again
    assert set(first) <= drugs and len(first) >= 0.9 * len(drugs)
    assert set(first.values()) <= set(range(8))
