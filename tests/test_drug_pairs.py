"""Drug pairs of the same patients. Reports are made up for these tests."""

from __future__ import annotations

from vigilflow.operators import cooccurrence


def test_tasks_follow_the_number_of_reports(spark, monkeypatch):
    rows = [(p, d, "death" if (p, d) == (1, 7) else "mild") for p in range(4) for d in (7, 8, 9)]
    events = spark.createDataFrame(rows, "patient_id bigint, drug_id bigint, outcome string")
    monkeypatch.setattr(cooccurrence, "REPORTS_PER_TASK", 1)
    pairs = cooccurrence.polypharmacy_pairs(events)
    assert sorted(map(tuple, pairs.collect())) == [(7, 8, 4, 1), (7, 9, 4, 1), (8, 9, 4, 0)]
    assert ", 13), REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()
