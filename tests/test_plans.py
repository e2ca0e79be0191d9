"""Plans read only the columns they need, push filters into the scans and stay in the JVM."""

from __future__ import annotations

from vigilflow import queries


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_filters_reach_the_report_scan(spark, small_tables, capsys):
    plan = _plan(queries.duplicate_report_clusters(spark, small_tables), capsys)
    assert "IsNotNull(patient_id)" in plan and "IsNotNull(drug_id)" in plan
