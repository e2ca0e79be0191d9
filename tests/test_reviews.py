"""Edge cases of the periodic report and of proposed scoring weights."""

from __future__ import annotations

import datetime as dt
from vigilflow.operators.reviews import periodic_safety_report, scoring_change_impact, with_weights


def test_periods_add_up(spark):
    at = lambda month: dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc)
    rows = [(1, True, "Rash, rash ,fever", at(1)), (1, False, "rash", at(5)), (1, True, None, at(5)), (None, False, " ,", at(8))]
    silver = spark.createDataFrame(rows, "drug_id long, fda_reportable boolean, symptoms string, received_at timestamp")
    report = lambda start, end: {(r.drug_id, r.term): r[2:] for r in periodic_safety_report(silver, start, end).collect()}
    first, second = report("2024-01-01", "2024-04-30"), report("2024-05-01", "2024-08-01")
    assert first == {(1, "rash"): (1, 0, 1, 0, True), (1, "fever"): (1, 0, 1, 0, True)}
    assert second == {(1, "rash"): (0, 1, 1, 1, False), (1, "fever"): (0, 0, 1, 0, False), (1, None): (1, 0, 1, 0, True),
                      (None, None): (0, 1, 0, 1, True)}
