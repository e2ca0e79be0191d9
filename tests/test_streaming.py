"""Streaming jobs over small report files written by the test, checked against direct computation.

Reports below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from vigilflow.schemas import ADVERSE_EVENTS
from vigilflow.streaming import reports as st

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _report(days, source, patient=1, outcome="mild"):
    return (patient, 20, "2023-12-30", "rash", "mild", outcome, "nurse", T0 + dt.timedelta(days=days), source)


# Same report content arriving at various times, plus a second report group.
ARRIVALS = [
    [_report(0, "a"), _report(0, "b"), _report(5, "c", patient=2)],
    [_report(10, "d"), _report(31, "e")],
    [_report(45, "f"), _report(46, "g", patient=2), _report(77, "h"), _report(20, "i", outcome="death")],
]


def _stage(spark, folder):
    for batch in ARRIVALS:
        spark.createDataFrame(batch, ADVERSE_EVENTS).coalesce(1).write.mode("append").parquet(folder)


def _brute_force_dedup(rows):
    kept, last = [], {}
    for r in sorted(rows, key=lambda r: (r[7], r[8])):
        key = r[:7]
        if key not in last or (r[7] - last[key]) > dt.timedelta(days=30):
            kept.append(r)
            last[key] = r[7]
    return kept


def test_dedup_keeps_first_copies_per_30_days(spark, scratch):
    folder = f"{scratch}/arrivals"
    _stage(spark, folder)
    q = st.start_dedup(st.report_stream(spark, folder, max_files_per_trigger=1), f"{scratch}/out",
                       f"{scratch}/ckpt")
    q.awaitTermination()
    got = sorted(r.source_file for r in spark.read.parquet(f"{scratch}/out").collect())
    expected = sorted(r[8] for r in _brute_force_dedup([r for b in ARRIVALS for r in b]))
    assert got == expected == ["a", "c", "e", "g", "h", "i"]


def test_lateness_reads_each_date_once_and_publishes_months_only(spark, scratch, capsys):
    folder = f"{scratch}/arrivals"
    undated = (1, 20, "unknown", "rash", "mild", "mild", "nurse", T0, "z")
    spark.createDataFrame([*ARRIVALS[1], undated], ADVERSE_EVENTS).write.parquet(folder)
    job = st.start_lateness_counts(st.report_stream(spark, folder), f"{scratch}/late", f"{scratch}/ckpt")
    job.awaitTermination()
    job.explain()
    assert " Filter " not in capsys.readouterr().out
    assert [tuple(r) for r in st.lateness_table(spark, f"{scratch}/late").collect()] == [("2023-12", 2, 0, 2)]
