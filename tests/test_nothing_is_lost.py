"""Late, odd and rare input rows reach the results."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from vigilflow.operators import models, quality
from vigilflow.schemas import ADVERSE_EVENTS
from vigilflow.streaming.reports import start_dedup


def report(patient: int, day: dt.datetime, source: str = "f") -> tuple:
    return (patient, 1, "2023-01-01", "nausea", "mild", "recovered", "nurse", day, source)


def test_late_reports_pass_the_deduplication_stream(spark, scratch):
    newest = dt.datetime(2024, 6, 1)
    batches = [[report(1, newest), report(2, newest - dt.timedelta(days=10))],
               [report(3, newest - dt.timedelta(days=70)), report(1, newest + dt.timedelta(days=30)), report(4, newest)]]
    for rows in batches:
        spark.createDataFrame(rows, ADVERSE_EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(ADVERSE_EVENTS).parquet(f"{scratch}/in")
        start_dedup(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    kept = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r.patient_id for r in kept) == [1, 2, 3, 4]


def test_late_copies_are_dropped_only_for_earlier_ones(spark, scratch):
    rng, start = random.Random(8), dt.datetime(2024, 1, 1)
    fixed = [[(1, 30), (2, 10), (2, 60)], [(1, 20), (2, 15)]]  # patient 1: 10 days before a kept copy; 2: 5 days after one
    walks = [[(3 + rng.randrange(4), rng.randrange(55)) for _ in range(12)] for _ in range(3)]
    batches = [*fixed, *walks]
    kept: dict[int, list[int]] = {}
    for n, rows in enumerate(batches):
        for patient, day in sorted(rows, key=lambda row: row[1]):
            if not any(0 <= day - before <= 30 for before in kept.get(patient, [])):
                kept.setdefault(patient, []).append(day)
        arrivals = [report(p, start + dt.timedelta(days=day), f"f{n}") for p, day in rows]
        spark.createDataFrame(arrivals, ADVERSE_EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(ADVERSE_EVENTS).parquet(f"{scratch}/in")
        start_dedup(stream, f"{scratch}/out", f"{scratch}/checkpoint", buckets=2).awaitTermination()
    found = [(r.patient_id, (r.received_at - start).days) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert (1, 20) in found and (2, 15) not in found
    assert sorted(found) == sorted((p, day) for p, days in kept.items() for day in days)


def test_a_mistyped_year_does_not_move_the_forecast(spark):
    arrived = dt.datetime(2023, 1, 3)
    rows = [("ssri", f"20{y}-{m:02d}-05", arrived) for y in (19, 20, 21, 22) for m in range(1, 13) for _ in range(4)]
    silver = spark.createDataFrame([*rows, ("ssri", "2099-01-01", arrived)], "drug_class string, event_date string, received_at timestamp")
    found = models.event_volume_forecast(silver, horizon=2).orderBy("year_month").collect()
    assert [r.year_month for r in found] == ["2023-01", "2023-02"]
    assert all(abs(r.forecast_events - 4) < 0.1 for r in found)


def test_forecast_counts_reports_without_a_class(spark):
    rows = [(None, f"20{y}-{m:02d}-05") for y in (19, 20, 21, 22) for m in range(1, 13) for _ in range(4)]
    silver = spark.createDataFrame(rows, "drug_class string, event_date string")
    found = models.event_volume_forecast(silver, horizon=2).orderBy("year_month").collect()
    assert [r.year_month for r in found] == ["2023-01", "2023-02"]
    assert all(abs(r.forecast_events - 4) < 1e-6 for r in found)


def test_dates_with_a_line_end_are_padded(spark):
    dates = spark.createDataFrame([("2023-04\n",), ("2023-02-30\n",), ("2023-04",)], "d string")
    assert [r[0] for r in dates.select(quality.date_category(F.col("d"))).collect()] == ["padded", "other", "month_only"]
