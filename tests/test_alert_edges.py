"""Time-window alerts at their edges, against brute-force computation on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from vigilflow.operators import timeline

T0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
US = dt.timedelta(microseconds=1)
WEEK = dt.timedelta(days=7)

SILVER_DDL = "drug_id bigint, received_at timestamp, risk_tier string, outcome string"


def _brute_clusters(rows):
    crit = [(d, t) for d, t, tier, _ in rows if tier == "CRITICAL" and d is not None]
    out = []
    for d, t in crit:
        n = sum(1 for d2, t2 in crit if d2 == d and t - WEEK < t2 <= t)
        if n >= 3:
            out.append((d, t.replace(tzinfo=None), n))
    return sorted(out)


def test_critical_clusters_at_the_seven_day_edge(spark):
    times = [T0, T0 + WEEK, T0 + WEEK - US, T0 + 2 * WEEK, T0 + 2 * WEEK, T0 + 2 * WEEK - dt.timedelta(days=1),
             T0 + 20 * WEEK, T0 + 20 * WEEK + US, T0 + 20 * WEEK + dt.timedelta(days=6, hours=23), T0 + 21 * WEEK]
    rows = [(1, t, "CRITICAL", "death") for t in times] + [(2, T0, "CRITICAL", None), (1, T0, "HIGH", None)]
    df = spark.createDataFrame(rows, SILVER_DDL)
    got = sorted((r.drug_id, r.received_at, r.critical_in_window)
                 for r in timeline.critical_cluster_alerts(df).collect())
    assert got == _brute_clusters(rows)
    # Both copies at the same instant alert, and the edge row 7 days back is left out.
    assert [n for d, t, n in got if t == (T0 + 2 * WEEK).replace(tzinfo=None)] == [3, 3]
    assert (1, (T0 + 21 * WEEK).replace(tzinfo=None), 3) in got


def _brute_alerts(rows):
    out = {}
    for d in {r[0] for r in rows if r[0] is not None}:
        mine = sorted((t, tier, outcome) for dd, t, tier, outcome in rows if dd == d)
        levels = []
        for t, _, _ in mine:
            seen = [r for r in mine if r[0] <= t]
            deaths = sum(1 for r in seen if r[2] == "death")
            high = sum(1 for r in seen if r[1] in ("HIGH", "CRITICAL"))
            level = 3 if deaths else 2 if high >= 2 else 1 if len(seen) >= 2 else 0
            levels.append((t, level))
        for name, need in (("WEAK", 1), ("MODERATE", 2), ("STRONG", 3)):
            hits = [t for t, level in levels if level >= need]
            if hits:
                out[(d, name)] = min(hits).replace(tzinfo=None)
    return out


def test_first_alerts_with_tied_arrivals(spark):
    rows = [
        (1, T0, "LOW", "mild"), (1, T0, "HIGH", "mild"), (1, T0 + WEEK, "CRITICAL", "mild"),
        (1, T0 + 2 * WEEK, "LOW", "death"),
        (2, T0, "HIGH", "mild"),
        (3, T0, "LOW", "death"),
        (4, T0, "HIGH", "mild"), (4, T0 + US, "HIGH", "Death"), (4, T0 + WEEK, "LOW", "mild"),
        (None, T0, "CRITICAL", "death"),
    ]
    df = spark.createDataFrame(rows, SILVER_DDL)
    got = {(r.drug_id, r.signal_strength): r.reached_at for r in timeline.new_signal_alerts(df).collect()}
    assert got == _brute_alerts(rows)
    assert got[(1, "WEAK")] == T0.replace(tzinfo=None)
    assert got[(3, "WEAK")] == T0.replace(tzinfo=None)


def test_weekly_spike_on_a_constructed_series(spark):
    monday = dt.date(2024, 1, 1)
    counts = [2, 3, 2, 3, 2, 3, 2, 3, 2, 3, 2, 3, 12, 0, 2]
    rows = []
    for w, n in enumerate(counts):
        day = monday + dt.timedelta(weeks=w, days=2)
        rows += [(7, day.isoformat())] * n
    df = spark.createDataFrame(rows, "drug_id bigint, event_date string")
    got = [(r.week_start, r.events) for r in timeline.weekly_spike_detection(df).collect()]
    assert got == [(monday + dt.timedelta(weeks=12), 12)]


def test_report_clusters_take_one_report_scan_and_no_join(spark):
    day = lambda n: f"2024-01-{n:02d}"
    rows = [(1, 1, day(1), "death"), (1, 1, day(4), None), (1, 1, day(7), "death"), (1, 1, day(11), "mild"),
            (1, 2, day(1), None), (1, 2, day(1), None), (2, 1, day(1), "mild"), (2, 1, day(1), "death"), (3, 1, day(1), "mild")]
    events = spark.createDataFrame(rows, "patient_id long, drug_id long, event_date string, outcome string")
    found = timeline.duplicate_report_clusters(events)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.patient_id, r.drug_id, r.first_date.day, r.last_date.day, r.reports, r.distinct_outcomes)
                  for r in found.collect()) == [(1, 1, 1, 7, 3, 1), (1, 2, 1, 1, 2, 0), (2, 1, 1, 1, 2, 2)]
