"""Stored change-feed merges: idempotent, incremental, and equal to applying the whole feed.

Records and changes below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vigilflow.operators import cdc
from vigilflow.plans import dimensions
from vigilflow.schemas import ADVERSE_EVENTS, DRUG_COLUMNS, DRUG_UPDATES, DRUGS, PATIENT_COLUMNS, PATIENT_UPDATES, PATIENTS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _at(days):
    return T0 + dt.timedelta(days=days)


SNAPSHOT = [
    (1, "Alpha", "ssri", "M1", 2000, False),
    (2, "Beta", "antibiotic", "M2", 2001, False),
    (2, "Beta", "antibiotic", "M2", 2001, False),
    (3, "Gamma", "statin", "M3", 2002, True),
    (3, "Gamma X", "statin", "M3", 2002, True),
    (4, "Delta", None, None, None, None),
]
CHANGES = [
    (10, "U", _at(1), 1, "Alpha", "ssri", "M1", 2000, True),
    (11, "D", _at(2), 2, None, None, None, None, None),
    (12, "I", _at(3), 5, "Eps", "chemotherapy", "M5", 2010, False),
    (12, "I", _at(3), 5, "Eps", "chemotherapy", "M5", 2010, False),
    (13, "U", _at(3), 2, "Beta 2", "antibiotic", "M2", 2001, True),
    (14, "I", _at(4), 1, "Alpha", "SSRI", "M1", 2000, True),
    (15, "D", _at(5), 6, None, None, None, None, None),
]


def _rows(df):
    return sorted(tuple((v is None, repr(v)) for v in r) for r in df.collect())


def test_apply_change_feed(spark):
    snap = spark.createDataFrame(SNAPSHOT, DRUGS)
    feed = spark.createDataFrame(CHANGES, DRUG_UPDATES)
    got = {(r.drug_id, r.drug_name, r.drug_class, r.black_box_warning)
           for r in cdc.apply_change_feed(snap, feed, "drug_id", DRUG_COLUMNS).collect()}
    assert got == {(1, "Alpha", "SSRI", True), (2, "Beta 2", "antibiotic", True), (3, "Gamma", "statin", True),
                   (3, "Gamma X", "statin", True), (4, "Delta", None, None), (5, "Eps", "chemotherapy", False)}


def test_stored_merge_is_incremental_and_idempotent(spark, scratch):
    snap = spark.createDataFrame(SNAPSHOT, DRUGS)
    feed = spark.createDataFrame(CHANGES, DRUG_UPDATES)
    store = f"{scratch}/drugs"
    first, rest = feed.where(F.col("change_seq") <= 12), feed
    dimensions.merge_dimension(spark, store, first, "drug_id", DRUG_COLUMNS, snapshot=snap)
    merged = dimensions.merge_dimension(spark, store, rest, "drug_id", DRUG_COLUMNS)
    whole = cdc.apply_change_feed(snap, feed, "drug_id", DRUG_COLUMNS)
    assert _rows(merged) == _rows(whole)
    again = dimensions.merge_dimension(spark, store, rest, "drug_id", DRUG_COLUMNS)
    assert _rows(again) == _rows(whole)


def test_history_extends_like_a_full_rebuild(spark, scratch):
    snap = spark.createDataFrame(SNAPSHOT, DRUGS)
    feed = spark.createDataFrame(CHANGES, DRUG_UPDATES)
    store = f"{scratch}/history"
    dimensions.merge_history(spark, store, feed.where(F.col("change_seq") <= 12), "drug_id", DRUG_COLUMNS,
                             snapshot=snap)
    extended = dimensions.merge_history(spark, store, feed, "drug_id", DRUG_COLUMNS)
    full = cdc.history_versions(snap, feed, "drug_id", DRUG_COLUMNS)
    assert _rows(extended.select(*full.columns)) == _rows(full)
    current = {(r.drug_id, r.change_seq) for r in full.where("is_current").collect()}
    assert current == {(1, 14), (2, 13), (3, None), (4, None), (5, 12)}


def test_anomalies(spark):
    snap = spark.createDataFrame(SNAPSHOT, DRUGS)
    feed = spark.createDataFrame(CHANGES, DRUG_UPDATES)
    got = {(r.change_seq, r.kind) for r in cdc.change_anomalies(snap, feed, "drug_id", "drugs").collect()}
    assert got == {(12, "redelivered"), (13, "update_missing"), (14, "insert_existing"), (15, "delete_missing")}


def test_an_empty_feed_still_stores_the_snapshot_without_copies(spark, scratch):
    snap = spark.createDataFrame([*SNAPSHOT, SNAPSHOT[0]], DRUGS)
    none = spark.createDataFrame([], DRUG_UPDATES)
    dimensions.merge_dimension(spark, f"{scratch}/drugs", none, "drug_id", DRUG_COLUMNS, snapshot=snap)
    stored = dimensions.merge_dimension(spark, f"{scratch}/drugs", none, "drug_id", DRUG_COLUMNS)
    assert _rows(stored) == _rows(snap.distinct())


def test_a_merge_rewrites_only_buckets_with_changed_records(spark, scratch):
    reports = spark.createDataFrame([(p, 1, "2024-01-02", "fever", None, None, None, None, "f") for p in range(40)], ADVERSE_EVENTS)
    people = spark.createDataFrame([(p, 30, "F", 60.0, False, False, False) for p in range(40)], PATIENTS)
    change = {"op": "U", "changed_at": T0, "patient_id": 7, "age": 80}
    feed = lambda *seqs: spark.createDataFrame([{"change_seq": n, **change} for n in seqs], PATIENT_UPDATES)
    none = spark.createDataFrame([], DRUG_UPDATES)
    merge = lambda *seqs: dimensions.merge_silver_changes(
        spark, scratch, None, reports, people, spark.createDataFrame(SNAPSHOT, DRUGS), feed(*seqs), none, PATIENT_COLUMNS, DRUG_COLUMNS)
    assert merge(1).count() == 40
    store = dimensions.TableSet(spark, scratch)
    before = {part["folder"] for part in store.parts("silver")[0]}
    merged = merge(1, 2)
    written = [part for part in store.parts("silver")[0] if part["folder"] not in before]
    assert [len(part["buckets"]) for part in written] == [1]
    assert sorted(r.patient_id for r in merged.where("age = 80").collect()) == [7] and merged.count() == 40
