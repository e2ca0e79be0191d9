"""Stored dimension tables kept current from their change feeds.

Each store remembers the highest ``change_seq`` it has applied; a later merge
applies only changes above it, so re-applying the same feed changes nothing.
Merges are published through ``TableSet`` commits, so readers see either the
previous state or the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilflow.operators.cdc import (
    apply_change_feed,
    copied_keys,
    distinct_changes,
    history_versions,
    merge_silver,
    touched_keys,
)
from vigilflow.operators.silver import enrich_events
from vigilflow.plans.store import TableSet, new_run_id
from vigilflow.plans.update import BUCKETS, Version, bucket_of, buckets_in, patient_bucket


def _pending(changes: DataFrame, last_seq: int | None) -> DataFrame:
    return changes if last_seq is None else changes.where(F.col("change_seq") > F.lit(last_seq))


def _max_seq(changes: DataFrame) -> int | None:
    return changes.agg(F.max("change_seq")).first()[0]


def merge_dimension(spark: SparkSession, store_root: str, changes: DataFrame, key: str, columns: list[str],
                    snapshot: DataFrame | None = None) -> DataFrame:
    """Merge changes above the last applied change_seq into the stored current table.

    The first merge starts from ``snapshot``. Returns the stored current table.
    """
    store = TableSet(spark, store_root)
    if store.current_run() is None:
        current, last_seq = snapshot.select(*columns), None
    else:
        current, last_seq = store.table("current"), store.info().get("last_seq")
    pending = _pending(changes, last_seq)
    top = _max_seq(pending)
    if top is None and store.current_run() is not None:
        return current
    run_id = new_run_id()
    store.write(run_id, "current", apply_change_feed(current, pending, key, columns))
    store.commit(run_id, {"last_seq": top})
    return store.table("current")


def extend_history(history: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Extend a versioned history with later changes.

    Each touched key's open version is closed at its first new change; the new
    insert and update changes become versions, closed by the next change.
    """
    ch = distinct_changes(changes)
    first_new = ch.groupBy(key).agg(F.min_by("changed_at", "change_seq").alias("closed_at"))
    closed = (history.join(first_new, key, "left")
              .withColumn("valid_to", F.coalesce(F.col("valid_to"), F.col("closed_at")))
              .select(*columns, "change_seq", "valid_from", "valid_to"))
    empty = ch.limit(0).select(*columns)
    added = history_versions(empty, ch, key, columns).where(F.col("change_seq").isNotNull())
    return (closed.unionByName(added.select(*columns, "change_seq", "valid_from", "valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()))


def merge_history(spark: SparkSession, store_root: str, changes: DataFrame, key: str, columns: list[str],
                  snapshot: DataFrame | None = None) -> DataFrame:
    """Extend the stored history with changes above the last applied change_seq."""
    store = TableSet(spark, store_root)
    if store.current_run() is None:
        pending, top = changes, _max_seq(changes)
        history = history_versions(snapshot, changes, key, columns)
    else:
        last_seq = store.info().get("last_seq")
        pending = _pending(changes, last_seq)
        top = _max_seq(pending)
        if top is None:
            return store.table("history")
        history = extend_history(store.table("history"), pending, key, columns)
    run_id = new_run_id()
    store.write(run_id, "history", history)
    store.commit(run_id, {"last_seq": top})
    return store.table("history")


def store_silver(spark: SparkSession, store_root: str, silver: DataFrame | None, events: DataFrame, patients: DataFrame,
                 drugs: DataFrame, buckets: int = BUCKETS) -> None:
    """Store reports, records and silver in buckets of patients, so that a merge finds what belongs together in one place.

    Without ``silver`` it is built from the stored tables, bucket by bucket.
    """
    store, run_id = TableSet(spark, store_root), new_run_id()
    version = Version(store, {}, run_id)
    version.put("reports", events.withColumn("bucket", bucket_of(buckets)), gather=False)
    version.put("patients", patients.withColumn("bucket", patient_bucket(buckets)))
    version.put("drugs", drugs.withColumn("bucket", F.lit(0)))
    if silver is None:
        version.put_in_place("silver", lambda group: enrich_events(
            version.read("reports", group), version.read("patients", group), F.broadcast(version.read("drugs"))),
            set(range(buckets)), buckets, replaced=set())
    else:
        version.put("silver", silver.withColumn("bucket", bucket_of(buckets)), gather=False)
    store.commit(run_id, {"parts": version.parts, "schemas": version.schemas, "buckets": buckets})


def merge_silver_changes(spark: SparkSession, store_root: str, silver: DataFrame | None, events: DataFrame,
                         patients: DataFrame, drugs: DataFrame, patient_changes: DataFrame,
                         drug_changes: DataFrame, patient_columns: list[str],
                         drug_columns: list[str]) -> DataFrame:
    """Bring a stored silver table up to date after dimension changes, by merging.

    ``silver`` (None: built from the other three) seeds the store on first use,
    together with the reports and the dimension snapshots. Changes above each feed's
    last applied change_seq are merged into the stored dimensions, and only silver
    rows of touched patients or drugs are rebuilt, in the buckets that hold any.
    Without new changes nothing is written. Returns the stored silver table.
    """
    store = TableSet(spark, store_root)
    if store.current_run() is None:
        store_silver(spark, store_root, silver, events, patients.select(*patient_columns), drugs.select(*drug_columns))
    info, run_id = store.info(), new_run_id()
    version, buckets = Version(store, info, run_id), info["buckets"]
    merged_before = "last_patient_seq" in info
    last_p, last_d = info.get("last_patient_seq"), info.get("last_drug_seq")
    pend_p, pend_d = _pending(patient_changes, last_p), _pending(drug_changes, last_d)
    top_p, top_d = _max_seq(pend_p), _max_seq(pend_d)
    if top_p is None and top_d is None and merged_before:
        return store.table("silver")
    cur_p, cur_d = version.read("patients"), version.read("drugs")
    touched_p, touched_d = touched_keys(pend_p, "patient_id"), touched_keys(pend_d, "drug_id")
    if last_p is None:
        touched_p = touched_p.unionByName(copied_keys(cur_p, "patient_id"))
    if last_d is None:
        touched_d = touched_d.unionByName(copied_keys(cur_d, "drug_id"))
    version.put("touched_patients", touched_p.distinct().withColumn("bucket", patient_bucket(buckets)), replaced=None)
    version.put("touched_drugs", touched_d.distinct().withColumn("bucket", F.lit(0)), replaced=None)
    touched_d = F.broadcast(version.read("touched_drugs"))
    changed = {b for part in version.parts["touched_patients"] for b in part["buckets"]}
    current_p = apply_change_feed(version.read("patients", changed), pend_p, "patient_id", patient_columns)
    version.put("patients", current_p.withColumn("bucket", patient_bucket(buckets)), replaced=changed)
    version.put("drugs", apply_change_feed(cur_d, pend_d, "drug_id", drug_columns).withColumn("bucket", F.lit(0)), replaced=None)
    rebuilt = changed | buckets_in(version.read("reports").join(touched_d, "drug_id", "left_semi")
                                   .select(bucket_of(buckets).alias("bucket")))

    def merged(group: set[int]) -> DataFrame:
        return merge_silver(version.read("silver", group), version.read("reports", group), version.read("patients", group),
                            F.broadcast(version.read("drugs")), version.read("touched_patients", group), touched_d)

    if rebuilt:
        version.put_in_place("silver", merged, rebuilt, buckets, replaced=rebuilt)
    store.commit(run_id, {"parts": version.parts, "schemas": version.schemas, "buckets": buckets,
                          "last_patient_seq": top_p if top_p is not None else last_p,
                          "last_drug_seq": top_d if top_d is not None else last_d})
    return store.table("silver")
