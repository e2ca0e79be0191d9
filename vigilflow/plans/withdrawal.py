"""Taking back report files that were delivered in error.

The stored reports name the file they came from, and so does silver. A withdrawal
finds the buckets that hold reports of the files, writes only these anew without
them, and builds the gold tables from what is left. One commit publishes all tables
together with the list of withdrawn files, which later loads leave out. A run that
stops before it changes nothing and can be started again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilflow.config import DEFAULT_RULES, Rules
from vigilflow.plans.published import keep_findings, register_tables, write_gold
from vigilflow.plans.store import TableSet, new_run_id
from vigilflow.plans.update import Version, bucket_of, buckets_in, per_drug, serious


def withdraw_files(spark: SparkSession, target_root: str, files: DataFrame, as_of: dt.date | str | None = None,
                   rules: Rules = DEFAULT_RULES, on_stage: Callable[[str], None] | None = None) -> DataFrame:
    """Remove the reports of ``files`` from the stored tables and show per drug what it lost.

    ``files`` has a column ``source_file``. Names that no stored report carries, null
    and repeated names have no effect; if none is left, nothing is written and no row
    returned. Equal reports from other files stay. Without ``as_of`` the days left to
    each deadline count from the same date as before. ``cleared`` marks drugs whose
    signal called for a review before and does not now.
    """
    store = TableSet(spark, target_root)
    info, before_run, run_id = store.info(), store.current_run(), new_run_id()
    if before_run is None:
        raise FileNotFoundError(f"nothing published under {target_root}")
    version, buckets = Version(store, info, run_id), info["buckets"]
    before = per_drug(store.table("safety_signals", before_run), "before", rules)
    names = files.select("source_file").distinct()
    sources = [name for name in ("reports", "uploaded") if name in version.parts]

    found = None
    for name in sources:
        held = (version.read(name).select("source_file", bucket_of(buckets).alias("bucket")).distinct()
                .join(names, "source_file", "left_semi"))
        found = held if found is None else found.union(held)
    found.write.parquet(store.path(run_id, "withdrawn_places"))  # one row per file and bucket, read twice
    found = spark.read.schema(found.schema).parquet(store.path(run_id, "withdrawn_places"))
    touched = buckets_in(found)
    if not touched:
        return before.limit(0).select(
            "drug_id", "events_before", F.col("events_before").alias("events_after"), "deaths_before",
            F.col("deaths_before").alias("deaths_after"), "signal_before", F.col("signal_before").alias("signal_after"),
            F.lit(False).alias("cleared"))

    gone = found.select("source_file").distinct()
    version.put("withdrawn_files", gone.withColumn("bucket", F.lit(0)))
    for name in [*sources, "enriched_events"]:
        def left(group: set[int], name: str = name) -> DataFrame:
            stored = version.read(name, group)
            return stored.join(gone, "source_file", "left_anti").select(stored.columns)

        version.put_in_place(name, left, touched, buckets, replaced=touched)
    if on_stage:
        on_stage("enriched_events")

    silver, as_of = version.read("enriched_events"), str(as_of or info["as_of"])
    counts = {**info["counts"], "adverse_events": sum(version.read(name).count() for name in sources),
              "enriched_events": silver.count(), **write_gold(store, run_id, silver, as_of, rules)}
    store.commit(run_id, {**info, "as_of": as_of, "counts": counts, "kind": "withdrawal", "parts": version.parts,
                          "schemas": version.schemas, "writers": {"enriched_events": run_id}})
    keep_findings(store, run_id, counts["adverse_events"], as_of)
    register_tables(spark, target_root)

    after = per_drug(store.table("safety_signals", run_id), "after", rules)
    none = F.lit(0).cast("bigint")
    return (before.join(after, "drug_id", "left")
            .withColumn("events_after", F.coalesce("events_after", none))
            .where("events_after < events_before")
            .select("drug_id", "events_before", "events_after", "deaths_before", F.coalesce("deaths_after", none).alias("deaths_after"),
                    "signal_before", "signal_after", (serious("signal_before") & ~serious("signal_after")).alias("cleared")))
