"""Streaming jobs over arriving report files.

Every job reads reports with a declared schema from a folder that receives new
files, keeps its progress and state in a checkpoint, and writes through a sink
that makes each micro-batch land exactly once, so a job can be stopped at any
point and started again without losing or repeating rows:

* enrichment appends to a Parquet file sink (its metadata log commits each
  batch once);
* aggregations keep their running state in Spark's checkpointed state store
  and publish through ``foreachBatch`` into a folder per batch id, which a rerun
  of the same batch overwrites with the same rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigilflow.config import DEFAULT_RULES, Rules
from vigilflow.functions.dates import lenient_month_start, month_of, utc_date
from vigilflow.functions.scoring import is_high_risk
from vigilflow.operators.gold import SIGNAL_KEYS, signal_columns
from vigilflow.operators.silver import enrich_events
from vigilflow.schemas import ADVERSE_EVENTS, EVENT_COLUMNS, REPORT_FIELDS

# The state function below runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH = "batch_id"
SHARE = "patient_share"
# Must stay fixed for the life of a checkpoint.
PATIENT_SHARES = 8


def report_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Reports arriving as files under ``path``; each file is read once, oldest first."""
    reader = spark.readStream.schema(ADVERSE_EVENTS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="0 seconds")


def enrich_arrivals(reports: DataFrame, patients: DataFrame, drugs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Silver rows of arriving reports; the drug catalogue is sent to them, so that only the patient join moves reports."""
    return enrich_events(reports, patients, F.broadcast(drugs), rules)


def start_enrichment(reports: DataFrame, patients: DataFrame, drugs: DataFrame, silver_path: str,
                     checkpoint: str, rules: Rules = DEFAULT_RULES, available_now: bool = True) -> StreamingQuery:
    """Enrich arriving reports against fixed patient and drug tables and append them to silver."""
    enriched = enrich_arrivals(reports, patients, drugs, rules)
    writer = (enriched.writeStream.format("parquet").option("path", silver_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def _snapshot_writer(root: str, key: str | None = None):
    """Write each batch into a folder of its own, without rows that lack ``key``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if key is None else batch.where(F.col(key).isNotNull())
        rows.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")
    return write


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The rows written by the newest batch of a snapshot sink.

    Only the batch number travels to the driver (from the folder listing); the
    newest folder is then read on its own.
    """
    newest = spark.read.parquet(root).select(F.max(BATCH)).first()[0]
    return spark.read.parquet(f"{root}/{BATCH}={newest}")


def start_drug_signal_state(enriched: DataFrame, sink_root: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep running sums per drug group in the state store; publish changed ones per batch.

    Each drug's patients are dealt over a few shares, and the state of a share holds
    their ids. The state so has far fewer keys than there are reports, and a drug that
    very many patients take is spread over tasks. ``current_drug_signals`` adds up the shares.
    """
    share = F.pmod(F.xxhash64("patient_id"), F.lit(PATIENT_SHARES)).alias(SHARE)
    state = enriched.groupBy(*SIGNAL_KEYS, share).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("outcome") == "death").alias("deaths"),
        F.count_if(is_high_risk(F.col("risk_tier"))).alias("high_risk_events"),
        F.count_if(F.col("fda_reportable")).alias("fda_reportable_count"),
        F.sum("total_score").alias("score_sum"),
        F.max("total_score").alias("max_severity_score"),
        F.size(F.collect_set("patient_id")).alias("patients"))
    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(sink_root)))
    return _trigger(writer, available_now).start()


def current_drug_signals(spark: SparkSession, sink_root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Safety signals over all reports processed so far by ``start_drug_signal_state``."""
    updates = spark.read.parquet(sink_root)
    keys = [*SIGNAL_KEYS, SHARE]
    values = [c for c in updates.columns if c not in keys and c != BATCH]
    latest = (updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
              .select(*keys, "v.*"))
    agg = latest.groupBy(*SIGNAL_KEYS).agg(
        F.sum("total_events").cast("bigint").alias("total_events"),
        F.sum("deaths").cast("bigint").alias("deaths"),
        F.sum("high_risk_events").cast("bigint").alias("high_risk_events"),
        F.sum("fda_reportable_count").cast("bigint").alias("fda_reportable_count"),
        (F.sum("score_sum") / F.sum("total_events")).alias("avg_severity_score"),
        F.max("max_severity_score").alias("max_severity_score"),
        F.sum("patients").cast("bigint").alias("unique_patients_affected"))
    return agg.select(*SIGNAL_KEYS, "total_events", "deaths", "high_risk_events", "fda_reportable_count",
                      "avg_severity_score", "max_severity_score", "unique_patients_affected",
                      *signal_columns(rules))


DEDUP_WINDOW_DAYS = 30
# Hash buckets of report keys per shuffle partition.
DEDUP_BUCKETS_PER_PARTITION = 4
_DAY_MICROS = 86_400_000_000
DEDUP_STATE = T.StructType([
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("kept_us", T.ArrayType(T.LongType())),
    T.StructField("newest_us", T.LongType()),
])


def _dedup_bucket(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep or drop the reports of one hash bucket; state holds the arrivals of kept reports with their keys."""
    window = DEDUP_WINDOW_DAYS * _DAY_MICROS
    kept: dict[str, list[int]] = {}
    newest = 0
    if state.exists:
        keys, times, newest = state.get
        for k, t in zip(keys, times):
            kept.setdefault(k, []).append(t)
    frames = [f for f in batches if not f.empty]
    if frames:
        pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        micros = pdf["received_us"].to_numpy()  # an instant: local clock times repeat when clocks change
        newest = max(newest, int(micros.max()))
        order = np.lexsort((pdf["source_file"].astype(str).to_numpy(), micros))
        report_keys = pdf["report_key"].to_numpy()
        keep = []
        for i in order:
            k, t = report_keys[i], int(micros[i])
            if not any(0 <= t - before <= window for before in kept.get(k, ())):
                keep.append(i)
                kept.setdefault(k, []).append(t)
        if keep:
            yield pdf.iloc[keep][EVENT_COLUMNS]
    # Arrivals may come out of order by a window's length, so a kept arrival is remembered for two of them.
    live = [(k, t) for k, times in kept.items() for t in times if t >= newest - 2 * window]
    state.update(([k for k, _ in live], [t for _, t in live], newest))


def start_dedup(reports: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
                buckets: int | None = None) -> StreamingQuery:
    """Drop resubmissions of a report that arrive within 30 days after a kept copy.

    Reports with equal report fields (nulls equal) share a report key (the JSON
    text of the seven fields, exact). Keys are spread over a fixed number of
    hash buckets; each bucket's state maps its live keys to the arrivals of their
    kept copies, so one state call handles many reports. A late report is dropped
    only for a copy that arrived before it. Entries are dropped
    two windows behind the newest arrival of their bucket; reports are never
    dropped for being late. ``buckets``
    defaults to a few per shuffle partition; it must stay fixed for the life of
    the checkpoint.
    """
    if buckets is None:
        partitions = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = DEDUP_BUCKETS_PER_PARTITION * partitions
    keyed = (reports.withColumn("received_us", F.unix_micros("received_at"))
             .withColumn("report_key", F.to_json(F.struct(*REPORT_FIELDS)))
             .withColumn("bucket", F.pmod(F.xxhash64("report_key"), F.lit(buckets))))
    deduped = (keyed.groupBy("bucket")
               .applyInPandasWithState(_dedup_bucket, ADVERSE_EVENTS, DEDUP_STATE, "append",
                                       GroupStateTimeout.NoTimeout))
    writer = (deduped.writeStream.format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def start_lateness_counts(reports: DataFrame, sink_root: str, checkpoint: str, lateness_months: int = 3,
                          available_now: bool = True) -> StreamingQuery:
    """Per event month, reports that arrived before the month's lateness limit and those after.

    A report is on time if it arrived before the first instant of the month
    ``lateness_months`` after its event month; once arrivals pass that instant
    the on-time count is final and later reports only add to the late count.
    Reports without a month are counted too, so that each date is read once, but not published.
    """
    m = lenient_month_start(F.col("event_date"))
    closes = F.unix_date(F.add_months(m, lateness_months)).cast("bigint") * F.lit(_DAY_MICROS)
    rows = reports.select(month_of(m).alias("year_month"),
                          (F.unix_micros("received_at") < closes).alias("on_time"))
    counts = rows.groupBy("year_month").agg(
        F.count_if(F.col("on_time")).alias("on_time_events"),
        F.count_if(~F.col("on_time")).alias("late_events"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(sink_root, "year_month")))
    return _trigger(writer, available_now).start()


def lateness_table(spark: SparkSession, sink_root: str) -> DataFrame:
    return latest_snapshot(spark, sink_root).withColumn(
        "total_events", F.col("on_time_events") + F.col("late_events"))


def start_daily_intake(reports: DataFrame, enriched: DataFrame, sink_root: str, checkpoint_root: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """One-day arrival windows: reports received, and reportable and critical enriched rows.

    Two streaming aggregations (raw reports and enriched rows) with their own
    checkpoints; ``daily_intake_table`` joins their latest snapshots.
    """
    day = utc_date(F.col("received_at")).alias("arrival_date")
    received = reports.groupBy(day).agg(F.count(F.lit(1)).alias("reports"))
    flagged = enriched.groupBy(day).agg(F.count_if(F.col("fda_reportable")).alias("reportable"),
                                        F.count_if(F.col("risk_tier") == "CRITICAL").alias("critical"))
    queries = []
    for name, df in (("received", received), ("flagged", flagged)):
        writer = (df.writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoint_root}/{name}")
                  .foreachBatch(_snapshot_writer(f"{sink_root}/{name}")))
        queries.append(_trigger(writer, available_now).start())
    return queries


def daily_intake_table(spark: SparkSession, sink_root: str) -> DataFrame:
    received = latest_snapshot(spark, f"{sink_root}/received")
    flagged = latest_snapshot(spark, f"{sink_root}/flagged")
    return (received.join(flagged, "arrival_date", "left")
            .select("arrival_date", "reports", F.coalesce(F.col("reportable"), F.lit(0)).alias("reportable"),
                    F.coalesce(F.col("critical"), F.lit(0)).alias("critical")))
