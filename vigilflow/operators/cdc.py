"""Change feeds of the patient and drug sources: apply, version and audit them.

A feed row carries ``change_seq`` (commit order), ``op`` (I, U or D),
``changed_at`` and the full row image after the change. Feed order and
``changed_at`` never decide anything; ``change_seq`` alone orders changes and a
change delivered twice (same ``change_seq``) counts once.

The latest change per key comes from one ``max_by`` aggregate, which combines
map-side, and each change's successor comes from a range-partitioned sort and
an equi-join on position, so a key with very many changes never gathers them
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilflow.operators.silver import enrich_events

def with_successor(rows: DataFrame, key: str, order: str, carried: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each carried column: that column of the next row of the same key in ``order``.

    The rows are range-partitioned and sorted by (key, order), so one key's rows
    may span several partitions and no key is ever gathered in one task. Each
    row's position comes from ``monotonically_increasing_id`` (partition number
    in the high bits); the successor is the next position in the partition or,
    for a partition's last row, the first position of the next non-empty
    partition. It is found by an equi-join on the position. The sorted rows are
    checkpointed (or persisted) so both uses see the same positions. ``order``
    must be unique within a key.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartitionByRange(n, key, order).sortWithinPartitions(key, order)
               .withColumn("_pos", F.monotonically_increasing_id()))
    if spark.sparkContext.getCheckpointDir():
        ordered = ordered.checkpoint(eager=True)
    else:
        ordered = ordered.persist()
        ordered.count()
    part = F.shiftright(F.col("_pos"), 33)
    bounds = ordered.groupBy(part.alias("_part")).agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
    after = bounds.select("_part", "_last",
                          F.min("_first").over(Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing))
                          .alias("_next_first"))
    located = ordered.join(F.broadcast(after), part == F.col("_part")).withColumn(
        "_next_pos", F.when(F.col("_pos") == F.col("_last"), F.col("_next_first")).otherwise(F.col("_pos") + 1))
    nxt = ordered.select(F.col("_pos").alias("_next_pos"), F.col(key).alias("_next_key"),
                         *[F.col(c).alias(f"next_{c}") for c in carried])
    joined = located.join(nxt, "_next_pos", "left")
    same = F.col("_next_key") == F.col(key)
    return joined.select(*rows.columns, *[F.when(same, F.col(f"next_{c}")).alias(f"next_{c}") for c in carried])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_seq (re-deliveries are exact copies)."""
    return changes.dropDuplicates(["change_seq"])


def latest_changes(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the op and row image of its highest-change_seq change."""
    image = F.struct(F.col("op"), *[F.col(c) for c in columns if c != key])
    latest = changes.groupBy(key).agg(F.max_by(image, F.col("change_seq")).alias("last"))
    return latest.select(key, "last.*")


def apply_change_feed(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Current table after applying ``changes`` to ``snapshot``.

    Keys in the feed end as their latest change says: nothing after a delete,
    exactly that image after an insert or update (both act as upserts). Keys not
    in the feed keep their snapshot rows, exact copies reduced to one and
    conflicting versions all kept.
    """
    latest = latest_changes(changes, key, columns)
    upserts = latest.where(F.col("op") != "D").select(*columns)
    untouched = snapshot.select(*columns).distinct().join(latest.select(key), key, "left_anti")
    return untouched.select(*columns).unionByName(upserts)


def history_versions(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every state of each record with the span in which it held (slowly changing dimension, type 2).

    Snapshot versions (change_seq and valid_from null) are closed by the key's
    first change; each insert or update version is closed by the key's next
    change. A delete closes the version before it and opens none.
    """
    ch = distinct_changes(changes)
    ordered = (with_successor(ch.select(key, "op", "change_seq", "changed_at", *[c for c in columns if c != key]),
                              key, "change_seq", ["changed_at"])
               .withColumnRenamed("next_changed_at", "valid_to"))
    change_versions = ordered.where(F.col("op").isin("I", "U")).select(
        *columns, "change_seq", F.col("changed_at").alias("valid_from"), "valid_to")
    first_change = ch.groupBy(key).agg(F.min_by("changed_at", "change_seq").alias("valid_to"))
    snap_versions = (snapshot.select(*columns).distinct().join(first_change, key, "left")
                     .select(*columns, F.lit(None).cast("bigint").alias("change_seq"),
                             F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"))
    out = snap_versions.unionByName(change_versions)
    return out.withColumn("is_current", F.col("valid_to").isNull())


def states_over_time(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The records that ``apply_change_feed`` leaves at every moment, with ``valid_from`` and ``valid_to``.

    At a moment the change with the highest change_seq among those committed by
    then counts. A change committed later but with a lower change_seq than one
    before it therefore never shows.
    """
    by_time = Window.partitionBy(key).orderBy("changed_at", F.desc("change_seq"))
    ahead = F.max("change_seq").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    shown = (distinct_changes(changes).withColumn("__ahead", ahead)
             .where(F.col("__ahead").isNull() | (F.col("change_seq") > F.col("__ahead")))
             .withColumn("valid_to", F.lead("changed_at").over(by_time)))
    changed = shown.where("op != 'D'").select(*columns, F.col("changed_at").alias("valid_from"), "valid_to")
    first = changes.groupBy(key).agg(F.min("changed_at").alias("valid_to"))
    before = (snapshot.select(*columns).distinct().join(first, key, "left")
              .select(*columns, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"))
    return before.unionByName(changed)


def boxed_warning_effect(events: DataFrame, drugs: DataFrame, changes: DataFrame, days: int = 365) -> DataFrame:
    """Per drug that gained a boxed warning: reports, deaths and hospitalisations before and after.

    A drug gained one if a later version has it, but neither its first version
    nor any record of the ``drugs`` snapshot has. Days have 24 hours.
    """
    warned = F.coalesce("black_box_warning", F.lit(False))
    versions = (drugs.select("drug_id", warned.alias("warned"), F.lit(None).cast("bigint").alias("change_seq"),
                             F.lit(None).cast("timestamp").alias("changed_at"))
                .unionByName(changes.where("op != 'D'").select("drug_id", warned.alias("warned"), "change_seq", "changed_at")))
    order = F.coalesce("change_seq", F.lit(-2**63))  # snapshot records come first
    gained = (versions.groupBy("drug_id")
              .agg(F.min(order).alias("first"), F.min(F.when(F.col("warned"), order)).alias("gain"),
                   F.min_by("changed_at", F.when(F.col("warned"), order)).alias("gained_at"))
              .where("gain > first").select("drug_id", "gained_at"))
    span = days * 86_400_000_000
    since = F.unix_micros("received_at") - F.unix_micros("gained_at")
    outcomes = {"reports": F.lit(True), "deaths": F.col("outcome") == "death", "hospitalized": F.col("outcome") == "hospitalized"}
    sides = {"before": (since >= -span) & (since < 0), "after": (since >= 0) & (since < span)}
    names = [f"{what}_{side}" for what in outcomes for side in sides]
    counted = (events.select("drug_id", "received_at", "outcome").join(gained, "drug_id").groupBy("drug_id")
               .agg(*[F.count_if(is_so & there).alias(f"{what}_{side}")
                      for what, is_so in outcomes.items() for side, there in sides.items()]))
    latest = events.select(F.unix_micros(F.max("received_at"))).scalar()
    full = F.coalesce(latest >= F.unix_micros("gained_at") + span, F.lit(False))
    return (gained.join(counted, "drug_id", "left").fillna(0, names)
            .select("drug_id", "gained_at", *names, full.alias("full_year_after")))


def change_anomalies(snapshot: DataFrame, changes: DataFrame, key: str, source: str) -> DataFrame:
    """Changes that do not fit the state they meet, and change_seqs delivered more than once.

    A key is present before a change when its latest earlier change is an
    insert or update, or, with no earlier change, when the snapshot holds it.
    """
    ch = distinct_changes(changes).select(key, "op", "change_seq")
    # The op a change meets is the op of its predecessor: each change passes its
    # op on to its successor.
    passed_on = with_successor(ch, key, "change_seq", ["change_seq"]).where(F.col("next_change_seq").isNotNull())
    prev = passed_on.select(F.col(key).alias("_k"), F.col("next_change_seq").alias("_seq"),
                            F.col("op").alias("prev_op"))
    in_snapshot = snapshot.select(key).distinct().withColumn("in_snapshot", F.lit(True))
    staged = (ch.join(prev, (F.col(key) == F.col("_k")) & (F.col("change_seq") == F.col("_seq")), "left")
              .drop("_k", "_seq").join(in_snapshot, key, "left")
              .withColumn("present", F.when(F.col("prev_op").isNull(),
                                            F.coalesce(F.col("in_snapshot"), F.lit(False)))
                          .otherwise(F.col("prev_op").isin("I", "U"))))
    kind = (F.when((F.col("op") == "I") & F.col("present"), "insert_existing")
            .when((F.col("op") == "U") & ~F.col("present"), "update_missing")
            .when((F.col("op") == "D") & ~F.col("present"), "delete_missing"))
    state = (staged.select(F.lit(source).alias("source"), "change_seq", F.col(key).alias("key_id"), "op",
                           kind.alias("kind"))
             .where(F.col("kind").isNotNull()))
    redelivered = (changes.groupBy("change_seq")
                   .agg(F.count(F.lit(1)).alias("n"), F.first(key).alias("key_id"), F.first("op").alias("op"))
                   .where(F.col("n") > 1)
                   .select(F.lit(source).alias("source"), "change_seq", "key_id", "op",
                           F.lit("redelivered").alias("kind")))
    return state.unionByName(redelivered)


def cdc_anomalies(patients: DataFrame, patient_updates: DataFrame, drugs: DataFrame,
                  drug_updates: DataFrame) -> DataFrame:
    """Anomalies of both feeds, tagged 'patients' or 'drugs'."""
    return (change_anomalies(patients, patient_updates, "patient_id", "patients")
            .unionByName(change_anomalies(drugs, drug_updates, "drug_id", "drugs")))


def touched_keys(changes: DataFrame, key: str) -> DataFrame:
    return changes.select(key).where(F.col(key).isNotNull()).distinct()


def copied_keys(snapshot: DataFrame, key: str) -> DataFrame:
    """Keys with exact copies in a snapshot; applying a feed reduces those copies to one row."""
    return (snapshot.groupBy(*snapshot.columns).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select(key).distinct())


def merge_silver(silver: DataFrame, events: DataFrame, patients: DataFrame, drugs: DataFrame,
                 touched_patients: DataFrame, touched_drugs: DataFrame) -> DataFrame:
    """Silver brought up to date after dimension changes, by replacing only affected rows.

    Rows of reports naming a touched patient_id or drug_id (one-column frames
    of keys whose records changed) are rebuilt against the current ``patients``
    and ``drugs``; all other rows are kept as stored. The result equals a full
    rebuild on the current dimensions.
    """
    tp = touched_patients.distinct().withColumn("_tp", F.lit(True))
    td = touched_drugs.distinct().withColumn("_td", F.lit(True))
    marked = silver.join(tp, "patient_id", "left").join(td, "drug_id", "left")
    keep = marked.where(F.col("_tp").isNull() & F.col("_td").isNull()).select(*silver.columns)
    ev = events.join(tp, "patient_id", "left").join(td, "drug_id", "left")
    redo = ev.where(F.col("_tp").isNotNull() | F.col("_td").isNotNull()).select(*events.columns)
    return keep.unionByName(enrich_events(redo, patients, drugs).select(*silver.columns))
