"""Analyst queries over the silver and gold tables.

Each is one declarative plan: a filter or grouping with map-side partial
aggregation, so a drug, tier or month holding a large share of the reports
never concentrates rows in one task. Rankings run only over already
aggregated rows (one per drug, symptom or month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilflow.config import TIER_ORDER
from vigilflow.functions.scoring import is_high_risk, report_measures, strength_rank
from vigilflow.functions.text import symptom_set
from vigilflow.operators.gold import days_until

RANKED_SIGNAL_COLUMNS = ["drug_id", "drug_name", "drug_class", "total_events", "deaths",
                         "high_risk_events", "avg_severity_score", "signal_strength",
                         "requires_investigation"]


def _order_index(values: tuple[str, ...], col: Column) -> Column:
    expr = None
    for i, v in enumerate(values):
        expr = F.when(col == v, i) if expr is None else expr.when(col == v, i)
    return expr.otherwise(len(values))


def tier_summary(silver: DataFrame) -> DataFrame:
    """Per risk tier: report counts, deaths, high-risk and reportable counts, mean total."""
    agg = silver.groupBy("risk_tier").agg(*report_measures(),
                                          F.avg("total_score").alias("avg_total_score"))
    return agg.orderBy(_order_index(TIER_ORDER, F.col("risk_tier")))


def _danger_order() -> list[Column]:
    return [F.col("deaths").desc(), strength_rank(F.col("signal_strength")),
            F.col("high_risk_events").desc(), F.col("drug_id").asc_nulls_last(),
            F.col("drug_name").asc_nulls_first(), F.col("drug_class").asc_nulls_first()]


def ordered_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in a total ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted. ``monotonically_increasing_id``
    numbers them within their partition, and the sizes of the partitions before
    it, one row each, shift these numbers. The sorted rows are checkpointed, so a
    lost executor cannot renumber them. The order must be total (ties broken).
    """
    ordered = df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__at", 33)
    sizes = ordered.groupBy(part.alias("__part")).agg(F.count("*").alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__shift"))
    place = F.col("__at") - F.shiftleft("__part", 33) + F.col("__shift") + 1
    return (ordered.join(F.broadcast(shifts), part == F.col("__part"))  # one row per partition
            .select(*df.columns, place.cast("int").alias(name)).orderBy(name))


def _rank_rows(df: DataFrame, order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    """Number aggregated rows 1, 2, ... in ``order``; keep ranks up to ``k``.

    With ``k`` the input is first cut to ``k`` rows by a top-k sort, and the few
    rows left are numbered in one window; without ``k`` the numbering is
    distributed (``ordered_rank``).
    """
    if k is None:
        return ordered_rank(df, order, name)
    top = df.orderBy(*order).limit(int(k))
    ranked = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.orderBy(name)


def dangerous_drugs(signals: DataFrame, k: int | None = None) -> DataFrame:
    """Drugs ranked by deaths, signal strength (STRONG first) and high-risk reports."""
    ranked = _rank_rows(signals.select(*RANKED_SIGNAL_COLUMNS), _danger_order(), k)
    return ranked.select("rank", *RANKED_SIGNAL_COLUMNS)


def investigation_list(signals: DataFrame) -> DataFrame:
    """Drugs needing immediate review (any death or enough high-risk reports), most dangerous first."""
    flagged = signals.where(F.col("requires_investigation")).select(*RANKED_SIGNAL_COLUMNS)
    return _rank_rows(flagged, _danger_order(), None).select("rank", *RANKED_SIGNAL_COLUMNS)


def urgency(days: Column) -> Column:
    return (F.when(days.isNull(), "UNKNOWN").when(days < 0, "OVERDUE").when(days <= 3, "URGENT")
            .when(days <= 7, "DUE_SOON").otherwise("ON_TRACK"))


def deadline_countdown(reportable: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Reportable reports with days left at ``as_of`` and an urgency label."""
    days = days_until(F.col("reporting_deadline"), as_of)
    out = reportable.select("patient_id", "drug_id", "drug_name", "event_date", "risk_tier",
                            "reporting_deadline", days.alias("days_until_deadline"))
    out = out.withColumn("urgency", urgency(F.col("days_until_deadline")))
    return out.orderBy(F.col("days_until_deadline").asc_nulls_first(),
                       F.xxhash64(*[F.col(c) for c in out.columns]))


def risk_by_drug_class(silver: DataFrame) -> DataFrame:
    """Per stored drug class (null a group): counts, deaths, scores and distinct drugs."""
    agg = silver.groupBy("drug_class").agg(
        *report_measures(),
        F.avg("total_score").alias("avg_total_score"),
        F.max("total_score").alias("max_total_score"),
        F.count_distinct("drug_id").alias("distinct_drugs"))
    return agg.orderBy(F.col("avg_total_score").desc(), F.col("drug_class").asc_nulls_first())


def elderly_high_risk(silver: DataFrame) -> DataFrame:
    """HIGH/CRITICAL reports about patients aged 65+ with at least one known condition."""
    cond = (F.coalesce(F.col("has_diabetes"), F.lit(False))
            | F.coalesce(F.col("has_hypertension"), F.lit(False))
            | F.coalesce(F.col("has_kidney_disease"), F.lit(False)))
    out = silver.where((F.col("age") >= 65) & is_high_risk(F.col("risk_tier")) & cond).select(
        "patient_id", "age", "gender", "has_diabetes", "has_hypertension", "has_kidney_disease",
        "drug_id", "drug_name", "event_date", "symptoms", "outcome", "total_score", "risk_tier")
    # Few distinct scores: a row hash splits each of them over many tasks of the sort.
    return out.orderBy(F.col("total_score").desc(), F.xxhash64(*out.columns))


def monthly_change(trends: DataFrame) -> DataFrame:
    """Month-over-month change of report counts; null across a gap month.

    A self-join on the preceding calendar month (trends hold one row per month)
    instead of a lag, so a missing month never pairs non-adjacent months.
    """
    cur = (trends.where(F.col("year_month").isNotNull())
           .select("year_month", "total_events",
                   F.to_date(F.concat(F.col("year_month"), F.lit("-01"))).alias("m")))
    prev = cur.select(F.col("m").alias("pm"), F.col("total_events").alias("prev_events"))
    out = cur.join(prev, F.add_months(F.col("m"), -1) == F.col("pm"), "left")
    pct = F.try_divide(100.0 * (F.col("total_events") - F.col("prev_events")), F.col("prev_events"))
    return (out.select("year_month", "total_events", "prev_events", pct.cast("double").alias("mom_pct"))
            .orderBy("year_month"))


def top_symptoms(silver: DataFrame, k: int | None = None) -> DataFrame:
    """Symptoms of HIGH/CRITICAL reports, each counted once per report, ranked by count."""
    counts = (silver.where(is_high_risk(F.col("risk_tier")))
              .select(F.explode(symptom_set(F.col("symptoms"))).alias("symptom"))
              .groupBy("symptom").agg(F.count(F.lit(1)).alias("events")))
    order = [F.col("events").desc(), F.col("symptom").asc()]
    return _rank_rows(counts, order, k).select("symptom", "events", "rank")


def comorbidity_profile(silver: DataFrame) -> DataFrame:
    """Per combination of the three condition flags (null a value): counts and mean scores."""
    flags = ["has_diabetes", "has_hypertension", "has_kidney_disease"]
    count = sum(F.when(F.col(c), 1).otherwise(0) for c in flags).cast("int")
    agg = silver.groupBy(*flags).agg(*report_measures(),
                                     F.avg("total_score").alias("avg_total_score"),
                                     F.avg("severity_score").alias("avg_severity_score"))
    out = agg.select(*flags, count.alias("comorbidity_count"), "total_events", "deaths",
                     "high_risk_events", "fda_reportable_count", "avg_total_score", "avg_severity_score")
    return out.orderBy(F.col("comorbidity_count").desc())


def black_box_outcomes(silver: DataFrame) -> DataFrame:
    """Per boxed-warning value (null covers unmatched drugs): deaths, hospitalisations, death rate."""
    agg = silver.groupBy("black_box_warning").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("outcome") == "death").alias("deaths"),
        F.count_if(F.col("outcome") == "hospitalized").alias("hospitalized"),
        F.count_if(is_high_risk(F.col("risk_tier"))).alias("high_risk_events"),
        F.count_if(F.col("fda_reportable")).alias("fda_reportable_count"),
        F.avg("total_score").alias("avg_total_score"))
    return agg.withColumn("death_rate_pct",
                          (100.0 * F.col("deaths") / F.col("total_events")).cast("double"))
