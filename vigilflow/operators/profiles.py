"""Breakdowns of the silver table by patient, reporter, manufacturer, month and tier.

Percentiles are exact: rows are first counted per (group, value), which bounds
the rows per group by the number of distinct values, and the nearest rank is
then read from a running count over those few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilflow.config import DEFAULT_RULES, Rules
from vigilflow.functions.dates import deadline_base_date, utc_date, utc_month, year_month
from vigilflow.functions.scoring import is_high_risk, report_measures, signal_strength
from vigilflow.functions.text import normalise_term, strip_ws
from vigilflow.operators.gold import safety_signals


def age_band(age: Column) -> Column:
    return (F.when(age.isNull() | (age < 0) | (age > 120), "unknown")
            .when(age < 18, "0-17").when(age < 50, "18-49").when(age < 65, "50-64").otherwise("65+"))


def gender_code(gender: Column) -> Column:
    g = F.upper(strip_ws(gender))
    return F.when(g == "FEMALE", "F").when(g == "MALE", "M").otherwise(g)


def age_band_gender_profile(silver: DataFrame) -> DataFrame:
    """Reports, deaths, high-risk reports and mean total score per age band and gender code."""
    return (silver.groupBy(age_band(F.col("age")).alias("age_band"),
                           gender_code(F.col("gender")).alias("gender_code"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("outcome") == "death").alias("deaths"),
                 F.count_if(is_high_risk(F.col("risk_tier"))).alias("high_risk_events"),
                 F.avg("total_score").alias("avg_total_score")))


def nearest_rank(counts: DataFrame, keys: list[str], value: str,
                 fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank percentiles from per-(keys, value) counts in column ``n``.

    ``fractions`` maps an output name to a fraction num/den; the result is the
    smallest value whose running count reaches num/den of the group's rows,
    compared in integers so no rounding can move the rank. Also returns the
    group's row count ``rows`` and largest value ``max_value``.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (counts.withColumn("cum", F.sum("n").over(w))
               .withColumn("total", F.sum("n").over(Window.partitionBy(*keys))))
    aggs = [F.min(F.when(F.col("cum") * den >= F.col("total") * num, F.col(value))).alias(name)
            for name, (num, den) in fractions.items()]
    return running.groupBy(*keys).agg(F.max("total").cast("bigint").alias("rows"),
                                      F.max(value).alias("max_value"), *aggs)


def reporting_lag_stats(events: DataFrame) -> DataFrame:
    """Days from event to arrival per reporter type: median, 90th percentile (nearest rank), maximum."""
    lagged = (events.select(normalise_term(F.col("reported_by")).alias("reporter"),
                            F.datediff(utc_date(F.col("received_at")),
                                       deadline_base_date(F.col("event_date"))).alias("lag"))
              .where(F.col("lag").isNotNull()))
    counts = lagged.groupBy("reporter", "lag").agg(F.count(F.lit(1)).alias("n"))
    pct = nearest_rank(counts, ["reporter"], "lag", {"median_lag_days": (1, 2), "p90_lag_days": (9, 10)})
    return pct.select("reporter", F.col("rows").alias("reports"), F.col("median_lag_days").cast("int"),
                      F.col("p90_lag_days").cast("int"), F.col("max_value").cast("int").alias("max_lag_days"))


def signals_as_of(silver: DataFrame, cutoff: dt.datetime | str | Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-drug safety signals over the reports received at or before ``cutoff``."""
    c = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp")
    return safety_signals(silver.where(F.col("received_at") <= c), rules)


def manufacturer_signal_summary(silver: DataFrame) -> DataFrame:
    """Per stored manufacturer: drugs, report counts, deaths, mean score and drugs with a death."""
    return silver.groupBy("manufacturer").agg(
        F.count_distinct("drug_id").alias("drugs"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("outcome") == "death").alias("deaths"),
        F.count_if(is_high_risk(F.col("risk_tier"))).alias("high_risk_events"),
        F.count_if(F.col("fda_reportable")).alias("fda_reportable_count"),
        F.avg("total_score").alias("avg_total_score"),
        F.count_distinct(F.when(F.col("outcome") == "death", F.col("drug_id"))).alias("drugs_with_death"))


def reporter_tier_mix(silver: DataFrame) -> DataFrame:
    """Reports and reportable reports per (reporter, tier) with the tier's share of the reporter."""
    agg = (silver.groupBy(normalise_term(F.col("reported_by")).alias("reporter"), "risk_tier")
           .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("fda_reportable")).alias("reportable")))
    total = F.sum("events").over(Window.partitionBy("reporter"))
    return agg.withColumn("share_pct", (100.0 * F.col("events") / total).cast("double"))


def month_tier_class_cube(silver: DataFrame) -> DataFrame:
    """Report counts and mean score by month, tier and class with subtotals (a rollup)."""
    base = silver.select(year_month(F.col("event_date")).alias("year_month"), "risk_tier", "drug_class",
                         "total_score")
    agg = base.rollup("year_month", "risk_tier", "drug_class").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("events"),
        F.avg("total_score").alias("avg_total_score"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2)
             .otherwise(3)).cast("int")
    return agg.select("year_month", "risk_tier", "drug_class", level.alias("grouping_level"),
                      "events", "avg_total_score")


def tier_month_pivot(silver: DataFrame) -> DataFrame:
    """One row per event month with the report count of each risk tier side by side."""
    tiers = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
    dated = silver.select(year_month(F.col("event_date")).alias("year_month"), "risk_tier").where(
        F.col("year_month").isNotNull())
    piv = dated.groupBy("year_month").pivot("risk_tier", tiers).agg(F.count(F.lit(1)))
    return piv.select("year_month", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(f"{t.lower()}_events")
                                      for t in tiers])


def patient_event_history(events: DataFrame, silver: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient id named in reports: reports, drugs, event date span, worst score, high-risk count."""
    named = events.where(F.col("patient_id").isNotNull())
    ev = named.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("drug_id").alias("drugs"),
        F.min(deadline_base_date(F.col("event_date"))).alias("first_event_date"),
        F.max(deadline_base_date(F.col("event_date"))).alias("last_event_date"))
    sv = (silver.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
          .agg(F.max("total_score").alias("max_total_score"),
               F.count_if(is_high_risk(F.col("risk_tier"))).alias("high_risk_events")))
    known = patients.select("patient_id").distinct().withColumn("has_record", F.lit(True))
    return (ev.join(sv, "patient_id", "left").join(known, "patient_id", "left")
            .select("patient_id", "reports", "drugs", "first_event_date", "last_event_date",
                    "max_total_score", F.coalesce(F.col("high_risk_events"), F.lit(0)).alias("high_risk_events"),
                    F.coalesce(F.col("has_record"), F.lit(False)).alias("has_record")))


def top_patients_by_high_risk(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patients with the most HIGH/CRITICAL reports (a top-k over per-patient counts)."""
    per = (silver.where(F.col("patient_id").isNotNull() & is_high_risk(F.col("risk_tier")))
           .groupBy("patient_id")
           .agg(F.count(F.lit(1)).alias("high_risk_events"), F.max("total_score").alias("max_total_score")))
    order = [F.col("high_risk_events").desc(), F.col("max_total_score").desc(), F.col("patient_id").asc()]
    top = per.orderBy(*order).limit(int(k))
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "patient_id", "high_risk_events", "max_total_score").orderBy("rank"))


def drug_rank_within_class(signals: DataFrame) -> DataFrame:
    """Drugs ranked within their stored class by mean total score (one row per signal group)."""
    w = Window.partitionBy("drug_class").orderBy(
        F.col("avg_severity_score").desc(), F.col("total_events").desc(), F.col("drug_id").asc(),
        F.col("drug_name").asc_nulls_first())
    return (signals.where(F.col("drug_id").isNotNull() & F.col("drug_class").isNotNull())
            .select("drug_class", F.row_number().over(w).cast("int").alias("class_rank"), "drug_id",
                    "drug_name", "avg_severity_score", "total_events"))


def late_arrival_breaches(silver: DataFrame) -> DataFrame:
    """Reportable reports that arrived after their deadline, per reporter and arrival month."""
    due = F.to_date(F.col("reporting_deadline"), "yyyy-MM-dd")
    late = F.datediff(utc_date(F.col("received_at")), due)
    flagged = silver.where(F.col("fda_reportable") & F.col("reporting_deadline").isNotNull())
    agg = (flagged.groupBy("reported_by", utc_month(F.col("received_at")).alias("arrival_month"))
           .agg(F.count_if(late > 0).alias("breaches"),
                F.max(F.when(late > 0, late)).cast("int").alias("max_days_late"),
                F.count(F.lit(1)).alias("reportable_received")))
    return agg.where(F.col("breaches") > 0)


def outcome_mix_by_drug_class(silver: DataFrame) -> DataFrame:
    """Per stored drug class (null a group) and outcome (trimmed, lowercased; null a group):
    reports and their share of the class's reports."""
    agg = (silver.groupBy("drug_class", normalise_term(F.col("outcome")).alias("outcome"))
           .agg(F.count(F.lit(1)).alias("events")))
    total = F.sum("events").over(Window.partitionBy("drug_class"))
    return agg.withColumn("share_pct", (100.0 * F.col("events") / total).cast("double"))


def signal_strength_by_class(signals: DataFrame) -> DataFrame:
    """Per stored drug class (null a group): signal groups at each strength and how many need investigation."""
    return signals.groupBy("drug_class").agg(
        F.count(F.lit(1)).alias("signals"),
        *[F.count_if(F.col("signal_strength") == s).alias(f"{s.lower()}_signals")
          for s in ("STRONG", "MODERATE", "WEAK", "MINIMAL")],
        F.count_if(F.col("requires_investigation")).alias("requiring_investigation"))


def signal_by_manufacturer_class(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per manufacturer and drug class: its signal strength, and the share of its drugs at each strength.

    Reports without a drug id count for the group but are no drug of it.
    """
    keys, counts = ["manufacturer", "drug_class"], ["deaths", "high_risk_events", "total_events"]
    strength = signal_strength(*map(F.col, counts), rules)
    per_drug = silver.groupBy(*keys, "drug_id").agg(*report_measures()).withColumn("strength", strength)
    levels = ["STRONG", "MODERATE", "WEAK", "MINIMAL"]
    groups = per_drug.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in counts], F.count("drug_id").alias("drugs"),
        *[F.count_if(F.col("drug_id").isNotNull() & (F.col("strength") == level)).alias(level) for level in levels])
    return groups.select(*keys, strength.alias("signal_strength"), "drugs",
                         *[F.try_divide(level, "drugs").alias(f"{level.lower()}_share") for level in levels])


def patient_polypharmacy_risk(events: DataFrame, silver: DataFrame, days: int = 30) -> DataFrame:
    """Per patient: distinct drugs, and the highest score among reports within ``days`` of one on another drug.

    Reports are first reduced to the lowest and highest drug id per patient and
    day. All reports of a day are concurrent if these differ over the days
    around it, and none is if they don't, so no two reports are ever paired.
    """
    drugs = (events.where("patient_id IS NOT NULL").groupBy("patient_id")
             .agg(F.count_distinct("drug_id").alias("drugs")))
    day = F.unix_date(deadline_base_date(F.col("event_date")))
    daily = (silver.where("patient_id IS NOT NULL AND drug_id IS NOT NULL")
             .select("patient_id", day.alias("day"), "drug_id", "total_score").where("day IS NOT NULL")
             .groupBy("patient_id", "day")
             .agg(F.min("drug_id").alias("low"), F.max("drug_id").alias("high"), F.max("total_score").alias("score")))
    around = Window.partitionBy("patient_id").orderBy("day").rangeBetween(-days, days)
    concurrent = (daily.select("patient_id", "score", (F.min("low").over(around) != F.max("high").over(around)).alias("mixed"))
                  .where("mixed").groupBy("patient_id").agg(F.max("score").alias("max_concurrent_score")))
    return drugs.join(concurrent, "patient_id", "left").select("patient_id", "drugs", "max_concurrent_score")
