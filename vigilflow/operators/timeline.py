"""Time series and alerts over reports: rolling counts, spikes, signal history, clusters.

Reports are first counted per (key, calendar unit): per month, week or day.
Windows then run over those counts, so a drug holding a large share of the
reports contributes one row per unit of time rather than one row per report.
Where rows must keep their own timestamps (the seven-day cluster alert), the
window is partitioned by (key, week bucket) with each row copied into the next
bucket as well, which bounds every partition to two weeks of one drug.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilflow.config import DEFAULT_RULES, Rules
from vigilflow.functions.dates import deadline_base_date, lenient_month_start, month_of, utc_date
from vigilflow.functions.scoring import is_high_risk, signal_strength



def _fill_range(per_unit: DataFrame, key: str, unit: str, step: str, value: str,
                first: Column | None = None, last: Column | None = None) -> DataFrame:
    """Per key, one row per ``unit`` from its first to its last (gaps get 0).

    ``first``/``last`` override the per-key bounds (for example a table-wide end).
    """
    bounds = per_unit.groupBy(key).agg(F.min(unit).alias("lo"), F.max(unit).alias("hi"))
    lo = first if first is not None else F.col("lo")
    hi = last if last is not None else F.col("hi")
    grid = bounds.select(key, F.explode(F.sequence(lo, hi, F.expr(f"INTERVAL {step}"))).alias(unit))
    return (grid.join(per_unit, [key, unit], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("bigint")))


def rolling_three_month_drug_events(events: DataFrame) -> DataFrame:
    """Per drug and month (gaps included): reports in the month and in the three months ending with it."""
    m = lenient_month_start(F.col("event_date"))
    per = (events.where(F.col("drug_id").isNotNull()).select("drug_id", m.alias("month"))
           .where(F.col("month").isNotNull()).groupBy("drug_id", "month")
           .agg(F.count(F.lit(1)).alias("events")))
    filled = _fill_range(per, "drug_id", "month", "1 MONTH", "events")
    w = Window.partitionBy("drug_id").orderBy("month").rowsBetween(-2, 0)
    return filled.select("drug_id", month_of(F.col("month")).alias("year_month"), "events",
                         F.sum("events").over(w).cast("bigint").alias("rolling_3m"))


def weekly_spike_detection(events: DataFrame, baseline_weeks: int = 12, min_events: int = 5,
                           sigmas: float = 3.0) -> DataFrame:
    """Weeks whose report count jumps above the mean plus ``sigmas`` standard deviations of the
    drug's previous ``baseline_weeks`` weeks (population deviation, empty weeks counted as 0)."""
    d = deadline_base_date(F.col("event_date"))
    per = (events.where(F.col("drug_id").isNotNull()).select("drug_id", F.trunc(d, "week").alias("week_start"))
           .where(F.col("week_start").isNotNull()).groupBy("drug_id", "week_start")
           .agg(F.count(F.lit(1)).alias("events")))
    filled = _fill_range(per, "drug_id", "week_start", "7 DAYS", "events")
    w = Window.partitionBy("drug_id").orderBy("week_start").rowsBetween(-baseline_weeks, -1)
    stats = filled.select("drug_id", "week_start", "events",
                          F.count(F.lit(1)).over(w).alias("prior_weeks"),
                          F.avg("events").over(w).alias("baseline_mean"),
                          F.stddev_pop("events").over(w).alias("baseline_sd"))
    spike = ((F.col("prior_weeks") == baseline_weeks) & (F.col("events") >= min_events)
             & (F.col("events") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))
    return stats.where(spike).select("drug_id", "week_start", "events", "baseline_mean", "baseline_sd")


def _per_drug_arrival_counts(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("drug_id").isNotNull())
            .select("drug_id", utc_date(F.col("received_at")).alias("day"), "outcome", "risk_tier")
            .groupBy("drug_id", F.trunc(F.col("day"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("outcome") == "death").alias("deaths"),
                 F.count_if(is_high_risk(F.col("risk_tier"))).alias("high_risk")))


def signal_strength_history(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each drug's cumulative signal strength month by month, from its first arrival month to the
    table's last arrival month."""
    per = _per_drug_arrival_counts(silver)
    last = silver.select(F.trunc(utc_date(F.max("received_at")), "month")).scalar()
    bounds = per.groupBy("drug_id").agg(F.min("month").alias("lo"))
    grid = bounds.select("drug_id", F.explode(F.sequence(F.col("lo"), last, F.expr("INTERVAL 1 MONTH")))
                         .alias("month"))
    filled = grid.join(per, ["drug_id", "month"], "left").fillna(0, ["events", "deaths", "high_risk"])
    w = Window.partitionBy("drug_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.select("drug_id", "month", F.sum("events").over(w).alias("events_so_far"),
                        F.sum("deaths").over(w).alias("deaths_so_far"),
                        F.sum("high_risk").over(w).alias("high_risk_so_far"))
    return cum.select("drug_id", month_of(F.col("month")).alias("arrival_month"),
                      F.col("events_so_far").cast("bigint"),
                      signal_strength(F.col("deaths_so_far"), F.col("high_risk_so_far"),
                                      F.col("events_so_far"), rules).alias("signal_strength"))


def _second_smallest(first: Column, at_first: Column, above_first: Column) -> Column:
    return F.when(at_first >= 2, first).otherwise(above_first)


def new_signal_alerts(silver: DataFrame) -> DataFrame:
    """When each drug's signal first reached WEAK, MODERATE and STRONG as reports arrived.

    Uses the default signal rules (two reports for WEAK, two high-risk reports
    for MODERATE, any death for STRONG).

    STRONG starts at the first fatal arrival, MODERATE at the arrival completing
    the second high-risk report (or STRONG, if earlier), WEAK at the second
    report (or a higher level, if earlier). The second arrival per drug is found
    with two aggregations (the first time, then the count at it and the next
    time above it), so no drug's reports are ever gathered in one place.
    """
    rows = silver.where(F.col("drug_id").isNotNull()).select(
        "drug_id", "received_at", (F.col("outcome") == "death").alias("fatal"),
        is_high_risk(F.col("risk_tier")).alias("hr"))
    t, hr = F.col("received_at"), F.col("hr")
    firsts = rows.groupBy("drug_id").agg(F.min(t).alias("t1"), F.min(F.when(hr, t)).alias("h1"),
                                         F.min(F.when(F.col("fatal"), t)).alias("death_at"))
    seconds = (rows.join(firsts, "drug_id").groupBy("drug_id")
               .agg(F.first("t1").alias("t1"), F.first("h1").alias("h1"), F.first("death_at").alias("death_at"),
                    F.count_if(t == F.col("t1")).alias("at_t1"), F.min(F.when(t > F.col("t1"), t)).alias("t2"),
                    F.count_if(hr & (t == F.col("h1"))).alias("at_h1"),
                    F.min(F.when(hr & (t > F.col("h1")), t)).alias("h2")))
    weak_only = _second_smallest(F.col("t1"), F.col("at_t1"), F.col("t2"))
    moderate_only = _second_smallest(F.col("h1"), F.col("at_h1"), F.col("h2"))
    strong = F.col("death_at")
    moderate = F.least(moderate_only, strong)
    weak = F.least(weak_only, moderate_only, strong)
    levels = F.array(
        F.struct(F.lit("WEAK").alias("signal_strength"), weak.alias("reached_at")),
        F.struct(F.lit("MODERATE").alias("signal_strength"), moderate.alias("reached_at")),
        F.struct(F.lit("STRONG").alias("signal_strength"), strong.alias("reached_at")))
    return (seconds.select("drug_id", F.explode(levels).alias("a"))
            .select("drug_id", "a.signal_strength", "a.reached_at").where(F.col("reached_at").isNotNull()))


def critical_cluster_alerts(silver: DataFrame, window_days: int = 7, threshold: int = 3) -> DataFrame:
    """Every CRITICAL report whose drug had at least ``threshold`` CRITICAL arrivals in the
    ``window_days`` ending at it (the report itself included)."""
    span = window_days * 86_400_000_000
    crit = (silver.where((F.col("risk_tier") == "CRITICAL") & F.col("drug_id").isNotNull())
            .groupBy("drug_id", "received_at").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("us", F.unix_micros("received_at"))
            .withColumn("bucket", F.floor(F.col("us") / F.lit(span))))
    own = crit.withColumn("own", F.lit(True))
    carried = crit.withColumn("bucket", F.col("bucket") + 1).withColumn("own", F.lit(False))
    w = Window.partitionBy("drug_id", "bucket").orderBy("us").rangeBetween(-(span - 1), 0)
    counted = own.unionByName(carried).withColumn("critical_in_window", F.sum("n").over(w))
    hits = counted.where(F.col("own") & (F.col("critical_in_window") >= threshold))
    return hits.select("drug_id", "received_at", F.col("critical_in_window").cast("bigint"),
                       F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_")).drop("_")


def duplicate_report_clusters(events: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Clusters of reports on one patient and drug whose event dates chain within ``max_gap_days``.

    Reports are first counted per (patient, drug, date, outcome): the number of these
    bounds each window partition whatever the number of copies. What follows stays
    within a patient and drug, so no row moves again.
    """
    d = deadline_base_date(F.col("event_date"))
    keys = ["patient_id", "drug_id"]
    days = (events.where(F.col("patient_id").isNotNull() & F.col("drug_id").isNotNull())
            .select(*keys, d.alias("d"), "outcome").where(F.col("d").isNotNull())
            .groupBy(*keys, "d", "outcome").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(*keys).orderBy("d", "outcome")
    gap = F.datediff(F.col("d"), F.lag("d").over(w))
    starts = days.withColumn("new", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    labelled = starts.withColumn("cluster", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # Most reports stand alone; they need not be grouped.
    near_next = F.datediff(F.lead("d").over(w), F.col("d")) <= max_gap_days
    several = labelled.withColumn("near_next", near_next).where("n > 1 OR new = 0 OR near_next")
    per_outcome = several.groupBy(*keys, "cluster", "outcome").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"), F.sum("n").alias("n"))
    return (per_outcome.groupBy(*keys, "cluster")
            .agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                 F.sum("n").cast("bigint").alias("reports"), F.count("outcome").alias("distinct_outcomes"))
            .where(F.col("reports") >= 2).drop("cluster"))


def daily_intake_counts(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Per UTC arrival day: reports received, and reportable and critical enriched rows."""
    reports = (events.groupBy(utc_date(F.col("received_at")).alias("arrival_date"))
               .agg(F.count(F.lit(1)).alias("reports")))
    flagged = (silver.groupBy(utc_date(F.col("received_at")).alias("arrival_date"))
               .agg(F.count_if(F.col("fda_reportable")).alias("reportable"),
                    F.count_if(F.col("risk_tier") == "CRITICAL").alias("critical")))
    return (reports.join(flagged, "arrival_date", "left")
            .select("arrival_date", "reports", F.coalesce(F.col("reportable"), F.lit(0)).alias("reportable"),
                    F.coalesce(F.col("critical"), F.lit(0)).alias("critical")))


def month_close_micros(month_start: Column, lateness_months: int = 3) -> Column:
    """First instant (UTC, microseconds since the epoch) of the month ``lateness_months`` after the event month."""
    return F.unix_date(F.add_months(month_start, lateness_months)).cast("bigint") * F.lit(86_400_000_000)


def lateness_counts(events: DataFrame, lateness_months: int = 3) -> DataFrame:
    """Per event month: reports on time (before the month's close) and late ones."""
    m = lenient_month_start(F.col("event_date"))
    closes = month_close_micros(m, lateness_months)
    rows = events.select(month_of(m).alias("year_month"),
                         (F.unix_micros("received_at") < closes).alias("on_time")).where(
        F.col("year_month").isNotNull())
    return (rows.groupBy("year_month")
            .agg(F.count_if(F.col("on_time")).alias("on_time_events"),
                 F.count_if(~F.col("on_time")).alias("late_events"))
            .withColumn("total_events", F.col("on_time_events") + F.col("late_events")))
