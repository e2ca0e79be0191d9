"""The gold layer: per-drug safety signals, reportable reports and monthly trends.

All three read only the silver table, so they can be rebuilt from stored silver
without touching the raw inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilflow.config import DEFAULT_RULES, Rules
from vigilflow.functions.dates import year_month
from vigilflow.functions.scoring import (
    report_measures,
    requires_investigation,
    signal_strength,
)

SIGNAL_KEYS = ["drug_id", "drug_name", "drug_class"]
REPORTABLE_COLUMNS = ["patient_id", "drug_id", "drug_name", "event_date", "symptoms", "severity",
                      "outcome", "total_score", "risk_tier", "reporting_deadline", "age", "gender",
                      "black_box_warning", "reported_by"]


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """The reference date as a date column; the current date when absent."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(as_of).cast("date")


def signal_columns(rules: Rules = DEFAULT_RULES) -> list[Column]:
    return [
        signal_strength(F.col("deaths"), F.col("high_risk_events"), F.col("total_events"), rules)
        .alias("signal_strength"),
        requires_investigation(F.col("deaths"), F.col("high_risk_events"), rules)
        .alias("requires_investigation"),
    ]


def safety_signals(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (drug_id, drug_name, drug_class), null keys forming groups.

    Counts, exact 'death' outcomes, high-risk and reportable counts, mean and
    maximum total score, distinct patients, signal strength and investigation flag.
    """
    agg = silver.groupBy(*SIGNAL_KEYS).agg(
        *report_measures(),
        F.avg("total_score").alias("avg_severity_score"),
        F.max("total_score").alias("max_severity_score"),
        F.count_distinct("patient_id").alias("unique_patients_affected"),
    )
    return agg.select(*SIGNAL_KEYS, "total_events", "deaths", "high_risk_events",
                      "fda_reportable_count", "avg_severity_score", "max_severity_score",
                      "unique_patients_affected", *signal_columns(rules))


def days_until(deadline: Column, as_of: dt.date | str | Column | None) -> Column:
    """Deadline minus the reference date in days; null without a deadline."""
    return F.datediff(F.to_date(deadline, "yyyy-MM-dd"), as_of_column(as_of)).cast("int")


def reportable_events(silver: DataFrame, as_of: dt.date | str | Column | None = None,
                      sort: bool = True) -> DataFrame:
    """Every flagged report with days_until_deadline at ``as_of``, soonest first.

    Reports without a deadline sort first. Equal deadlines are spread by a row
    hash so that a long run of one value (or of nulls) does not fall into a
    single range partition of the global sort.
    """
    out = (silver.where(F.col("fda_reportable"))
           .select(*REPORTABLE_COLUMNS,
                   days_until(F.col("reporting_deadline"), as_of).alias("days_until_deadline")))
    if sort:
        out = out.orderBy(F.col("reporting_deadline").asc_nulls_first(),
                          F.xxhash64(*[F.col(c) for c in REPORTABLE_COLUMNS]))
    return out


def monthly_trends(silver: DataFrame, sort: bool = True) -> DataFrame:
    """Per lenient event month (null month one group): counts and mean total score."""
    out = (silver.groupBy(year_month(F.col("event_date")).alias("year_month"))
           .agg(F.count(F.lit(1)).alias("total_events"),
                F.count_if(F.col("outcome") == "death").alias("deaths"),
                F.count_if(F.col("risk_tier").isin("HIGH", "CRITICAL")).alias("high_risk_events"),
                F.avg("total_score").alias("avg_severity"),
                F.count_if(F.col("fda_reportable")).alias("fda_reportable_events")))
    if sort:
        out = out.orderBy(F.col("year_month").asc_nulls_first())
    return out
