"""Row counts, post-load validation and the regulator compliance check.

Each check is one global aggregate per table combined with ``unionByName``:
counting never brings rows to the driver, only the final handful of numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilflow.operators.gold import days_until


def _count_row(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: table_name and row_count (repeats included)."""
    frames = [_count_row(n, df) for n, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def layer_counts(events: DataFrame, patients: DataFrame, drugs: DataFrame,
                 silver: DataFrame, reportable: DataFrame) -> DataFrame:
    """Row counts of the raw inputs, silver and the reportable table."""
    return table_counts({"adverse_events": events, "patients": patients, "drugs": drugs,
                         "enriched_events": silver, "reportable_events": reportable})


def _check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One check row; both counts are single-row aggregates read as scalar subqueries."""
    e = expected.select(F.col("n")).scalar()
    a = actual.select(F.col("n")).scalar()
    return expected.sparkSession.range(1).select(
        F.lit(name).alias("check_name"), e.alias("expected"), a.alias("actual"), (e == a).alias("passed"))


def validate_layers(events: DataFrame | int, silver: DataFrame, signals: DataFrame,
                    trends: DataFrame, reportable: DataFrame) -> DataFrame:
    """Post-load checks as rows of (check_name, expected, actual, passed).

    ``events`` are the raw reports, or their number if a load has counted them.
    A failed check is reported, never raised, so the load still completes.
    """
    def n(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))

    def total(df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("n"))

    if isinstance(events, int):
        events_n = silver.sparkSession.range(1).select(F.lit(events).cast("bigint").alias("n"))
    else:
        events_n = n(events)
    silver_n = n(silver)
    checks = [
        _check("silver_matches_events", events_n, silver_n),
        _check("signals_total_matches_silver", silver_n, total(signals, "total_events")),
        _check("trends_total_matches_silver", silver_n, total(trends, "total_events")),
        _check("reportable_matches_flags", n(silver.where(F.col("fda_reportable"))), n(reportable)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def compliance_check(reportable: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """One row: reportable, overdue, due within 7 days and missing-deadline counts at ``as_of``."""
    days = days_until(F.col("reporting_deadline"), as_of)
    return reportable.agg(
        F.count(F.lit(1)).alias("reportable"),
        F.count_if(days < 0).alias("overdue"),
        F.count_if((days >= 0) & (days <= 7)).alias("due_within_7_days"),
        F.count_if(F.col("reporting_deadline").isNull()).alias("missing_deadline"))


def load_findings(events: DataFrame | int, tables: dict[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """The validation and the regulator check over the tables of one load, a row per finding."""
    checked = validate_layers(events, tables["enriched_events"], tables["safety_signals"],
                              tables["monthly_trends"], tables["reportable_events"])
    counts = ["reportable", "overdue", "due_within_7_days", "missing_deadline"]
    regulator = (compliance_check(tables["reportable_events"], as_of)
                 .unpivot([], counts, "name", "actual")
                 .select(F.lit("regulator").alias("step"), "name", F.lit(None).cast("bigint").alias("expected"),
                         "actual", F.lit(None).cast("boolean").alias("passed")))
    return checked.select(F.lit("validation").alias("step"), F.col("check_name").alias("name"),
                          "expected", "actual", "passed").unionByName(regulator)


def reportable_workload_by_drug(reportable: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Per drug: reportable reports that are overdue, due within 7 days, due later or lack a deadline."""
    days = days_until(F.col("reporting_deadline"), as_of)
    return reportable.groupBy("drug_id", "drug_name").agg(
        F.count(F.lit(1)).alias("reportable"),
        F.count_if(days < 0).alias("overdue"),
        F.count_if((days >= 0) & (days <= 7)).alias("due_within_7_days"),
        F.count_if(days > 7).alias("due_later"),
        F.count_if(F.col("reporting_deadline").isNull()).alias("missing_deadline"))
