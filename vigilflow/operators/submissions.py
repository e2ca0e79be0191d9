"""Reportable reports against the log of what was sent to the regulator.

Reports have no id, so a submission names its case: patient, drug and event
date, with nulls equal and the date compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilflow.functions.dates import utc_date

CASE = ["patient_id", "drug_id", "event_date"]


def submission_reconciliation(events: DataFrame, silver: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per case that was sent or had to be: its reports, deadline, first submission and status.

    Reports, flagged rows and submissions are stacked and grouped once, so each
    side is combined before the shuffle and null keys need no join.
    """
    def side(rows: DataFrame, **values: Column) -> DataFrame:
        empty = {"report": F.lit(0), "flagged": F.lit(False), "deadline": F.lit(None).cast("string"),
                 "submitted_at": F.lit(None).cast("timestamp")}
        return rows.select(*CASE, *[value.alias(name) for name, value in {**empty, **values}.items()])

    stacked = (side(events, report=F.lit(1))
               .unionByName(side(silver.where("fda_reportable"), flagged=F.lit(True), deadline=F.col("reporting_deadline")))
               .unionByName(side(submissions.where("submitted_at IS NOT NULL"), submitted_at=F.col("submitted_at"))))
    cases = stacked.groupBy(*CASE).agg(
        F.sum("report").cast("bigint").alias("reports"), F.max("flagged").alias("flagged"),
        F.max("deadline").alias("reporting_deadline"), F.min("submitted_at").alias("first_submitted"))
    status = (F.when(F.col("reports") == 0, "NO_REPORT")
              .when(~F.col("flagged"), "NOT_REQUIRED")
              .when(F.col("first_submitted").isNull(), "MISSING")
              .when(F.col("reporting_deadline").isNull(), "NO_DEADLINE")
              .when(utc_date(F.col("first_submitted")) <= F.to_date("reporting_deadline", "yyyy-MM-dd"), "ON_TIME")
              .otherwise("LATE"))
    return (cases.where(F.col("flagged") | F.col("first_submitted").isNotNull())
            .select(*CASE, "reports", "reporting_deadline", "first_submitted", status.alias("status")))


def _week(date: Column) -> Column:
    """Number of the week (from Monday) that holds a date; the week of 1970-01-01 is 0."""
    return F.floor((F.unix_date(date) + 3) / 7).cast("int")


def reportable_backlog_trend(events: DataFrame, silver: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per arrival week: reportable reports received, and those still unsent or overdue at its end.

    A report is open from the week it arrives to the week before its first
    submission, and overdue from the week of its deadline. So each report adds
    one in one week and takes it away in another; the backlog is the running sum
    of these few weekly totals.
    """
    sent = (submissions.where("submitted_at IS NOT NULL").groupBy(*CASE)
            .agg(_week(utc_date(F.min("submitted_at"))).alias("sent")))
    week = _week(utc_date(F.col("received_at")))
    flagged = (silver.where("fda_reportable")
               .groupBy(*CASE, week.alias("received"), _week(F.to_date("reporting_deadline", "yyyy-MM-dd")).alias("due"))
               .agg(F.count("*").alias("reports")))
    same_case = [flagged[c].eqNullSafe(sent[c]) for c in CASE]
    rows = flagged.join(sent, same_case, "left").select("received", "due", "sent", "reports")

    late_from = F.greatest("received", "due")
    none, n = F.lit(0).cast("bigint"), F.col("reports")
    no_due = F.col("due").isNull()

    def change(at: Column, received: Column, undated: Column, unsent: Column, overdue: Column) -> Column:
        return F.struct(at.alias("week"), received.alias("received"), undated.alias("undated"),
                        unsent.alias("unsent"), overdue.alias("overdue"))

    opened = F.col("sent").isNull() | (F.col("sent") > F.col("received"))
    fell_due = ~no_due & (F.col("sent").isNull() | (F.col("sent") > late_from))
    if_so = lambda condition, value: F.when(condition, value).otherwise(none)
    changes = rows.select(F.explode(F.array(
        change(F.col("received"), n, if_so(no_due, n), if_so(no_due & opened, n), none),
        change(late_from, none, none, none, if_so(fell_due, n)),
        change(F.col("sent"), none, none, if_so(no_due & opened, -n), if_so(fell_due, -n)))).alias("c")).select("c.*")
    totals = changes.groupBy("week").agg(*[F.sum(c).alias(c) for c in ("received", "undated", "unsent", "overdue")])

    weeks = (events.agg(F.min(week).alias("first"), F.max(week).alias("last")).where("first IS NOT NULL")
             .select(F.explode(F.sequence("first", "last")).alias("week")))
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)  # one row per week
    filled = weeks.join(totals, "week", "left").fillna(0)
    backlog = filled.select("week", "received", "undated", F.sum("unsent").over(so_far).alias("open_without_deadline"),
                            F.sum("overdue").over(so_far).alias("overdue_backlog"), F.col("overdue").alias("backlog_change"))
    return backlog.select(
        F.date_from_unix_date(F.col("week") * 7 - 3).alias("week_start"), "received",
        F.col("undated").alias("received_without_deadline"), "open_without_deadline", "overdue_backlog", "backlog_change")
