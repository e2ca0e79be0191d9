"""Declared schemas of the raw inputs and of the stored outputs.

Raw readers never infer: a declared schema keeps types stable across files and
runs, and turns a malformed record into nulls instead of a changed table.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADVERSE_EVENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("drug_id", T.LongType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("symptoms", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reported_by", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

REPORT_FIELDS = ["patient_id", "drug_id", "event_date", "symptoms", "severity", "outcome", "reported_by"]
EVENT_COLUMNS = [f.name for f in ADVERSE_EVENTS.fields]

PATIENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("has_diabetes", T.BooleanType()),
    T.StructField("has_hypertension", T.BooleanType()),
    T.StructField("has_kidney_disease", T.BooleanType()),
])
PATIENT_COLUMNS = [f.name for f in PATIENTS.fields]

DRUGS = T.StructType([
    T.StructField("drug_id", T.LongType()),
    T.StructField("drug_name", T.StringType()),
    T.StructField("drug_class", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("approval_year", T.LongType()),
    T.StructField("black_box_warning", T.BooleanType()),
])
DRUG_COLUMNS = [f.name for f in DRUGS.fields]

_CHANGE_HEAD = [
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
]
PATIENT_UPDATES = T.StructType(_CHANGE_HEAD + PATIENTS.fields)
DRUG_UPDATES = T.StructType(_CHANGE_HEAD + DRUGS.fields)

REPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REGULATOR_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("drug_id", T.LongType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

RAW_TABLES = {
    "adverse_events": ADVERSE_EVENTS,
    "patients": PATIENTS,
    "drugs": DRUGS,
    "patient_updates": PATIENT_UPDATES,
    "drug_updates": DRUG_UPDATES,
    "report_lines": REPORT_LINES,
    "regulator_submissions": REGULATOR_SUBMISSIONS,
}

# Column order of the stored silver table.
ENRICHED_COLUMNS = EVENT_COLUMNS + [
    "severity_score",
    "age", "gender", "has_diabetes", "has_hypertension", "has_kidney_disease", "patient_risk_score",
    "drug_name", "drug_class", "manufacturer", "black_box_warning", "drug_risk_score",
    "total_score", "risk_tier", "fda_reportable", "reporting_deadline",
]
