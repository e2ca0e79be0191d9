"""Ready-to-run queries over a folder of raw tables.

Every function takes a ``SparkSession`` and the folder holding the raw Parquet
tables (``adverse_events.parquet``, ``patients.parquet``, ...) and returns a
lazy ``DataFrame``. They wire the operators together with their default
parameters; call the operators directly to choose other parameters.

Where a query needs a reference date it uses the UTC date of the latest report
arrival, i.e. the answer as of the end of the loaded data, computed lazily as a
scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilflow.functions.dates import utc_date
from vigilflow.operators import analytics as an
from vigilflow.operators import (
    approximate,
    cdc,
    cooccurrence,
    disproportionality,
    gold,
    models,
    profiles,
    quality,
    reviews,
    submissions,
    timeline,
)
from vigilflow.plans import checks, dimensions
from vigilflow.plans.store import scratch_folder
from vigilflow.schemas import DRUG_COLUMNS, PATIENT_COLUMNS
from vigilflow.sources.tables import Inputs


def latest_arrival_date(events: DataFrame) -> Column:
    """UTC date of the latest report arrival, as a lazy scalar column."""
    return events.select(utc_date(F.max("received_at"))).scalar()


# Silver and its building blocks ------------------------------------------------


# Gold --------------------------------------------------------------------------


# Analyst queries ------------------------------------------------------------


# Checks ---------------------------------------------------------------------


# Data quality -----------------------------------------------------------------

def dimension_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return quality.dimension_key_duplicates(inp.patients, inp.drugs, inp.adverse_events)


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return quality.orphan_events(inp.adverse_events, inp.patients, inp.drugs)


def event_date_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_date_quality(Inputs(spark, root).adverse_events)


def unknown_vocabulary_terms(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return quality.unknown_vocabulary_terms(inp.adverse_events, inp.drugs)


def duplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_reports(Inputs(spark, root).adverse_events)


def outcome_variant_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.outcome_variant_audit(Inputs(spark, root).adverse_events)


def drug_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.drug_name_variants(Inputs(spark, root).drugs)


# Breakdowns -------------------------------------------------------------------

# The moment the registered point-in-time signal query looks back to:
# 2024-01-01T00:00:00Z, in seconds since the epoch.
SIGNALS_CUTOFF_EPOCH = 1_704_067_200


def reporting_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiles.reporting_lag_stats(Inputs(spark, root).adverse_events)


# Change feeds -----------------------------------------------------------------
# These run the stored flows: a fresh store under the session's checkpoint
# folder is seeded with the snapshot and the feed is merged into it.

def patient_cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return dimensions.merge_dimension(spark, scratch_folder(spark, "patients"), inp.patient_updates,
                                      "patient_id", PATIENT_COLUMNS, snapshot=inp.patients)


def drug_cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return dimensions.merge_dimension(spark, scratch_folder(spark, "drugs"), inp.drug_updates,
                                      "drug_id", DRUG_COLUMNS, snapshot=inp.drugs)


def patient_history_versions(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return dimensions.merge_history(spark, scratch_folder(spark, "patient-history"), inp.patient_updates,
                                    "patient_id", PATIENT_COLUMNS, snapshot=inp.patients)


def drug_history_versions(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return dimensions.merge_history(spark, scratch_folder(spark, "drug-history"), inp.drug_updates,
                                    "drug_id", DRUG_COLUMNS, snapshot=inp.drugs)


def cdc_anomalies(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return cdc.cdc_anomalies(inp.patients, inp.patient_updates, inp.drugs, inp.drug_updates)


def silver_upsert_from_changes(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return dimensions.merge_silver_changes(
        spark, scratch_folder(spark, "silver-merge"), None, inp.adverse_events, inp.patients,
        inp.drugs, inp.patient_updates, inp.drug_updates, PATIENT_COLUMNS, DRUG_COLUMNS)


def signals_after_changes(spark: SparkSession, root: str) -> DataFrame:
    return gold.safety_signals(silver_upsert_from_changes(spark, root))


# Time series and alerts ---------------------------------------------------------

def rolling_three_month_drug_events(spark: SparkSession, root: str) -> DataFrame:
    return timeline.rolling_three_month_drug_events(Inputs(spark, root).adverse_events)


def weekly_spike_detection(spark: SparkSession, root: str) -> DataFrame:
    return timeline.weekly_spike_detection(Inputs(spark, root).adverse_events)


def duplicate_report_clusters(spark: SparkSession, root: str) -> DataFrame:
    return timeline.duplicate_report_clusters(Inputs(spark, root).adverse_events)


# Disproportionality and co-occurrence ---------------------------------------------

def drug_symptom_prr(spark: SparkSession, root: str) -> DataFrame:
    return disproportionality.drug_symptom_prr(Inputs(spark, root).adverse_events)


def drug_death_ror(spark: SparkSession, root: str) -> DataFrame:
    return disproportionality.drug_death_ror(Inputs(spark, root).adverse_events)


def drug_symptom_ic(spark: SparkSession, root: str) -> DataFrame:
    return disproportionality.drug_symptom_ic(Inputs(spark, root).adverse_events)


def ebgm_scores(spark: SparkSession, root: str) -> DataFrame:
    return disproportionality.ebgm_scores(Inputs(spark, root).adverse_events)


def symptom_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return cooccurrence.symptom_cooccurrence(Inputs(spark, root).adverse_events)


def polypharmacy_pairs(spark: SparkSession, root: str) -> DataFrame:
    return cooccurrence.polypharmacy_pairs(Inputs(spark, root).adverse_events)


# Sketches and sampling --------------------------------------------------------------

def approx_unique_patients(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_unique_patients(Inputs(spark, root).adverse_events)


# Report intake ----------------------------------------------------------------------


# Models -------------------------------------------------------------------------------


def symptom_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return models.symptom_profile_clusters(inp.adverse_events, inp.drugs)


# Follow-up of submissions and changed records -------------------------------------------


def boxed_warning_effect(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return cdc.boxed_warning_effect(inp.adverse_events, inp.drugs, inp.drug_updates)


def disproportionality_onset(spark: SparkSession, root: str) -> DataFrame:
    return disproportionality.disproportionality_onset(Inputs(spark, root).adverse_events)


def scoring_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """What changes if heart attacks, fatal outcomes and opioids score and bleeding counts less."""
    inp = Inputs(spark, root)
    proposed = reviews.with_weights(symptoms={"heart attack": 10, "bleeding": 4}, outcomes={"fatal": 20}, drug_classes={"opioid": 4})
    return reviews.scoring_change_impact(inp.adverse_events, inp.patients, inp.drugs, proposed)
