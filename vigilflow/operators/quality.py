"""Data-quality profiles of the raw inputs.

Each profile aggregates first (map-side partial aggregation) and joins only
aggregated rows, so a key holding a large share of the reports costs one
partial-aggregate row per task, never a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilflow.config import DEFAULT_RULES, Rules
from vigilflow.functions.dates import deadline_base_date, year_month
from vigilflow.functions.scoring import outcome_score
from vigilflow.functions.text import WHITESPACE, normalise_term, strip_ws, symptom_terms
from vigilflow.schemas import DRUG_COLUMNS, PATIENT_COLUMNS, REPORT_FIELDS

# Regex character class of every whitespace character, for collapsing inner runs.
WS_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]"


def _key_duplicates(table: DataFrame, name: str, key: str, columns: list[str],
                    events: DataFrame) -> DataFrame:
    versions = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = (versions.groupBy(key)
               .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
               .where(F.col("copies") > 1))
    naming = (events.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("affected_events")))
    return (per_key.join(naming, key, "left")
            .select(F.lit(name).alias("table_name"), F.col(key).alias("key_id"), "copies", "versions",
                    F.coalesce(F.col("affected_events"), F.lit(0)).alias("affected_events")))


def dimension_key_duplicates(patients: DataFrame, drugs: DataFrame, events: DataFrame) -> DataFrame:
    """Patient and drug keys stored more than once: copies, distinct versions, reports affected.

    Versions compare all columns with nulls equal (a grouping, not a distinct count).
    """
    return (_key_duplicates(patients, "patients", "patient_id", PATIENT_COLUMNS, events)
            .unionByName(_key_duplicates(drugs, "drugs", "drug_id", DRUG_COLUMNS, events)))


def _orphans(events: DataFrame, dim: DataFrame, key: str, kind: str) -> DataFrame:
    per_key = (events.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("events"),
                    F.min("received_at").alias("first_received"),
                    F.max("received_at").alias("last_received")))
    known = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return (per_key.join(known, key, "left_anti")
            .select(F.lit(kind).alias("kind"), F.col(key).alias("key_id"), "events",
                    "first_received", "last_received"))


def orphan_events(events: DataFrame, patients: DataFrame, drugs: DataFrame) -> DataFrame:
    """Ids named by reports with no patient or drug record, with report counts and arrival span."""
    return (_orphans(events, patients, "patient_id", "patient")
            .unionByName(_orphans(events, drugs, "drug_id", "drug")))


def _real(text: Column, pattern: str) -> Column:
    return F.try_to_date(text, pattern).isNotNull()


def _written_category(s: Column) -> Column | None:
    """Category of an already trimmed or raw date string among the well-formed kinds."""
    head = F.substring(s, 1, 10)
    return (F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & _real(s, "yyyy-MM-dd"), "iso_date")
            .when(s.rlike(r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}T.+$") & _real(head, "yyyy-MM-dd"), "timestamp")
            .when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z") & _real(s, "yyyy-M-d"), "unpadded")
            .when(s.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), "month_only"))


def date_category(event_date: Column) -> Column:
    """How an event date is written; first match of the categories in ``event_date_quality``."""
    trimmed = strip_ws(event_date)
    return (F.when(event_date.isNull(), "null")
            .when(trimmed == "", "blank")
            .when(_written_category(event_date).isNotNull(), _written_category(event_date))
            .when(_written_category(trimmed).isNotNull(), "padded")
            .when(event_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "impossible_date")
            .otherwise("other"))


def event_date_quality(events: DataFrame) -> DataFrame:
    """Per way of writing the event date: reports, and how many yield a deadline date and a month."""
    return (events.groupBy(date_category(F.col("event_date")).alias("category"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(deadline_base_date(F.col("event_date"))).alias("with_deadline_date"),
                 F.count(year_month(F.col("event_date"))).alias("with_month")))


def unknown_vocabulary_terms(events: DataFrame, drugs: DataFrame,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Symptom, outcome and class values outside the weight lists, with occurrence counts."""
    sym = (events.select(F.explode(symptom_terms(F.col("symptoms"))).alias("term"))
           .where((F.col("term") != "") & ~F.col("term").isin(*rules.symptom_weights.keys()))
           .groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
           .select(F.lit("symptoms").alias("field"), "term", "occurrences"))
    out = (events.select(normalise_term(F.col("outcome")).alias("term"))
           .where(F.col("term").isNotNull() & ~F.col("term").isin(*rules.outcome_weights.keys()))
           .groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
           .select(F.lit("outcome").alias("field"), "term", "occurrences"))
    cls = (drugs.select(F.lower(F.col("drug_class")).alias("term"))
           .where(F.col("term").isNotNull() & ~F.col("term").isin(*rules.drug_class_weights.keys()))
           .groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
           .select(F.lit("drug_class").alias("field"), "term", "occurrences"))
    return sym.unionByName(out).unionByName(cls)


def duplicate_reports(events: DataFrame) -> DataFrame:
    """Report contents received more than once: copies, distinct arrivals and arrival span."""
    return (events.groupBy(*REPORT_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("received_at").alias("arrivals"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") > 1))


def outcome_variant_audit(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each raw outcome spelling with its score, death count treatment and flag treatment."""
    agg = events.groupBy("outcome").agg(F.count(F.lit(1)).alias("events"))
    return agg.select(
        "outcome", "events",
        outcome_score(F.col("outcome"), rules).alias("outcome_score"),
        F.coalesce(F.col("outcome") == "death", F.lit(False)).alias("counted_as_death"),
        F.coalesce(F.lower(F.col("outcome")).isin("death", "hospitalized"), F.lit(False)).alias("sets_flag"))


def name_key(name: Column) -> Column:
    """Normalised drug name: trimmed, inner whitespace collapsed, lowercased, dose suffix removed."""
    collapsed = F.lower(F.regexp_replace(strip_ws(name), WS_CLASS + "+", " "))
    return F.regexp_replace(collapsed, " [0-9]+ mg$", "")


def drug_name_variants(drugs: DataFrame) -> DataFrame:
    """Normalised names written several ways or shared by several drug ids.

    Spellings and ids are reduced to distinct pairs before they are collected, so
    each collected list is bounded by the distinct variants of one name.
    """
    named = drugs.where(F.col("drug_name").isNotNull()).select(
        name_key(F.col("drug_name")).alias("name_key"), "drug_name", "drug_id")
    rows = named.groupBy("name_key").agg(F.count(F.lit(1)).alias("rows"))
    spellings = (named.select("name_key", "drug_name").distinct().groupBy("name_key")
                 .agg(F.array_sort(F.collect_list("drug_name")).alias("spellings")))
    ids = (named.where(F.col("drug_id").isNotNull()).select("name_key", "drug_id").distinct()
           .groupBy("name_key").agg(F.array_sort(F.collect_list("drug_id")).alias("drug_ids")))
    out = (rows.join(spellings, "name_key").join(ids, "name_key", "left")
           .select("name_key", "spellings",
                   F.coalesce(F.col("drug_ids"), F.array().cast("array<bigint>")).alias("drug_ids"),
                   "rows"))
    return out.where((F.size("spellings") >= 2) | (F.size("drug_ids") >= 2))
