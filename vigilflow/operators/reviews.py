"""Reviews of all scored reports: the periodic safety report and the effect of new scoring weights."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilflow.config import DEFAULT_RULES, Rules
from vigilflow.functions.dates import utc_date
from vigilflow.functions.scoring import (
    drug_risk_score,
    fda_reportable,
    is_high_risk,
    outcome_score,
    patient_risk_score,
    risk_tier,
    signal_strength,
    symptom_score,
)
from vigilflow.functions.text import WHITESPACE, symptom_set
from vigilflow.operators.joins import join_dimension


def periodic_safety_report(silver: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per drug and reported symptom: serious and other reports from ``start`` to ``end`` and since the first report.

    Both dates are included and read in UTC. A serious report is one that must go to
    the regulator. Reports without a symptom count under a null term. Since only reports
    received up to ``end`` count, the totals of one period plus the period counts of the
    next give the next totals. ``new_in_period`` marks symptoms first reported for the
    drug in the period.
    """
    day = utc_date(F.col("received_at"))
    terms = (silver.where(day <= F.lit(end).cast("date"))
             .select("drug_id", "fda_reportable", (day >= F.lit(start).cast("date")).alias("recent"),
                     F.explode_outer(symptom_set(F.col("symptoms"))).alias("term")))
    serious, recent = F.col("fda_reportable"), F.col("recent")
    return terms.groupBy("drug_id", "term").agg(
        F.count_if(serious & recent).alias("serious_period"), F.count_if(~serious & recent).alias("other_period"),
        F.count_if(serious).alias("serious_total"), F.count_if(~serious).alias("other_total"),
        F.every(recent).alias("new_in_period"))


def with_weights(rules: Rules = DEFAULT_RULES, symptoms: Mapping[str, int] | None = None,
                 outcomes: Mapping[str, int] | None = None, drug_classes: Mapping[str, int] | None = None) -> Rules:
    """``rules`` with points for some terms replaced or added; all other terms keep theirs."""
    term = lambda weights: {t.strip(WHITESPACE).lower(): points for t, points in (weights or {}).items()}
    return replace(rules, symptom_weights={**rules.symptom_weights, **term(symptoms)},
                   outcome_weights={**rules.outcome_weights, **term(outcomes)},
                   drug_class_weights={**rules.drug_class_weights, **{c.lower(): n for c, n in (drug_classes or {}).items()}})


def scoring_change_impact(events: DataFrame, patients: DataFrame, drugs: DataFrame, proposed: Rules,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per drug with a report whose total score would change: how tiers, regulator flags and its signal would move.

    Each report is joined to its records once and classified under both rule sets, so
    its two results stand in one row. Drugs without a changed score give no row.
    """
    sides = {"before": rules, "after": proposed}
    each = lambda make: [make(when, side) for when, side in sides.items()]
    scored = events.select("patient_id", "drug_id", "symptoms", "severity", "outcome", *each(lambda when, side: (
        symptom_score(F.col("symptoms"), side) + outcome_score(F.col("outcome"), side)).alias(f"event_{when}")))
    conditions = [F.col(c) for c in ("age", "has_diabetes", "has_hypertension", "has_kidney_disease")]
    patient_risks = patients.select("patient_id", *each(
        lambda when, side: patient_risk_score(*conditions, side).alias(f"patient_{when}")))
    drug_risks = drugs.select("drug_id", *each(
        lambda when, side: drug_risk_score(F.col("drug_class"), F.col("black_box_warning"), side).alias(f"drug_{when}")))
    joined = join_dimension(scored, patient_risks, "patient_id", ("symptoms", "outcome"))
    joined = join_dimension(joined, drug_risks, "drug_id", ("symptoms", "outcome"))

    points = lambda part, when: F.coalesce(f"{part}_{when}", F.lit(0))
    rows = joined.select("drug_id", "severity", "outcome", *each(
        lambda when, _: (points("event", when) + points("patient", when) + points("drug", when)).alias(f"total_{when}")))
    rows = rows.select("drug_id", "outcome", "total_before", "total_after", *each(
        lambda when, _: risk_tier(F.col(f"total_{when}")).alias(f"tier_{when}")), *each(
        lambda when, side: fda_reportable(F.col("severity"), F.col("outcome"), F.col(f"total_{when}"), side).alias(f"flag_{when}")))

    higher, lower = F.col("total_after") > F.col("total_before"), F.col("total_after") < F.col("total_before")
    moved = F.col("tier_after") != F.col("tier_before")
    per_drug = rows.groupBy("drug_id").agg(
        F.count("*").alias("events"), F.count_if(higher | lower).alias("rescored"),
        F.count_if(moved & higher).alias("tier_raised"), F.count_if(moved & lower).alias("tier_lowered"),
        F.count_if(F.col("flag_after") & ~F.col("flag_before")).alias("flag_gained"),
        F.count_if(F.col("flag_before") & ~F.col("flag_after")).alias("flag_lost"),
        F.count_if(F.col("outcome") == "death").alias("deaths"),
        *each(lambda when, _: F.count_if(is_high_risk(F.col(f"tier_{when}"))).alias(f"high_{when}")))
    return per_drug.where("rescored > 0").select(
        "drug_id", "events", "rescored", "tier_raised", "tier_lowered", "flag_gained", "flag_lost", *each(
            lambda when, side: signal_strength(F.col("deaths"), F.col(f"high_{when}"), F.col("events"), side).alias(f"signal_{when}")))
