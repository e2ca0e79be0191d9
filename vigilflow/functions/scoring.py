"""Scoring, tiering and compliance rules as native column expressions.

Each rule reads raw columns and returns a Column, so Catalyst can fold the
weight maps, prune unused inputs and keep the whole computation in the JVM.
Normalisation differs per rule on purpose (see each docstring): the outcome is
trimmed and lowercased for its score, only lowercased for the reportable flag,
and compared exactly for the death count.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilflow.config import (
    DEFAULT_RULES,
    HIGH_RISK_TIERS,
    REPORTABLE_OUTCOMES,
    REPORTABLE_SEVERITIES,
    TIER_BOUNDS,
    Rules,
)
from vigilflow.functions.dates import deadline_base_date
from vigilflow.functions.text import NOT_PRINTABLE_ASCII, normalise_term


def weight_map(weights: Mapping[str, int]) -> Column:
    """A literal ``map<string,int>`` of term weights."""
    pairs = []
    for term, weight in weights.items():
        pairs += [F.lit(term), F.lit(int(weight))]
    return F.create_map(*pairs)


def lookup(weights: Mapping[str, int], key: Column) -> Column:
    """Weight of ``key``; 0 for unknown or null keys."""
    return F.coalesce(F.try_element_at(weight_map(weights), key), F.lit(0))


def symptom_score(symptoms: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Sum of symptom weights over all comma pieces, repeats counted, no cap."""
    m = weight_map(rules.symptom_weights)

    def total(text: Column, term: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.split(text, ",", -1), F.lit(0),
                           lambda acc, x: acc + F.coalesce(F.try_element_at(m, term(x)), F.lit(0)))

    # Text of printable ASCII has no whitespace but spaces, which is much faster to trim.
    score = (F.when(symptoms.rlike(NOT_PRINTABLE_ASCII), total(symptoms, normalise_term))
             .otherwise(total(F.lower(symptoms), F.trim)))
    return F.coalesce(score, F.lit(0)).cast("int")


def outcome_score(outcome: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Weight of the trimmed, lowercased outcome."""
    return lookup(rules.outcome_weights, normalise_term(outcome)).cast("int")


def patient_risk_score(age: Column, diabetes: Column, hypertension: Column,
                       kidney: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Age band points plus condition points, 0 to 9 by default; nulls add 0."""
    age_points = (F.when(age >= rules.elderly_age, rules.elderly_points)
                   .when(age >= rules.middle_age, rules.middle_points)
                   .otherwise(0))
    return (age_points
            + F.when(diabetes, rules.diabetes_points).otherwise(0)
            + F.when(hypertension, rules.hypertension_points).otherwise(0)
            + F.when(kidney, rules.kidney_points).otherwise(0)).cast("int")


def drug_risk_score(drug_class: Column, black_box: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Class weight (lowercased, not trimmed) plus boxed-warning points."""
    return (lookup(rules.drug_class_weights, F.lower(drug_class))
            + F.when(black_box, rules.black_box_points).otherwise(0)).cast("int")


def risk_tier(total: Column) -> Column:
    """CRITICAL, HIGH, MEDIUM or LOW by the total score."""
    expr = None
    for tier, bound in TIER_BOUNDS:
        expr = F.when(total >= bound, tier) if expr is None else expr.when(total >= bound, tier)
    return expr.otherwise("LOW")


def is_high_risk(tier: Column) -> Column:
    return tier.isin(*HIGH_RISK_TIERS)


def fda_reportable(severity: Column, outcome: Column, total: Column,
                   rules: Rules = DEFAULT_RULES) -> Column:
    """Regulator flag; lowercased but untrimmed severity and outcome. Never null."""
    return F.coalesce(
        F.lower(severity).isin(*REPORTABLE_SEVERITIES), F.lit(False)
    ) | F.coalesce(
        F.lower(outcome).isin(*REPORTABLE_OUTCOMES), F.lit(False)
    ) | F.coalesce(total >= rules.reportable_score, F.lit(False))


def reporting_deadline(event_date: Column, reportable: Column,
                       rules: Rules = DEFAULT_RULES) -> Column:
    """Event date plus the reporting window as yyyy-MM-dd, for flagged reports."""
    base = deadline_base_date(event_date)
    return F.when(reportable, F.date_format(F.date_add(base, rules.deadline_days), "yyyy-MM-dd"))


def signal_strength(deaths: Column, high_risk: Column, total: Column,
                    rules: Rules = DEFAULT_RULES) -> Column:
    """First match: any death STRONG, enough high-risk MODERATE, enough reports WEAK."""
    return (F.when(deaths > 0, "STRONG")
            .when(high_risk >= rules.moderate_high_risk, "MODERATE")
            .when(total >= rules.weak_events, "WEAK")
            .otherwise("MINIMAL"))


def requires_investigation(deaths: Column, high_risk: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (deaths > 0) | (high_risk >= rules.moderate_high_risk)


def strength_rank(strength: Column) -> Column:
    """0 for STRONG down to 3 for MINIMAL, for ordering by danger."""
    return (F.when(strength == "STRONG", 0).when(strength == "MODERATE", 1)
            .when(strength == "WEAK", 2).otherwise(3))


def report_measures(prefix_total: str = "total_events") -> list[Column]:
    """The shared per-group measures over enriched reports.

    total events, exact 'death' outcomes, HIGH/CRITICAL reports and flagged reports.
    """
    return [
        F.count(F.lit(1)).alias(prefix_total),
        F.count_if(F.col("outcome") == "death").alias("deaths"),
        F.count_if(is_high_risk(F.col("risk_tier"))).alias("high_risk_events"),
        F.count_if(F.col("fda_reportable")).alias("fda_reportable_count"),
    ]
