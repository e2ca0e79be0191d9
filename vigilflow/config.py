"""Scoring weights, thresholds and limits used by every rule in the package.

All values live in one frozen object so a job can run with a variant rule set
(for example a stricter reporting window) without touching the rule code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Clinical weight of each symptom term (trimmed, lowercased). Unknown terms score 0.
SYMPTOM_WEIGHTS: Mapping[str, int] = MappingProxyType({
    "cardiac arrest": 10,
    "stroke": 10,
    "death": 10,
    "anaphylaxis": 9,
    "respiratory failure": 9,
    "liver failure": 8,
    "kidney failure": 8,
    "sepsis": 8,
    "seizure": 7,
    "breathing difficulty": 7,
    "bleeding": 6,
    "paralysis": 6,
    "hospitalized": 5,
    "chest pain": 5,
    "jaundice": 4,
    "edema": 4,
    "bruising": 3,
    "rash": 2,
    "swelling": 2,
    "nausea": 1,
    "vomiting": 1,
    "headache": 1,
    "fatigue": 1,
    "dizziness": 1,
    "insomnia": 1,
    "anxiety": 1,
    "itching": 1,
})

# Weight of the report outcome (trimmed, lowercased). 'recovered' is a known term worth 0.
OUTCOME_WEIGHTS: Mapping[str, int] = MappingProxyType({
    "death": 20,
    "life-threatening": 15,
    "hospitalized": 8,
    "severe": 6,
    "moderate": 3,
    "mild": 1,
    "recovered": 0,
})

# Weight of the therapeutic class (lowercased, not trimmed).
DRUG_CLASS_WEIGHTS: Mapping[str, int] = MappingProxyType({
    "chemotherapy": 5,
    "anticoagulant": 4,
    "immunosuppressant": 4,
    "antiplatelet": 3,
    "ace_inhibitor": 2,
    "corticosteroid": 2,
    "ssri": 2,
    "antibiotic": 1,
    "antidiabetic": 1,
})

# Severity and outcome values (lowercased, untrimmed) that make a report reportable on their own.
REPORTABLE_SEVERITIES = ("life-threatening", "severe")
REPORTABLE_OUTCOMES = ("death", "hospitalized")

# Risk tiers from the highest lower bound down; anything below the last bound is LOW.
TIER_BOUNDS = (("CRITICAL", 30), ("HIGH", 20), ("MEDIUM", 10))
TIER_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
HIGH_RISK_TIERS = ("HIGH", "CRITICAL")

# Signal strengths from strongest to weakest.
SIGNAL_ORDER = ("STRONG", "MODERATE", "WEAK", "MINIMAL")


@dataclass(frozen=True)
class Rules:
    """The tunable part of the scoring and compliance rules."""

    symptom_weights: Mapping[str, int] = field(default_factory=lambda: SYMPTOM_WEIGHTS)
    outcome_weights: Mapping[str, int] = field(default_factory=lambda: OUTCOME_WEIGHTS)
    drug_class_weights: Mapping[str, int] = field(default_factory=lambda: DRUG_CLASS_WEIGHTS)
    # Patient risk: age bands and condition points.
    elderly_age: int = 65
    elderly_points: int = 3
    middle_age: int = 50
    middle_points: int = 1
    diabetes_points: int = 2
    hypertension_points: int = 1
    kidney_points: int = 3
    black_box_points: int = 3
    # A report is reportable at or above this total score.
    reportable_score: int = 20
    # Calendar days from the event to the regulator deadline.
    deadline_days: int = 15
    # Signal rules: any death is STRONG, this many high-risk reports MODERATE,
    # this many reports WEAK.
    moderate_high_risk: int = 2
    weak_events: int = 2


DEFAULT_RULES = Rules()
