"""Column-level rules: pure ``Column -> Column`` builders on native Spark expressions."""

from vigilflow.functions.dates import (
    deadline_base_date,
    lenient_month_start,
    month_of,
    utc_date,
    year_month,
)
from vigilflow.functions.scoring import (
    drug_risk_score,
    fda_reportable,
    outcome_score,
    patient_risk_score,
    reporting_deadline,
    requires_investigation,
    risk_tier,
    signal_strength,
    symptom_score,
)
from vigilflow.functions.text import strip_ws, symptom_set, symptom_terms

__all__ = [
    "deadline_base_date",
    "drug_risk_score",
    "fda_reportable",
    "lenient_month_start",
    "month_of",
    "outcome_score",
    "patient_risk_score",
    "reporting_deadline",
    "requires_investigation",
    "risk_tier",
    "signal_strength",
    "strip_ws",
    "symptom_score",
    "symptom_set",
    "symptom_terms",
    "utc_date",
    "year_month",
]
