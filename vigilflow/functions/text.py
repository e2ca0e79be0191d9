"""Text normalisation shared by the scoring rules and the symptom analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: reporters pad terms with tabs,
# newlines and no-break spaces, and all of them must be removed around a term.
WHITESPACE = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
NOT_PRINTABLE_ASCII = "[^ -~]"


def strip_ws(col: Column) -> Column:
    """Remove surrounding Unicode whitespace (plain ``trim`` only removes spaces)."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalise_term(col: Column) -> Column:
    """Trim surrounding Unicode whitespace and lowercase."""
    return F.lower(strip_ws(col))


def symptom_terms(symptoms: Column) -> Column:
    """All comma pieces of a symptom list, trimmed and lowercased, empties kept.

    Null symptoms give null.
    """
    return F.transform(F.split(symptoms, ",", -1), normalise_term)


def symptom_set(symptoms: Column) -> Column:
    """Distinct non-empty trimmed lowercased symptom terms of one report.

    Null symptoms give an empty array, so the report simply mentions nothing.
    """
    terms = F.filter(symptom_terms(symptoms), lambda t: t != F.lit(""))
    return F.coalesce(F.array_distinct(terms), F.array().cast("array<string>"))
