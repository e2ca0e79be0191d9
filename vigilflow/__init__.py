"""Pharmacovigilance analytics on Spark.

Reads adverse-event reports with patient and drug records, scores and tiers each
report, flags those due to the regulator with their deadlines, and rolls the
results up into per-drug safety signals, monthly trends and analyst queries.
"""

__version__ = "0.1.0"
