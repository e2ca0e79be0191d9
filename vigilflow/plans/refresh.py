"""Incremental refresh: take in report files that arrived since the last run.

Files of earlier runs are never read again, and readers see the previous complete
set of tables until the new one is published (``plans/update.py``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigilflow.config import DEFAULT_RULES, Rules
from vigilflow.plans.update import update


def refresh(spark: SparkSession, raw_root: str, target_root: str, as_of: dt.date | str,
            rules: Rules = DEFAULT_RULES, on_stage: Callable[[str], None] | None = None) -> DataFrame:
    """Bring silver and gold up to date with the report files present now.

    Returns the row counts of the three inputs and four outputs, as the batch
    job does. Without a new file nothing is written.
    """
    return update(spark, raw_root, target_root, as_of, rules=rules, on_stage=on_stage)
