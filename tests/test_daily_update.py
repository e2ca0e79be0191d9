"""The daily update of the stored tables, on raw folders, uploads and record changes made up by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from vigilflow.operators.cdc import apply_change_feed
from vigilflow.operators.gold import safety_signals
from vigilflow.plans.store import TableSet

MOMENT = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
TEST_BUCKETS = 8


class Stop(RuntimeError):
    pass


def upload(root: str, name: str, lines: list[str]) -> str:
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/{name}", "w") as file:
        file.write("".join(f"{line}\n" for line in lines))
    return root


def test_other_errors_than_a_missing_log_are_not_taken_for_a_new_store(spark, scratch):
    store = TableSet(spark, f"{scratch}/lake")
    assert store.current_run() is None
    os.makedirs(store.commits_path)
    with open(f"{store.commits_path}/part-0.parquet", "w") as file:
        file.write("not a Parquet file, made up for this test")
    with pytest.raises(Exception, match="(?i)parquet|part-0"):
        store.current_run()
