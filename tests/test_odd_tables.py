"""The queries also match their reference SQL on the small tables full of nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir
from vigilflow import queries, reference_sql

CASES = sorted(reference_sql.all_queries().items())


@pytest.fixture(scope="module")
def odd_tables():
    folder = os.path.join(data_dir(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql_on_odd_tables(spark, odd_tables, name, sql):
    df = getattr(queries, name)(spark, odd_tables)
    cols, expected = rows_of_duck(duck(odd_tables), sql)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)
