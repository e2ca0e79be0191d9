"""Every query with reference SQL returns the same multiset of rows as that SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from vigilflow import queries, reference_sql

CASES = sorted(reference_sql.all_queries().items())


@pytest.fixture(scope="module")
def con(small_tables):
    return duck(small_tables)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_tables, con, name, sql):
    df = getattr(queries, name)(spark, small_tables)
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)
