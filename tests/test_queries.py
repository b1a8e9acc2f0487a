"""Test every named query against its reference SQL and on empty tables."""

import pytest

from faultledger.plans.catalog import get_all_queries, get_reference_sql
from faultledger.session import run_concurrently
from tests.support.comparing import assert_matches_sql, assert_same_rows

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [
    name
    for name in QUERIES
    if name not in QUERIES_WITH_SQL and name != "bronze_ingest_job"
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_small_messy_and_empty_tables(
    spark, small_dir, messy_dir, empty_dir, name
):
    def check_query(input_dir):
        assert_matches_sql(
            QUERIES[name](spark, input_dir), get_reference_sql(QUERIES[name]), input_dir
        )

    run_concurrently(spark, check_query, [small_dir, messy_dir, empty_dir])


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "other",
    [
        [("a", 1.0)],
        [("a", 1.0), ("a", 1.0001)],
        [("a", 1.0), ("a", None)],
        [("a", 1.0)] * 3,
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0), ("a", 1.0)], other)
