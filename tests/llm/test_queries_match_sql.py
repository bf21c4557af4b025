import pytest

from riskloom.llm import queries, queries_sql
from tests.support import assert_same_table, run_duckdb_query


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicate_groups,
            queries_sql.EXACT_DUPLICATE_GROUPS,
            id="exact",
        ),
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
        pytest.param(
            queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS, id="near"
        ),
    ],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_same_table(query(spark, tables).toArrow(), run_duckdb_query(sql, tables))
