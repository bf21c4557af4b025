"""Check that every deterministic query matches its reference SQL run in DuckDB."""

import importlib
import importlib.util

import pytest

from riskloom.queries.catalogue import get_all_reports
from tests.support import LARGE_DATA_CONFIG, assert_same_table, run_duckdb_query


def _queries_with_sql():
    for name, query in get_all_reports().items():
        module_name = f"{query.__module__}_sql"
        statements = (
            vars(importlib.import_module(module_name))
            if importlib.util.find_spec(module_name)
            else {}
        )
        if name.upper() in statements:
            yield pytest.param(query, statements[name.upper()], id=name)


parametrize_queries = pytest.mark.parametrize("query, sql", list(_queries_with_sql()))


@parametrize_queries
class TestStandardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, run_ahead, spark, tables):
        return run_ahead(
            lambda query, sql: (
                query(spark, tables).toArrow(),
                run_duckdb_query(sql, tables),
            )
        )

    def test_matches_sql(self, results, query, sql):
        assert_same_table(*results[query].result())


@parametrize_queries
class TestEdgeCaseTablesWithLargeDataConfig:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, run_ahead, spark, awkward_tables):
        session = spark.newSession()
        for key, value in (
            LARGE_DATA_CONFIG | {"spark.sql.session.timeZone": "America/New_York"}
        ).items():
            session.conf.set(key, value)
        return run_ahead(
            lambda query, sql: (
                query(session, awkward_tables).toArrow(),
                run_duckdb_query(sql, awkward_tables),
            )
        )

    def test_matches_sql(self, results, query, sql):
        assert_same_table(*results[query].result())
