"""Shared test helpers."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from riskloom.runtime import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from riskloom.settings import Settings

FAST_SETTINGS = Settings().override(
    boosting={"n_estimators": 5, "max_depth": 4, "learning_rate": 0.1}
)

# Low thresholds force small tables onto the large-data code paths: range partitioning, salting and shuffle joins.
LARGE_DATA_CONFIG = {MAX_GROUP_ROWS: "21", MAX_BROADCAST_BYTES: "0"}

# Expose hot-key skew: use many partitions and disable AQE so that Spark neither coalesces nor splits them.
MANY_PARTITIONS_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


@contextmanager
def session_settings(spark, settings):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_by_key(df, *keys):
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df, name, order_by="transactionid"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def largest_task_share(df):
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_sort_key, value))
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _values_match(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return False


def _normalize_arrow_type(arrow_type):
    return [arrow_type.value_type] if pa.types.is_list(arrow_type) else arrow_type


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, _normalize_arrow_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_arrow_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_cols = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sorted_tables = (
        sorted(zip(*(table[name].to_pylist() for name in sort_cols)), key=_sort_key)
        for table in (actual, expected)
    )
    for row, expected_row in zip(*sorted_tables):
        differences = {
            name: (a, b)
            for name, a, b in zip(sort_cols, row, expected_row)
            if not _values_match(a, b)
        }
        assert not differences, f"{differences} in the row {row}"
