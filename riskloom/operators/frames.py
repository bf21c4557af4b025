"""Helpers for building DataFrames from SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sqltext import alias_expressions, literal, literals, quote
from riskloom.runtime import union_all


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection. Replaced columns keep their position."""
    if not any(name in expressions for name in df.columns):
        return df.selectExpr("*", *alias_expressions(expressions))
    return df.selectExpr(
        *alias_expressions({name: quote(name) for name in df.columns} | expressions)
    )


def aggregate(df: DataFrame, keys: Iterable[str], /, **expressions: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*map(quote, keys)).agg(
        *map(F.expr, alias_expressions(expressions))
    )


def with_pushdown_barrier(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns and block predicate pushdown so that later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions,
    which would re-parse a document for every reference. It does not do so below a generator.
    """
    return df.selectExpr(
        "*", f"inline(array(struct({', '.join(alias_expressions(expressions))})))"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per ``key``, assuming rows with the same key are identical.

    Rows are partially deduplicated before the shuffle. On wide rows this is faster than
    ``dropDuplicates``, which aggregates every column.
    """
    numbered_df = with_columns(
        df, _copy=f"row_number() OVER (PARTITION BY {quote(key)} ORDER BY {quote(key)})"
    )
    return numbered_df.where("_copy = 1").drop("_copy")


def union_with_source(
    source_column: str, dfs_by_source: dict[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``source_column`` that holds each row's source name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quote(source_column)}", "*")
        for name, df in dfs_by_source.items()
    )


def add_missing_column_rows(
    stats_df: DataFrame, columns: Sequence[str], zeros: Iterable[str] = ()
) -> DataFrame:
    """Reindex a table keyed by ``column_name`` to one row for each of ``columns``, including those without data."""
    keys_expr = (
        f"explode(CAST(array({literals(columns)}) AS ARRAY<STRING>)) AS column_name"
    )
    return add_missing_key_rows(
        stats_df,
        stats_df.sparkSession.range(1, numPartitions=1).selectExpr(keys_expr),
        zeros,
    )


def add_missing_key_rows(
    report_df: DataFrame, keys_df: DataFrame, zeros: Iterable[str] = ()
) -> DataFrame:
    """Left-join ``report_df`` onto ``keys_df``. Unmatched keys get nulls, or 0 in the ``zeros`` columns."""
    return with_columns(
        keys_df.join(report_df, keys_df.columns, "left"),
        **{name: f"coalesce({name}, 0)" for name in zeros},
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted values or run results. Keys not in ``schema`` are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
