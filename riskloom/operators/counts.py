"""Single-pass value counts over a wide table, shared by fitting, profiling and drift tests.

A value counts DataFrame has any grouping keys followed by ``column_name``, ``number``, ``text`` and
``n``. Numeric columns use ``number`` and all others use ``text``; both are null in the row that
counts a column's missing values. Counts are aggregated map-side, so even a heavily skewed value
shuffles only one row per task.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.matrices import ESCAPE_CODE, CODE_TO_VALUE, get_packed_parts
from riskloom.functions.numbers import NAN, is_finite, nan_to_null
from riskloom.functions.sqltext import array, literals, quote
from riskloom.operators.columns import numeric_columns
from riskloom.operators.frames import aggregate
from riskloom.operators.packed import PACKED_COLUMN, get_packed_columns
from riskloom.runtime import union_all

VALUE_COLUMNS = ["column_name", "number", "text"]
IS_PRESENT = "(number IS NOT NULL OR text IS NOT NULL)"
IS_VALID = f"({is_finite('number')} OR text IS NOT NULL)"

# Spark disables vectorised scans and whole-stage code generation above 100 columns.
_MAX_SCAN_WIDTH = 90
_GROUP_WIDTH = 56


def split_column_groups(df: DataFrame, columns: Sequence[str]) -> list[Sequence[str]]:
    """Split ``columns`` into groups narrow enough for vectorised scans.

    Only Parquet sources are split, since column pruning avoids reading the same data twice.
    """
    if len(columns) > _MAX_SCAN_WIDTH:
        # DataFrame.inputFiles would copy every file name to Python, one Py4J call at a time.
        paths = df._jdf.inputFiles()
        if len(paths) and paths[0].endswith(".parquet"):
            return list(batched(columns, _GROUP_WIDTH))
    return [columns] if columns else []


def cells(
    df: DataFrame,
    columns: Sequence[str],
    sql_type: str,
    passthrough: Iterable[str] = (),
) -> DataFrame:
    """Unpivot to one row per cell, with the ``passthrough`` expressions, ``position`` in ``columns`` and ``value``."""
    dtypes = dict(df.dtypes)
    value_exprs = (
        (
            quote(name)
            if dtypes[name] == sql_type
            else f"CAST({quote(name)} AS {sql_type})"
        )
        for name in columns
    )
    return df.selectExpr(
        *passthrough,
        f"posexplode(CAST({array(value_exprs)} AS ARRAY<{sql_type}>)) AS (position, value)",
    )


def _unpivot_packed(df: DataFrame, weight: str) -> DataFrame:
    """Unpivot packed columns to ``position``, ``value`` and ``_weight``, pre-aggregating encoded values per batch."""

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, row_indices, positions, escaped_values = get_packed_parts(
                batch[PACKED_COLUMN]
            )
            weights = batch["_weight"].to_numpy()
            yield pa.record_batch(
                {
                    "position": positions.astype(np.int32),
                    "value": escaped_values,
                    "_weight": weights[row_indices],
                }
            )
            counts = np.array(
                [
                    np.bincount(column, weights, ESCAPE_CODE)[:ESCAPE_CODE]
                    for column in codes.T.copy()
                ],
                np.int64,
            )
            positions, observed_codes = counts.nonzero()
            decoded_counts = {
                "value": CODE_TO_VALUE[observed_codes],
                "_weight": counts[positions, observed_codes],
            }
            yield pa.record_batch(
                {"position": positions.astype(np.int32), **decoded_counts}
            )

    weighted_df = df.selectExpr(PACKED_COLUMN, f"CAST({weight} AS BIGINT) AS _weight")
    return weighted_df.mapInArrow(
        aggregate_batches, "position int, value double, _weight bigint"
    )


def unpivot_mixed(
    df: DataFrame, columns: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot mixed-type columns to ``position``, ``number`` and ``text`` in a single pass."""
    numeric_cols = set(numeric_columns(df))
    numbers_expr = array(
        f"CAST({quote(name) if name in numeric_cols else 'NULL'} AS DOUBLE)"
        for name in columns
    )
    texts_expr = array(
        f"CAST({'NULL' if name in numeric_cols else quote(name)} AS STRING)"
        for name in columns
    )
    exploded_df = df.selectExpr(
        *passthrough, f"{numbers_expr} AS numbers", f"{texts_expr} AS texts"
    ).selectExpr(
        *passthrough, "texts", "posexplode_outer(numbers) AS (position, number)"
    )
    return exploded_df.selectExpr(
        *passthrough,
        "position",
        f"{nan_to_null('number')} AS number",
        "get(texts, position) AS text",
    )


def column_name_at_position(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps ``position`` to its column name."""
    return f"get(CAST(array({literals(columns)}) AS ARRAY<STRING>), position)"


def value_counts(
    df: DataFrame,
    columns: Iterable[str],
    group_by: Sequence[str] = (),
    weight: str = "1L",
    usable_only: bool = False,
) -> DataFrame:
    """Count the occurrences of each value in each of ``columns``, grouped by ``group_by``.

    NaN is treated as missing, and rows are weighted by ``weight``. ``usable_only`` excludes missing and
    infinite values. Packed columns must be counted all together and do not support grouping.
    """
    columns, packed_cols = list(columns), get_packed_columns(df)
    requested_packed_cols = set(packed_cols) & set(columns)
    if requested_packed_cols and (
        group_by or len(requested_packed_cols) < len(packed_cols)
    ):
        raise ValueError(
            "packed columns can be counted only all together and without groups"
        )
    columns = [name for name in columns if name not in requested_packed_cols]
    all_numeric_cols = set(numeric_columns(df))
    numeric_cols = [name for name in columns if name in all_numeric_cols]
    non_numeric_cols = [name for name in columns if name not in all_numeric_cols]
    keys = [quote(name) for name in group_by]

    def count_values(
        cols: Sequence[str],
        sql_type: str,
        is_valid: str,
        key_expr: str,
        number_expr: str,
        text_expr: str,
    ) -> DataFrame:
        passthrough = [*keys, f"{weight} AS _weight"]
        long_df = (
            _unpivot_packed(df, weight)
            if cols is packed_cols
            else cells(df, cols, sql_type, passthrough)
        )
        long_df = long_df.filter(is_valid) if usable_only else long_df
        long_df = long_df.selectExpr(
            *keys, "position", f"{key_expr} AS value", "_weight"
        )
        return aggregate(
            long_df, [*group_by, "position", "value"], n="sum(_weight)"
        ).selectExpr(
            *keys,
            f"{column_name_at_position(cols)} AS column_name",
            f"CAST({number_expr} AS DOUBLE) AS number",
            f"CAST({text_expr} AS STRING) AS text",
            "n",
        )

    # Group missing numeric values as NaN because Spark's fast hash map does not support null keys.
    numeric_args = (
        "double",
        is_finite("value"),
        f"coalesce(value, {NAN})",
        nan_to_null("value"),
        "NULL",
    )
    string_args = "string", "value IS NOT NULL", "value", "NULL", "value"
    count_dfs = [
        count_values(cols, *numeric_args)
        for cols in split_column_groups(df, numeric_cols)
    ]
    count_dfs += (
        [count_values(packed_cols, *numeric_args)] if requested_packed_cols else []
    )
    count_dfs += [
        count_values(cols, *string_args)
        for cols in split_column_groups(df, non_numeric_cols)
    ]
    return union_all(count_dfs or [count_values([], *string_args)])


def most_frequent(value_expr: str, condition: str = "TRUE") -> str:
    """Return a SQL aggregate that computes the mode from value counts, breaking ties by the smallest value."""
    return f"min_by({value_expr}, struct(-n, {value_expr})) FILTER (WHERE {value_expr} IS NOT NULL AND {condition})"
