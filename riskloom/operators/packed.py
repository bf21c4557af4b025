"""Pack hundreds of numeric columns into a single column.

Every scan, projection and join of a wide table has per-cell overhead. A job that reads its rows
several times incurs that cost only once if it packs them first. ``value_counts``, ``input_types`` and
``Preparation`` accept a packed table in place of the wide one.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskloom.functions.matrices import (
    PACKED_TYPE,
    assemble_packed,
    small_slices,
    to_list_array,
    to_matrix,
    pack_matrix,
)
from riskloom.functions.sqltext import names, quote

PACKED_COLUMN = "_packed"


def pack_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move numeric ``columns`` into ``_packed``, with NaN for null. Its metadata stores their names and positions."""
    passthrough_df = df.drop(*columns)
    layout = {"columns": list(columns), "order": df.columns}
    packed_field = StructField(
        PACKED_COLUMN, StructType.fromDDL(PACKED_TYPE), metadata=layout
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                pack_matrix(to_matrix(chunk))
                for chunk in small_slices(batch[PACKED_COLUMN])
            ]
            yield batch.set_column(
                batch.num_columns - 1, PACKED_COLUMN, pa.concat_arrays(chunks)
            )

    array_df = df.selectExpr(
        *map(quote, passthrough_df.columns),
        f"CAST(array({names(columns)}) AS ARRAY<DOUBLE>) AS {PACKED_COLUMN}",
    )
    return array_df.mapInArrow(
        pack, StructType([*passthrough_df.schema.toNullable(), packed_field])
    )


def get_packed_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns packed by ``pack_numeric_columns``, if any."""
    return (
        df.schema[PACKED_COLUMN].metadata.get("columns", [])
        if PACKED_COLUMN in df.columns
        else []
    )


def get_unpacked_column_order(df: DataFrame) -> list[str]:
    """Return all column names, with packed columns in their original positions."""
    if not (packed_columns := get_packed_columns(df)):
        return df.columns
    all_columns = {*packed_columns, *df.columns} - {PACKED_COLUMN}
    return [
        name
        for name in dict.fromkeys(
            [*df.schema[PACKED_COLUMN].metadata["order"], *df.columns]
        )
        if name in all_columns
    ]


def _apply_packed_udf(
    transform: Callable[..., pa.StructArray], *columns: str
) -> Column:
    """Apply a row-wise ``transform`` to chunks of array or packed ``columns`` and return a packed column."""

    @F.arrow_udf(PACKED_TYPE)
    def pack(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [transform(*chunks) for chunks in zip(*map(small_slices, arrays))]
        )

    return pack(*columns)


def select_packed(
    columns: Sequence[str], indices: Sequence[int], fill_values: Sequence[float] = ()
) -> Column:
    """Select ``indices`` from concatenated array or packed ``columns``. ``fill_values`` impute the leading positions."""
    indices, fill_values = np.array(indices, int), np.array(fill_values, float)
    return _apply_packed_udf(
        lambda *arrays: assemble_packed(arrays, indices, fill_values), *columns
    )


def pack_array(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(
        column, _apply_packed_udf(lambda values: pack_matrix(to_matrix(values)), column)
    )


def unpack_array(df: DataFrame, column: str) -> DataFrame:
    """Convert a packed column to arrays. Spark pushes later filters down, so only matching rows are unpacked."""

    @F.arrow_udf("array<double>")
    def unpack(packed: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(packed))

    return df.withColumn(column, unpack(column))
