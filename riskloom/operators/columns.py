"""Column selection, type coercion and feature alignment."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from riskloom.functions.numbers import nan_to_null, parse_decimal
from riskloom.functions.sqltext import array, quote
from riskloom.operators.frames import with_columns
from riskloom.operators.packed import get_packed_columns, get_unpacked_column_order
from riskloom.schema import COPY, FEATURES, ID_BLOCK, KEY, LABEL, LINE, REQUEST_KEY
from riskloom.settings import ColumnSettings

# Identifier and label columns. These are never imputed, encoded or used as features.
NON_FEATURE_COLUMNS = (KEY, COPY, REQUEST_KEY, LINE, ID_BLOCK, LABEL)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def input_types(df: DataFrame) -> dict[str, str]:
    """Map each candidate feature column to ``double`` or ``string``, in column order."""
    numeric_cols = [*numeric_columns(df), *get_packed_columns(df)]
    dtypes = dict.fromkeys(numeric_cols, "double") | dict.fromkeys(
        text_columns(df), "string"
    )
    return {
        name: dtypes[name]
        for name in get_unpacked_column_order(df)
        if name in dtypes and name not in NON_FEATURE_COLUMNS
    }


def row_keys(df: DataFrame) -> list[str]:
    """Return the key columns that together identify a row of ``df``."""
    return [name for name in (KEY, COPY, REQUEST_KEY) if name in df.columns]


def require_columns(df: DataFrame, *columns: str) -> None:
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"the table lacks the column {', '.join(missing_cols)}")


def with_standard_names(df: DataFrame, settings: ColumnSettings) -> DataFrame:
    """Rename the label and score columns to their standard names, dropping any conflicting columns."""
    conflicting_cols = [
        standard
        for standard in settings.renamed
        if standard not in settings.renamed.values()
    ]
    rename_map = {source: standard for standard, source in settings.renamed.items()}
    pruned_df = df.drop(*conflicting_cols)
    return (
        pruned_df.toDF(*(rename_map.get(name, name) for name in pruned_df.columns))
        if rename_map
        else df
    )


def with_standard_label(labelled_df: DataFrame, settings: ColumnSettings) -> DataFrame:
    """Validate that the label column exists, then apply ``with_standard_names``."""
    require_columns(labelled_df, settings.label)
    return with_standard_names(labelled_df, settings)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns, ignoring any that do not exist."""
    return df.drop(*columns)


def nans_to_null(df: DataFrame) -> DataFrame:
    return with_columns(
        df, **{name: nan_to_null(quote(name)) for name in floating_columns(df)}
    )


def _coerce_to_double(name: str, dtype: str) -> str:
    double_expr = (
        parse_decimal(quote(name))
        if dtype == "string"
        else nan_to_null(f"CAST({quote(name)} AS DOUBLE)")
    )
    return f"coalesce({double_expr}, 0D)"


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast numeric, boolean and string columns to double, replacing missing or unparseable values with 0."""
    dtypes = dict(df.dtypes)
    return with_columns(
        df, **{name: _coerce_to_double(name, dtypes[name]) for name in columns}
    )


def align_features(
    df: DataFrame, feature_names: Sequence[str], passthrough: Iterable[str] = (KEY,)
) -> DataFrame:
    """Select the ``passthrough`` columns and assemble ``feature_names``, in order, into a ``features`` array.

    Missing values and names that do not exactly match a numeric input column default to 0.
    """
    dtypes = input_types(df)
    feature_exprs = (
        _coerce_to_double(name, "double") if dtypes.get(name) == "double" else "0D"
        for name in feature_names
    )
    return df.selectExpr(
        *map(quote, passthrough),
        f"CAST({array(feature_exprs)} AS ARRAY<DOUBLE>) AS {FEATURES}",
    )


def split_features_target(
    df: DataFrame, target: str = LABEL
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of keys, ``label`` and numeric ``features``, along with the feature names."""
    require_columns(df, target)
    feature_names = [
        name
        for name, dtype in input_types(df).items()
        if dtype == "double" and name != target
    ]
    assembled_df = align_features(df, feature_names, [*row_keys(df), target])
    return assembled_df.withColumnRenamed(target, "label"), feature_names
