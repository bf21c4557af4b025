"""Missing value imputation. Fitting yields one fill value per column, which is applied in a projection."""

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.numbers import nan_to_null
from riskloom.functions.sqltext import literal, quote
from riskloom.operators.columns import input_types
from riskloom.operators.counts import VALUE_COLUMNS, split_column_groups, most_frequent
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.ordered import median, rank_numeric_values
from riskloom.runtime import union_all
from riskloom.schema import UNKNOWN
from riskloom.settings import CleaningSettings

FillValues = dict[str, float | str | None]


def medians(counts_df: DataFrame, largest_group: int | None = None) -> DataFrame:
    """Compute exact medians from the value counts of numeric columns. Infinite values are included."""
    return aggregate(
        rank_numeric_values(
            counts_df, ["column_name"], "number IS NOT NULL", largest_group
        ),
        ["column_name"],
        n_values="max(n_total)",
        n_missing="sum(n) - max(n_total)",
        median_value=median(),
    )


def compute_modes(counts_df: DataFrame) -> DataFrame:
    """Compute the mode of each string column, breaking ties by the smallest value."""
    return aggregate(
        counts_df.filter("text IS NOT NULL"),
        ["column_name"],
        mode_value=most_frequent("text"),
    )


def means(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute column means directly from the rows; None if a column has no values or both +inf and -inf."""

    def compute_group_means(column_group: Sequence[str]) -> DataFrame:
        entries = (
            f"{literal(name)}, {nan_to_null(f'avg({nan_to_null(quote(name))})')}"
            for name in column_group
        )
        return df.selectExpr(f"map({', '.join(entries)}) AS means")

    column_means = ChainMap(
        *(
            row.means
            for row in union_all(
                map(compute_group_means, split_column_groups(df, columns))
            ).collect()
        )
    )
    return {name: column_means[name] for name in columns}


def fit_fill_values(
    counts_df: DataFrame,
    dtypes: Mapping[str, str],
    settings: CleaningSettings,
    largest_group: int | None = None,
) -> FillValues:
    """Fit a fill value for every column in ``dtypes``. The mean or median of a column without values is None."""
    fill_number = 0.0 if settings.numeric_strategy == "zero" else None
    defaults = {
        name: settings.fill_text if dtype == "string" else fill_number
        for name, dtype in dtypes.items()
    }
    numeric_df = counts_df.filter("number IS NOT NULL")
    fitted_rows = []
    if "double" in dtypes.values() and settings.numeric_strategy == "median":
        fitted_rows += (
            medians(numeric_df, largest_group)
            .selectExpr("column_name", nan_to_null("median_value"))
            .collect()
        )
    if "double" in dtypes.values() and settings.numeric_strategy == "mean":
        fitted_rows += aggregate(
            numeric_df, ["column_name"], mean=nan_to_null("sum(number * n) / sum(n)")
        ).collect()
    if "string" in dtypes.values() and settings.text_strategy == "mode":
        fitted_rows += compute_modes(counts_df).collect()
    return defaults | {name: value for name, value in fitted_rows if name in dtypes}


def fill_missing_expr(column: str, value: float | str | None) -> str:
    """Build a SQL expression that replaces missing values in ``column``. NaN counts as missing."""
    column_expr = (
        quote(column) if isinstance(value, str) else nan_to_null(quote(column))
    )
    return (
        column_expr if value is None else f"coalesce({column_expr}, {literal(value)})"
    )


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace missing values with the fitted ``fill_values``. Columns not in ``df`` are skipped."""
    columns = set(df.columns)
    return with_columns(
        df,
        **{
            name: fill_missing_expr(name, value)
            for name, value in fill_values.items()
            if name in columns
        },
    )


def fill_constants(
    df: DataFrame, fill_number: float = 0.0, fill_text: str = UNKNOWN
) -> DataFrame:
    """Impute every input column with a constant, which needs no fitting."""
    return fill_missing(
        df,
        {
            name: fill_text if dtype == "string" else fill_number
            for name, dtype in input_types(df).items()
        },
    )


def impute_value_counts(counts_df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Compute post-imputation value counts for the columns in ``fill_values`` without rescanning the rows."""

    def build_fill_expr(value_type: type) -> str:
        cases = (
            f"WHEN {literal(name)} THEN {literal(v)}"
            for name, v in fill_values.items()
            if isinstance(v, value_type)
        )
        return f"CASE column_name WHEN NULL THEN NULL {' '.join(cases)} END"

    imputed_df = with_columns(
        counts_df.filter(counts_df.column_name.isin(*fill_values)),
        number=f"coalesce(number, {build_fill_expr(float)})",
        text=f"coalesce(text, {build_fill_expr(str)})",
    )
    return aggregate(imputed_df, VALUE_COLUMNS, n="sum(n)")
