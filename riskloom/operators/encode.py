"""Label, frequency and hash encoding for categorical columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import HASH_BUCKETS, hash_bucket
from riskloom.functions.sqltext import quote
from riskloom.operators.counts import cells, column_name_at_position
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.lookup import LookupTable
from riskloom.operators.ordered import with_row_number
from riskloom.runtime import hint_shuffle_join, checkpoint_df


def build_label_dictionary(
    counts: DataFrame, largest_group: int | None = None
) -> DataFrame:
    """Assign each category a 0-based code within its column, in code point order."""
    categories_df = counts.filter("text IS NOT NULL").select("column_name", "text", "n")
    return with_row_number(
        categories_df, ["column_name"], ["text"], "code", largest_group
    ).selectExpr(
        "column_name", "text AS category", "CAST(code AS INT) AS code", "n AS n_rows"
    )


def build_frequency_table(counts: DataFrame) -> DataFrame:
    """Return the row count for each numeric value, excluding missing values."""
    return counts.filter("number IS NOT NULL").selectExpr(
        "column_name", "number AS field_value", "n AS n_rows"
    )


class LabelEncoder(LookupTable):
    """Replaces categories with stored codes from ``build_label_dictionary``. Unseen categories get the next unused code."""

    def __init__(self, dictionary: DataFrame):
        super().__init__(dictionary, "category", "code")

    def default(self, column: str) -> int:
        return self.size(column)

    def transform(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        return self.apply(df, {name: name for name in columns})


class FrequencyEncoder(LookupTable):
    """Adds ``<column>_freq`` using stored counts from ``build_frequency_table``. Missing and unseen values get 0."""

    def __init__(self, frequencies: DataFrame):
        super().__init__(frequencies, "field_value", "n_rows")

    def transform(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        return self.apply(df, {f"{name}_freq": name for name in columns})


def hash_encode(
    df: DataFrame, columns: Iterable[str], n_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Replace categories with deterministic hash buckets. No fitting is needed, so new values need no special handling."""
    return with_columns(
        df, **{name: hash_bucket(quote(name), n_buckets) for name in columns}
    )


def hash_encode_long(
    df: DataFrame,
    columns: Sequence[str],
    passthrough: Sequence[str],
    n_buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Return the ``hash_encode`` buckets in long format, one row per non-null cell."""
    non_null_df = cells(df, columns, "string", passthrough).filter("value IS NOT NULL")
    return non_null_df.selectExpr(
        *passthrough,
        f"{column_name_at_position(columns)} AS column_name",
        "value AS category",
        f"{hash_bucket('value', n_buckets)} AS bucket",
    )


def find_unseen_categories(known_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return categories in the imputed ``new_counts`` that are not in ``known_counts``, with their fraction of new rows."""
    new_counts = checkpoint_df(new_counts)
    # Safe to broadcast: one row per column, regardless of data size.
    column_totals = aggregate(new_counts, ["column_name"], n_total="sum(n)")
    unseen_df = new_counts.join(
        hint_shuffle_join(known_counts), ["column_name", "text"], "left_anti"
    )
    return unseen_df.join(F.broadcast(column_totals), "column_name").selectExpr(
        "column_name", "text AS category", "n AS n_rows", "n / n_total AS row_share"
    )
