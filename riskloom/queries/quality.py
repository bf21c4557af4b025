"""Data quality queries that profile the training data (baseline) and the prediction log (current)."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import association, quality, sketches
from riskloom.operators.columns import floating_columns
from riskloom.operators.counts import value_counts
from riskloom.operators.drift import join_value_counts
from riskloom.operators.frames import add_missing_column_rows, union_with_source
from riskloom.plans.monitor import Comparison
from riskloom.queries.common import load_baseline_and_current
from riskloom.runtime import run_concurrently, map_concurrently
from riskloom.schema import (
    KEY,
    LABEL,
    LOGGED_FIELDS,
    REQUEST_KEY,
    SCORE,
    TRANSACTION_FIELDS,
    numeric_fields,
    text_fields,
)
from riskloom.sources.tables import read_table

RAW_TABLES = (
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
    "prediction_log",
)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each double column in the baseline and current data."""

    def profile_dataset(df: DataFrame) -> DataFrame:
        columns = floating_columns(df)
        return quality.numeric_profile(value_counts(df, columns), columns)

    datasets = load_baseline_and_current(spark, data_dir)
    return union_with_source(
        "side",
        dict(
            zip(datasets, map_concurrently(spark, profile_dataset, datasets.values()))
        ),
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the baseline and current double columns in one pass, with approximate quartiles and distinct counts."""
    datasets = load_baseline_and_current(spark, data_dir).items()
    return union_with_source(
        "side",
        {
            name: sketches.approx_numeric_profile(df, floating_columns(df))
            for name, df in datasets
        },
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians as imputation values for all numeric transaction fields."""
    return sketches.approx_medians(
        read_table(spark, data_dir, "train_transaction"),
        numeric_fields(TRANSACTION_FIELDS),
    )


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns shared by the baseline and current data, counting categories unique to each."""
    columns = text_fields(LOGGED_FIELDS)
    joined_counts_df = join_value_counts(
        *(
            value_counts(df, columns)
            for df in load_baseline_and_current(spark, data_dir).values()
        )
    )
    return quality.categorical_profile(joined_counts_df, columns)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, and the affected rows and columns, in the baseline and current data."""
    return union_with_source(
        "side",
        {
            name: quality.missing_values(df)
            for name, df in load_baseline_and_current(spark, data_dir).items()
        },
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, constant and duplicate columns and empty and duplicate rows per raw table, excluding ID columns."""

    def summarize_raw_table(table_name: str) -> DataFrame:
        return quality.summarize_table(
            read_table(spark, data_dir, table_name).drop(KEY, REQUEST_KEY)
        )

    summaries = map_concurrently(spark, summarize_raw_table, RAW_TABLES)
    return union_with_source("table_name", dict(zip(RAW_TABLES, summaries)))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the prediction log using IQR fences computed from the training data."""
    columns = numeric_fields(LOGGED_FIELDS)
    return quality.count_outliers(
        *(
            value_counts(df, columns)
            for df in load_baseline_and_current(spark, data_dir).values()
        ),
        columns
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each monitored feature with the label (baseline and current) and the logged score (current only)."""
    baseline_df, log_df = load_baseline_and_current(spark, data_dir).values()
    numeric_columns = numeric_fields(LOGGED_FIELDS)

    def compute_score_correlations() -> DataFrame:
        corr_df = add_missing_column_rows(
            association.score_correlations(log_df, numeric_columns),
            numeric_columns,
            zeros=["n_pairs"],
        )
        return union_with_source("side", {"current": corr_df})

    label_corr_df, score_corr_df = run_concurrently(
        spark,
        lambda: Comparison.of(baseline_df, log_df).label_correlations(),
        compute_score_correlations,
    )
    combined_df = union_with_source(
        "outcome", {LABEL: label_corr_df, SCORE: score_corr_df}
    )
    return combined_df.select(
        "side", "outcome", "column_name", *association.ASSOCIATION_METRICS
    )


def target_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legitimate and fraud rows per category or bin of each monitored feature in baseline and current data."""
    return Comparison.of(
        *load_baseline_and_current(spark, data_dir).values()
    ).fraud_rate_by_bin()
