"""Feature engineering and model input queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sqltext import literal
from riskloom.ml.preparation import Preparation
from riskloom.operators import association, columns, features, impute
from riskloom.operators.counts import value_counts
from riskloom.operators.encode import (
    FrequencyEncoder,
    build_frequency_table,
    hash_encode,
)
from riskloom.operators.identity import JOIN_WEIGHT, with_join_weight
from riskloom.operators.versions import get_latest_active_version
from riskloom.queries.common import dataset, load_joined_dataset
from riskloom.runtime import run_concurrently, new_scratch_path
from riskloom.schema import FEATURES, KEY, LABEL, UNKNOWN, VERSION, field_types
from riskloom.settings import CleaningSettings
from riskloom.sources.tables import read_table, write_parquet


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar, amount, frequency, email and card features for each training transaction."""
    transactions_df = read_table(spark, data_dir, "train_transaction")
    available_features = features.get_available_features(transactions_df.columns)
    inputs_df = transactions_df.selectExpr(
        KEY,
        *dict.fromkeys(
            name for feature in available_features for name in feature.inputs
        ),
    )
    return features.engineer_features(inputs_df).selectExpr(
        KEY, *(feature.name for feature in available_features)
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the card and address columns of the test transactions using training counts."""
    frequency_columns = features.FREQUENCY_COLUMNS
    frequencies_df = build_frequency_table(
        value_counts(
            read_table(spark, data_dir, "train_transaction"), frequency_columns
        )
    )
    encoder = FrequencyEncoder(
        write_parquet(frequencies_df, new_scratch_path(spark, "frequencies"))
    )
    test_df = read_table(spark, data_dir, "test_transaction").select(
        KEY, *frequency_columns
    )
    return encoder.transform(test_df, frequency_columns).drop(*frequency_columns)


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the label and the 453 model features for each joined training row.

    The ordered feature names are recorded in the metadata of the ``features`` column.
    """
    transactions_df, identity_df = dataset(spark, data_dir, "train")
    columns.require_columns(transactions_df, LABEL)
    preparation, joined_df = run_concurrently(
        spark,
        lambda: Preparation.fit_joined(transactions_df, identity_df),
        lambda: load_joined_dataset(spark, data_dir, "train"),
    )
    training_df = preparation.assemble(joined_df, [KEY, LABEL]).withColumnRenamed(
        LABEL, "label"
    )
    return training_df.withMetadata(
        FEATURES, {"feature_names": preparation.feature_names}
    )


def split_features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and features without fitting, hash-encoding strings and filling missing values with 0."""
    joined_df = load_joined_dataset(spark, data_dir, "train")
    training_df, feature_names = columns.split_features_target(
        hash_encode(joined_df, columns.text_columns(joined_df))
    )
    return training_df.withMetadata(FEATURES, {"feature_names": feature_names})


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the test transactions to the exact feature list and order of the latest active model."""
    model = get_latest_active_version(read_table(spark, data_dir, "model_versions"))
    aligned_df = columns.align_features(
        read_table(spark, data_dir, "test_transaction"), model.feature_names
    )
    return aligned_df.selectExpr(
        KEY, f"{literal(model[VERSION])} AS {VERSION}", FEATURES
    )


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, fraud rate and mean amount per segment of the joined, imputed training data.

    Segments are defined by product, night-time flag and anonymous email flag.
    """
    weighted_df = with_join_weight(*dataset(spark, data_dir, "train")).selectExpr(
        LABEL,
        f"{JOIN_WEIGHT} AS n_joined",
        "productcd",
        "p_emaildomain",
        "transactiondt",
        "transactionamt",
    )
    column_types = field_types(["transactiondt", "transactionamt"])
    medians = impute.fit_fill_values(
        value_counts(weighted_df, column_types, weight="n_joined"),
        column_types,
        CleaningSettings(),
    )
    imputed_df = impute.fill_missing(
        weighted_df,
        {name: median or 0.0 for name, median in medians.items()}
        | {"productcd": UNKNOWN},
    )
    flag_columns = ["tx_is_night", "p_email_is_anonymous"]
    features_df = features.add_features(
        imputed_df, features.get_features_by_name(*flag_columns)
    )
    return association.fraud_rate_by_segment(
        features_df, ["productcd", *flag_columns], weight="n_joined"
    )
