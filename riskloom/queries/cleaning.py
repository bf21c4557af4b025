"""Queries that join, impute and encode the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import encode, impute
from riskloom.operators.counts import value_counts
from riskloom.operators.frames import (
    add_missing_column_rows,
    with_columns,
    union_with_source,
)
from riskloom.operators.identity import audit_join, joined_value_counts
from riskloom.plans import preprocess as preprocessing
from riskloom.plans.project import Project, RawTables
from riskloom.queries.common import dataset, load_joined_dataset, pack_column_groups
from riskloom.runtime import map_concurrently, new_scratch_path, checkpoint_df
from riskloom.schema import (
    FIELDS,
    IDENTITY_FIELDS,
    KEY,
    LABEL,
    PROCESSOR_FIELDS,
    TRANSACTION_FIELDS,
    UNKNOWN,
    field_types,
    numeric_fields,
    text_fields,
)
from riskloom.settings import CleaningSettings
from riskloom.sources.tables import read_table, write_parquet


def _pack_identity(df: DataFrame, text_alias: str) -> DataFrame:
    numeric_columns = numeric_fields(IDENTITY_FIELDS)
    text_columns = text_fields(IDENTITY_FIELDS)
    return pack_column_groups(
        df,
        v_values=PROCESSOR_FIELDS,
        identity_numbers=numeric_columns,
        **{text_alias: text_columns}
    )


def _filled_text_counts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    columns = text_fields(FIELDS)
    return impute.impute_value_counts(
        joined_value_counts(*dataset(spark, data_dir, name), columns),
        dict.fromkeys(columns, UNKNOWN),
    )


def join_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join labelled transactions to their identity fields, with one row per matching identity row."""
    return _pack_identity(
        load_joined_dataset(spark, data_dir, "train"), "identity_texts"
    )


def identity_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage and cardinality of the transaction-identity join for each dataset."""
    return union_with_source(
        "dataset",
        {
            name: audit_join(*dataset(spark, data_dir, name))
            for name in ("train", "test")
        },
    )


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join, impute and encode the train and test tables using parameters fitted on train."""
    processed = preprocessing.preprocess(
        spark,
        RawTables.in_folder(data_dir),
        Project(new_scratch_path(spark, "project")),
    )
    packed = {
        name: _pack_identity(table, "identity_codes")
        for name, table in processed.items()
    }
    packed["test"] = with_columns(packed["test"], **{LABEL: "CAST(NULL AS INT)"})
    return union_with_source("dataset", packed)


def fit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the exact median of every numeric field in the joined training data."""
    columns = numeric_fields(FIELDS)
    medians = impute.medians(
        joined_value_counts(*dataset(spark, data_dir, "train"), columns)
    )
    return write_parquet(
        add_missing_column_rows(medians, columns, zeros=["n_values", "n_missing"]),
        new_scratch_path(spark, "medians"),
    )


def _impute_test_numeric_fields(
    spark: SparkSession, data_dir: str, values: impute.FillValues
) -> DataFrame:
    numeric_df = read_table(spark, data_dir, "test_transaction").selectExpr(
        KEY, *values
    )
    return pack_column_groups(
        impute.fill_missing(numeric_df, values), v_values=PROCESSOR_FIELDS
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the test transactions with the training medians."""
    column_types = field_types(numeric_fields(TRANSACTION_FIELDS))
    counts = value_counts(
        read_table(spark, data_dir, "train_transaction"), column_types
    )
    return _impute_test_numeric_fields(
        spark,
        data_dir,
        impute.fit_fill_values(counts, column_types, CleaningSettings()),
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the test transactions with the training means."""
    means = impute.means(
        read_table(spark, data_dir, "train_transaction"),
        numeric_fields(TRANSACTION_FIELDS),
    )
    return _impute_test_numeric_fields(spark, data_dir, means)


def impute_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the test identity rows with 0 for numeric fields and ``unknown`` for text."""
    return impute.fill_constants(read_table(spark, data_dir, "test_identity"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing text values in the training identity rows with each column's mode."""
    column_types = field_types(text_fields(IDENTITY_FIELDS))
    text_df = read_table(spark, data_dir, "train_identity").selectExpr(
        KEY, *column_types
    )
    return impute.fill_missing(
        text_df,
        impute.fit_fill_values(
            value_counts(text_df, column_types),
            column_types,
            CleaningSettings(text_strategy="mode"),
        ),
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the category-to-code mapping for the joined, imputed training data."""
    dictionary = encode.build_label_dictionary(
        _filled_text_counts(spark, data_dir, "train")
    )
    return write_parquet(dictionary, new_scratch_path(spark, "dictionary"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the joined test data's text fields with training codes. Unseen categories get the next code."""
    columns = text_fields(FIELDS)
    encoder = encode.LabelEncoder(
        checkpoint_df(
            encode.build_label_dictionary(_filled_text_counts(spark, data_dir, "train"))
        )
    )
    return encoder.transform(
        impute.fill_constants(
            load_joined_dataset(spark, data_dir, "test").selectExpr(KEY, *columns)
        ),
        columns,
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories in the test data that are missing from the training dictionaries."""
    train_counts, test_counts = map_concurrently(
        spark,
        lambda name: _filled_text_counts(spark, data_dir, name),
        ("train", "test"),
    )
    return encode.find_unseen_categories(train_counts, test_counts)


def hash_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each text value in the test identity rows to a deterministic bucket, without a dictionary."""
    return encode.hash_encode_long(
        read_table(spark, data_dir, "test_identity"),
        text_fields(IDENTITY_FIELDS),
        [KEY],
    )
