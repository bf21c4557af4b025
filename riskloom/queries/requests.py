"""Queries that validate and preprocess raw scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.preparation import Preparation
from riskloom.operators import requests
from riskloom.plans import score
from riskloom.queries.common import dataset, pack_column_groups, load_parsed_requests
from riskloom.runtime import new_scratch_path
from riskloom.schema import (
    IDENTITY_FIELDS,
    PROCESSOR_FIELDS,
    REQUEST_KEY,
    numeric_fields,
    text_fields,
)
from riskloom.sources.tables import read_table, write_parquet


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests and report all rejection reasons. Accepted and rejected requests are stored separately."""
    results_df = score.validate_requests(
        read_table(spark, data_dir, "predict_requests"),
        new_scratch_path(spark, "verdicts"),
    )
    return results_df.select(REQUEST_KEY, "accepted", "reasons")


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted requests into typed rows, stored with the same columns as the training tables."""
    flat_df = write_parquet(
        requests.flatten(load_parsed_requests(spark, data_dir)),
        new_scratch_path(spark, "requests"),
    )
    numeric_columns = numeric_fields(IDENTITY_FIELDS)
    text_columns = text_fields(IDENTITY_FIELDS)
    return pack_column_groups(
        flat_df,
        v_values=PROCESSOR_FIELDS,
        identity_numbers=numeric_columns,
        identity_texts=text_columns,
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every value in each transaction record to a number, defaulting to 0 if it cannot be parsed."""
    return requests.coerce_values(load_parsed_requests(spark, data_dir))


def type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the request values that have the wrong type, per declared field."""
    return requests.count_type_mismatches(load_parsed_requests(spark, data_dir))


def undeclared_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request keys that are not in their record's schema, with the declared field each one resembles."""
    return requests.find_undeclared_keys(load_parsed_requests(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features for each accepted request, using the preprocessing state saved from training."""
    state_dir = new_scratch_path(spark, "fitted")
    Preparation.fit_joined(*dataset(spark, data_dir, "train")).save(state_dir)
    preparation = Preparation.load(spark, state_dir)
    return preparation.assemble(
        preparation.request_rows(load_parsed_requests(spark, data_dir), [REQUEST_KEY]),
        [REQUEST_KEY],
    )
