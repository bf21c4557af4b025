"""Batch jobs for validating and scoring raw requests, and for scoring full tables."""

from pyspark.sql import DataFrame

from riskloom.functions.calendar import day_of
from riskloom.ml.model import FraudModel
from riskloom.ml.registry import ModelRegistry
from riskloom.operators.frames import with_columns, deduplicate_by_key
from riskloom.operators.identity import join_identity
from riskloom.operators.requests import RECORD_FIELDS, parse_requests, rejected
from riskloom.runtime import (
    run_concurrently,
    underutilizes_cores,
    checkpoint_df,
    spread,
)
from riskloom.schema import KEY, LOGGED_INPUTS, REQUEST_KEY, SCORE, VERSION
from riskloom.sources.tables import table_path, write_parquet

RESPONSE_COLUMNS = (SCORE, "is_fraud", "threshold", VERSION)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by request ID. Rows that share an ID are redeliveries of the same request."""
    deduplicated = deduplicate_by_key(requests, REQUEST_KEY)
    n_cores = requests.sparkSession.sparkContext.defaultParallelism
    return (
        deduplicated.repartition(n_cores)
        if underutilizes_cores(requests)
        else deduplicated
    )


def validate_requests(requests: DataFrame, output: str) -> DataFrame:
    """Write each request with its validation result and rejection reasons, partitioned by ``accepted``."""
    validation_results = parse_requests(deduplicate_requests(requests)).drop(
        *RECORD_FIELDS
    )
    validation_results.write.mode("overwrite").partitionBy("accepted").parquet(output)
    return requests.sparkSession.read.schema(validation_results.schema).parquet(output)


def build_log_entries(
    parsed: DataFrame, model: FraudModel, threshold: float | None = None
) -> DataFrame:
    """Score accepted requests and return prediction log rows with the body, raw monitored fields and response."""
    model = model.without_unused_features()
    request_columns = [REQUEST_KEY, "logged_at", "body"]
    flattened = model.preparation.request_rows(
        parsed.withColumnRenamed("received_at", "logged_at"),
        request_columns,
        LOGGED_INPUTS,
    )
    scored = model.score(flattened, [*request_columns, *LOGGED_INPUTS], threshold)
    return with_columns(scored, log_date=day_of("logged_at"))


def get_rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the rejected requests with their body, rejection reasons and ``log_date``."""
    return with_columns(rejected(parsed), log_date=day_of("received_at"))


def build_responses(log: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union the log and the rejections into one row per request. Rejected requests have a null response."""
    accepted_df = log.selectExpr(
        REQUEST_KEY, "log_date", "TRUE AS accepted", *RESPONSE_COLUMNS
    )
    return accepted_df.unionByName(
        rejected_df.selectExpr(REQUEST_KEY, "log_date", "FALSE AS accepted"),
        allowMissingColumns=True,
    )


def score_requests(
    requests: DataFrame,
    registry: ModelRegistry,
    output: str,
    version: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score raw requests with the latest or a pinned model version, and return the responses.

    Overwrites ``prediction_log.parquet`` and ``rejected.parquet`` in ``output``. Fails before
    reading any request if there is no model.
    """
    model = registry.load(version)
    parsed = checkpoint_df(parse_requests(deduplicate_requests(requests)))
    log, rejected_df = run_concurrently(
        requests.sparkSession,
        lambda: write_parquet(
            build_log_entries(parsed, model, threshold),
            table_path(output, "prediction_log"),
        ),
        lambda: write_parquet(
            get_rejected_requests(parsed), table_path(output, "rejected")
        ),
    )
    return build_responses(log, rejected_df)


def score_transactions(
    transactions: DataFrame,
    identity: DataFrame,
    registry: ModelRegistry,
    output: str,
    version: str | None = None,
    threshold: float | None = None,
    include_inputs: bool = False,
) -> DataFrame:
    """Score every row of the joined tables with a registered model and overwrite the table at ``output``.

    ``include_inputs`` keeps the label and the monitored fields, so the table can serve as a baseline
    for monitoring both score drift and input drift.
    """
    model = registry.load(version)
    joined = join_identity(spread(transactions, KEY), identity)
    monitored_columns = (model.settings.columns.label, *LOGGED_INPUTS)
    input_columns = [
        name for name in monitored_columns if include_inputs and name in joined.columns
    ]
    return write_parquet(model.score(joined, [KEY, *input_columns], threshold), output)
