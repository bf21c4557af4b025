"""Streaming jobs that validate, score and log incoming requests."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import day_of, hour_of, month_of
from riskloom.functions.sqltext import literal
from riskloom.ml.model import FraudModel
from riskloom.ml.registry import ModelRegistry
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.metrics import apply_threshold
from riskloom.operators.requests import REJECTION_REASONS, parse_requests
from riskloom.plans.score import (
    build_log_entries,
    get_rejected_requests,
    build_responses,
)
from riskloom.runtime import cached, run_concurrently, num_shuffle_partitions
from riskloom.schema import REQUEST_KEY, SCORE, VERSION
from riskloom.sources import files
from riskloom.sources.partitioned import overwrite_partitions
from riskloom.sources.tables import table_path
from riskloom.streaming.runner import (
    StreamJob,
    StreamOptions,
    append_to_table,
    upsert_aggregates,
    deduplicate_requests,
    start,
)

_ROWS_PER_FILE = 250_000
_TASKS_PER_DAILY_FILE = 8
_VALIDATION_RESULT_SCHEMA = f"{REQUEST_KEY} bigint, received_at timestamp_ntz, reasons string, body string, accepted boolean"
_RESPONSE_SCHEMA = f"{REQUEST_KEY} bigint, log_date date, {SCORE} double, is_fraud boolean, threshold double, {VERSION} string"


def _repartition_by_day(df: DataFrame, files_per_day: int) -> DataFrame:
    """Repartition by date and a salt, avoiding both a single-task bottleneck and many small files."""
    salted_df = with_columns(
        df, _file=f"pmod(xxhash64({REQUEST_KEY}), {max(1, files_per_day)})"
    )
    return salted_df.repartition(
        num_shuffle_partitions(df.sparkSession), "log_date", "_file"
    ).drop("_file")


def log_predictions(
    scored_df: DataFrame, path: str, options: StreamOptions, threshold: float = 0.5
) -> StreamJob:
    """Append scored requests and their decisions to a date-partitioned log. Late rows go to their event date."""
    log_df = with_columns(
        apply_threshold(
            deduplicate_requests(scored_df, "logged_at", options), threshold
        ),
        log_date=day_of("logged_at"),
    )
    files_per_day = (
        num_shuffle_partitions(scored_df.sparkSession) // _TASKS_PER_DAILY_FILE
    )
    return append_to_table(
        _repartition_by_day(log_df, files_per_day), path, "log_date", options
    )


def validate_stream(
    requests: DataFrame, path: str, options: StreamOptions
) -> StreamJob:
    """Append a validation result per request. Rejected bodies and reasons are quarantined in ``accepted=false``."""
    validation_df = parse_requests(
        deduplicate_requests(requests, "received_at", options)
    ).selectExpr(
        REQUEST_KEY,
        "received_at",
        "reasons",
        "if(accepted, NULL, body) AS body",
        "accepted",
    )
    return append_to_table(validation_df, path, "accepted", options)


def count_rejections(
    validation_df: DataFrame, path: str, options: StreamOptions
) -> StreamJob:
    """Maintain hourly counts of validation results. A request is counted under each of its rejection reasons."""
    hourly_counts_df = aggregate(
        with_columns(validation_df, hour_start=hour_of("received_at")),
        ["hour_start"],
        n_requests="count(*)",
        n_accepted="count_if(reasons = '')",
        n_rejected="count_if(reasons != '')",
        **{
            f"n_{reason}": f"count_if(find_in_set({literal(reason)}, reasons) > 0)"
            for reason in REJECTION_REASONS
        },
    )
    return upsert_aggregates(
        hourly_counts_df, ["hour_start"], month_of("hour_start"), path, options
    )


def read_validation_results(spark: SparkSession, path: str) -> DataFrame:
    """Read the output table of ``validate_stream`` as a stream."""
    return spark.readStream.schema(_VALIDATION_RESULT_SCHEMA).parquet(path)


def _score_batches(
    requests: DataFrame,
    get_batch_model: Callable[[int], FraudModel],
    output_dir: str,
    options: StreamOptions,
) -> StreamJob:
    spark = requests.sparkSession
    log_path, rejected_path = paths = [
        table_path(output_dir, name) for name in ("prediction_log", "rejected")
    ]
    stream_id = files.get_or_create_record(
        spark, f"{options.checkpoint}/stream.json", lambda: {"id": uuid.uuid4().hex}
    )["id"]

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch writes to its own partitions, so a retry overwrites only that batch's output.
        def write_batch(df: DataFrame, path: str, n_requests: int) -> None:
            repartitioned_df = _repartition_by_day(
                df, math.ceil(n_requests / _ROWS_PER_FILE)
            )
            overwrite_partitions(
                with_columns(
                    repartitioned_df, batch=literal(f"{stream_id}-{batch_id}")
                ),
                path,
                "log_date",
                "batch",
            )

        model = get_batch_model(batch_id)
        with cached(batch_df):
            if n_requests := batch_df.count():
                run_concurrently(
                    spark,
                    lambda: write_batch(
                        build_log_entries(batch_df, model), log_path, n_requests
                    ),
                    lambda: write_batch(
                        get_rejected_requests(batch_df), rejected_path, n_requests
                    ),
                )

    for path in paths:
        files.make_folder(spark, path)
    parsed_df = parse_requests(deduplicate_requests(requests, "received_at", options))
    query = start(spark, parsed_df.writeStream.foreachBatch(score_batch), options)
    return StreamJob(
        query,
        lambda: build_responses(
            *(spark.read.schema(_RESPONSE_SCHEMA).parquet(path) for path in paths)
        ),
    )


def score_stream(
    requests: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    options: StreamOptions,
    version: str | None = None,
) -> StreamJob:
    """Score incoming requests with a model loaded once at startup. The query does not start if loading fails.

    Appends to ``prediction_log.parquet`` and ``rejected.parquet`` in ``output_dir``.
    """
    model = registry.load(version)
    return _score_batches(requests, lambda _: model, output_dir, options)


def score_stream_with_rollout(
    requests: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    options: StreamOptions,
) -> StreamJob:
    """Like ``score_stream``, but score each batch with the production model version, falling back to the latest.

    Deployments and rollbacks therefore need no restart. Each batch's model version is saved to the
    checkpoint before scoring, so a retry produces the same decisions.
    """
    spark = requests.sparkSession

    def get_batch_model(batch_id: int) -> FraudModel:
        nonlocal model
        version_path = f"{options.checkpoint}/model_versions/{batch_id}.json"
        version = files.get_or_create_record(
            spark, version_path, lambda: {VERSION: registry.serving()}
        )[VERSION]
        if version != model.version:
            model = registry.load(version)
        return model

    model = registry.load(registry.serving())
    return _score_batches(requests, get_batch_model, output_dir, options)
