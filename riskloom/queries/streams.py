"""Queries that run the streaming jobs to completion over stored tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.registry import ModelRegistry
from riskloom.ml.training import train_each_on_full_data
from riskloom.queries.common import (
    LIGHT_MODEL_SETTINGS,
    dataset,
    pack_column_groups,
    create_registry_with_model,
)
from riskloom.runtime import run_concurrently, new_scratch_path
from riskloom.schema import (
    REQUEST_KEY,
    SCORE,
    TRANSACTION_FIELDS,
    VERSION,
    numeric_fields,
    text_fields,
)
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming import monitors, scoring
from riskloom.streaming.deliveries import merge_deliveries
from riskloom.streaming.frequencies import track_frequencies
from riskloom.streaming.live_metrics import track_live_metrics
from riskloom.streaming.replay import TableReplay
from riskloom.streaming.runner import StreamOptions, read_stream

_SHORT_TRIGGER_INTERVAL = "200 milliseconds"


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def _create_sink(
    spark: SparkSession, interval: str | None = None
) -> tuple[str, StreamOptions]:
    """Return a new output path and stream options with a dedicated checkpoint location."""
    stream_dir = new_scratch_path(spark, "stream")
    return f"{stream_dir}/output", StreamOptions(f"{stream_dir}/checkpoint", interval)


def _create_replay_stream(
    spark: SparkSession, data_dir: str, table: str, order_column: str
) -> tuple[TableReplay, DataFrame]:
    replay = TableReplay(
        read_table(spark, data_dir, table),
        order_column,
        new_scratch_path(spark, "replay"),
    )
    return replay, read_stream(spark, replay.inbox, table)


def stream_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append scored requests to the date-partitioned log exactly once, restarting the stream halfway through."""
    replay, predictions = _create_replay_stream(
        spark, data_dir, "prediction_log", "logged_at"
    )
    sink = _create_sink(spark)
    for _ in replay:
        job = scoring.log_predictions(predictions, *sink)
        job.query.awaitTermination()
    return job.table().select(
        REQUEST_KEY, "logged_at", "log_date", VERSION, SCORE, "is_fraud", "threshold"
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests and write them to the prediction log, restarting the stream halfway through."""
    registry, (replay, requests) = run_concurrently(
        spark,
        lambda: create_registry_with_model(spark, data_dir),
        lambda: _create_replay_stream(
            spark, data_dir, "predict_requests", "received_at"
        ),
    )
    sink = _create_sink(spark)
    for _ in replay:
        job = scoring.score_stream(requests, registry, *sink)
        job.query.awaitTermination()
    return job.table()


def stream_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with model version 1, then register version 2 halfway through and switch to it without a restart."""
    deeper_settings = LIGHT_MODEL_SETTINGS.override(boosting={"max_depth": 5})
    (model_v1, model_v2), (replay, requests) = run_concurrently(
        spark,
        lambda: train_each_on_full_data(
            *dataset(spark, data_dir, "train"), [LIGHT_MODEL_SETTINGS, deeper_settings]
        ),
        lambda: _create_replay_stream(
            spark, data_dir, "predict_requests", "received_at"
        ),
    )
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.register(model_v1)
    job = scoring.score_stream_with_rollout(
        requests, registry, *_create_sink(spark, _SHORT_TRIGGER_INTERVAL)
    )
    try:
        for period in replay:
            job.catch_up()
            if period == 0:
                registry.register(model_v2)
    finally:
        job.query.stop()
    return job.table()


def stream_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming requests, quarantine invalid ones, and count rejections by hour and reason."""
    results_path, options = _create_sink(spark)
    validation_job = scoring.validate_stream(
        _read_table_stream(spark, data_dir, "predict_requests"), results_path, options
    )
    count_job = scoring.count_rejections(
        scoring.read_validation_results(spark, results_path),
        *_create_sink(spark, _SHORT_TRIGGER_INTERVAL),
    )
    try:
        validation_job.query.awaitTermination()
        count_job.catch_up()
    finally:
        count_job.query.stop()
    return count_job.table()


def stream_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered CSV records into the labelled table and return it, restarting the stream halfway through."""
    replay, lines = _create_replay_stream(spark, data_dir, "transaction_csv", "line_id")
    labelled_df = read_table(spark, data_dir, "train_transaction")
    sink = _create_sink(spark)
    for _ in replay:
        merged_df = merge_deliveries(lines, labelled_df, *sink).finish()
    return pack_column_groups(
        merged_df,
        numbers=numeric_fields(TRANSACTION_FIELDS),
        texts=text_fields(TRANSACTION_FIELDS),
    )


def stream_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log stream's daily volume, flagged rate, fraud rate and shift from the training fraud rate."""
    log = _read_table_stream(spark, data_dir, "prediction_log")
    baseline = read_table(spark, data_dir, "train_transaction")
    return monitors.monitor_fraud_rate(log, baseline, *_create_sink(spark)).finish()


def stream_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily missing-value rate of each monitored input, alongside its training baseline."""
    log = _read_table_stream(spark, data_dir, "prediction_log")
    baseline = read_table(spark, data_dir, "train_transaction")
    return monitors.monitor_missing_values(log, baseline, *_create_sink(spark)).finish()


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of each monitored input, using fixed bins fitted on the training data."""
    bins = monitors.FrozenBins.load_or_freeze(
        read_table(spark, data_dir, "train_transaction"),
        new_scratch_path(spark, "bins"),
    )
    return monitors.monitor_drift(
        _read_table_stream(spark, data_dir, "prediction_log"),
        bins,
        *_create_sink(spark),
    ).finish()


def stream_frequency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored card and address frequency counts after processing all new transactions."""
    incoming_df = _read_table_stream(spark, data_dir, "test_transaction")
    train_df = read_table(spark, data_dir, "train_transaction")
    return track_frequencies(incoming_df, train_df, *_create_sink(spark)).finish()


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model version from the log and labels that arrive weeks later."""
    log = _read_table_stream(spark, data_dir, "prediction_log")
    reports = _read_table_stream(spark, data_dir, "label_reports")
    return track_live_metrics(log, reports, *_create_sink(spark)).finish()
