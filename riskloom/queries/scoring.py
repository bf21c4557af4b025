"""Queries that score requests and tables and maintain the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.drift import compute_prediction_drift
from riskloom.operators.metrics import apply_threshold
from riskloom.plans import score
from riskloom.plans.labels import LabelledLog
from riskloom.plans.shadow import shadow_score
from riskloom.queries.common import dataset, create_registry_with_model
from riskloom.runtime import run_concurrently, new_scratch_path
from riskloom.schema import LABEL, REQUEST_KEY, VERSION
from riskloom.sources.tables import read_table


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw requests and score the accepted ones with a newly registered model."""
    requests = read_table(spark, data_dir, "predict_requests")
    registry = create_registry_with_model(spark, data_dir)
    output_path = new_scratch_path(spark, "scores")
    return score.score_requests(requests, registry, output_path).drop("log_date")


def score_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch score all unlabelled transactions with a newly registered model."""
    registry = create_registry_with_model(spark, data_dir)
    output_path = new_scratch_path(spark, "scores")
    return score.score_transactions(
        *dataset(spark, data_dir, "test"), registry, output_path
    ).drop("threshold")


def score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training rows and the requests with the same model, then test for prediction drift."""
    registry = create_registry_with_model(spark, data_dir)
    output_dir = new_scratch_path(spark, "scores")
    version = registry.latest()
    baseline, _ = run_concurrently(
        spark,
        lambda: score.score_transactions(
            *dataset(spark, data_dir, "train"),
            registry,
            f"{output_dir}/baseline",
            version,
        ),
        lambda: score.score_requests(
            read_table(spark, data_dir, "predict_requests"),
            registry,
            output_dir,
            version,
        ),
    )
    return compute_prediction_drift(
        baseline, read_table(spark, output_dir, "prediction_log"), [VERSION]
    )


def shadow_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged request with a candidate model and attach metrics comparing it to the served version."""
    registry = create_registry_with_model(spark, data_dir)
    output_path = new_scratch_path(spark, "shadow")
    log, reports = (
        read_table(spark, data_dir, name)
        for name in ("prediction_log", "label_reports")
    )
    scores, comparison = shadow_score(
        log, reports, registry, registry.latest(), output_path
    )
    # Safe to broadcast: the comparison has one row per model version.
    joined_df = scores.join(F.broadcast(comparison), "served_version")
    return joined_df.select(
        *scores.columns,
        "n_labelled",
        "served_ap",
        "candidate_ap",
        "delta",
        "should_deploy",
    )


def threshold_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged probabilities to scoring responses, flagging those at or above 0.5 as fraud."""
    return apply_threshold(read_table(spark, data_dir, "prediction_log")).select(
        REQUEST_KEY, *score.RESPONSE_COLUMNS
    )


def merge_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving label reports into the stored log and return each request's label."""
    log = LabelledLog(spark, new_scratch_path(spark, "log"))
    log.add(read_table(spark, data_dir, "prediction_log"))
    log.merge_reports(read_table(spark, data_dir, "label_reports"))
    return log.read().select(REQUEST_KEY, LABEL, "label_source", "reported_at")
