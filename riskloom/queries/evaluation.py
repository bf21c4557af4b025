"""Model evaluation queries over validation scores and production predictions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import week_of
from riskloom.operators import metrics, sketches, versions
from riskloom.operators.frames import with_columns
from riskloom.plans.evaluate import metrics_records
from riskloom.runtime import new_scratch_path
from riskloom.schema import LABEL, REQUEST_KEY, SCORE, UNKNOWN, VERSION
from riskloom.settings import DecisionSettings
from riskloom.sources.tables import read_table, write_json


def _load_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "validation_scores")


def _load_labelled_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load and deduplicate labelled requests. Redelivered rows are identical, so ``distinct`` is sufficient."""
    labelled_df = metrics.labelled(read_table(spark, data_dir, "prediction_log"))
    return labelled_df.select(REQUEST_KEY, LABEL, SCORE, *columns).distinct()


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact metrics per model version, write them as JSON and read them back."""
    metrics_df = metrics_records(
        metrics.measure(_load_validation_scores(spark, data_dir), [VERSION])
    )
    return write_json(metrics_df, new_scratch_path(spark, "metrics"))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per version from a score histogram, each to within 0.001."""
    estimates_df = sketches.approx_ranking_metrics(
        _load_validation_scores(spark, data_dir), [VERSION]
    )
    return estimates_df.withColumnsRenamed(
        {"n_labelled": "n_val_samples", "n_fraud": "n_fraud_val"}
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation rows per version by actual and predicted class."""
    return metrics.confusion_matrix(
        metrics.count_outcomes(_load_validation_scores(spark, data_dir), [VERSION]),
        [VERSION],
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per version and class, plus accuracy and averages."""
    return metrics.classification_report(
        metrics.count_outcomes(_load_validation_scores(spark, data_dir), [VERSION]),
        [VERSION],
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each version improves average precision enough over the previous one to be deployed."""
    return versions.evaluate_promotions(
        metrics.measure(_load_validation_scores(spark, data_dir), [VERSION]),
        DecisionSettings().min_gain,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per version at thresholds from 0% to 100% in 1% steps."""
    return metrics.sweep_thresholds(_load_validation_scores(spark, data_dir), [VERSION])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact threshold with the highest F1 per version. Class weights shift it away from 0.5."""
    return metrics.find_best_thresholds(
        _load_validation_scores(spark, data_dir), [VERSION]
    )


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each version."""
    return metrics.compute_curves(_load_validation_scores(spark, data_dir), [VERSION])


def decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decision changes between consecutive model versions on the same transactions."""
    return versions.count_decision_changes(_load_validation_scores(spark, data_dir))


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact production ROC AUC per product and device type to identify underperforming segments."""
    segment_columns = ["productcd", "devicetype"]
    requests_df = _load_labelled_requests(spark, data_dir, *segment_columns).fillna(
        UNKNOWN, segment_columns
    )
    return metrics.measure(requests_df, segment_columns).select(
        *segment_columns, "n_labelled", "n_fraud", "roc_auc"
    )


def average_precision_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision, the promotion metric, on production data per week and version."""
    requests_df = with_columns(
        _load_labelled_requests(spark, data_dir, "logged_at", VERSION),
        week_start=week_of("logged_at"),
    )
    return metrics.measure(requests_df, ["week_start", VERSION]).selectExpr(
        "week_start",
        VERSION,
        "n_labelled",
        "n_fraud",
        "n_fraud / n_labelled AS fraud_rate",
        "average_precision",
    )
