"""DuckDB SQL equivalents of the evaluation queries."""

from riskloom.queries.common_sql import DISTINCT_LOG, THRESHOLD_METRICS_SQL


def outcome_counts_sql(threshold: str = "0.5") -> str:
    return f"""
        count(*) FILTER (fraud_probability >= {threshold} AND isfraud = 1) AS tp,
        count(*) FILTER (fraud_probability >= {threshold} AND isfraud = 0) AS fp,
        count(*) FILTER (fraud_probability < {threshold} AND isfraud = 1) AS fn,
        count(*) FILTER (fraud_probability < {threshold} AND isfraud = 0) AS tn"""


def _ranking_metrics_sql(source: str, keys: str) -> str:
    """Build a subquery for ROC AUC, average precision and confusion matrix counts per ``keys`` group.

    ROC AUC uses the rank-sum formula. Average precision is the mean of the precision at each fraud row's score.
    """
    return f"""(
        SELECT {keys}, count(*) AS n_labelled, sum(isfraud)::BIGINT AS n_fraud,
               (sum(isfraud * mean_rank) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * (n_labelled - n_fraud), 0)
                   AS roc_auc,
               avg(precision_here) FILTER (isfraud = 1) AS average_precision, {outcome_counts_sql()}
        FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
                     avg(isfraud) OVER (PARTITION BY {keys} ORDER BY fraud_probability DESC) AS precision_here
              FROM {source} WHERE isfraud IS NOT NULL
              WINDOW rising AS (PARTITION BY {keys} ORDER BY fraud_probability))
        GROUP BY {keys})"""


_METRICS_BY_VERSION = _ranking_metrics_sql("validation_scores", "model_version")

METRICS_SUMMARY = f"""
    SELECT model_version, 0.5::DOUBLE AS threshold, n_labelled AS n_val_samples, n_fraud AS n_fraud_val,
           roc_auc, average_precision, {THRESHOLD_METRICS_SQL}
    FROM {_METRICS_BY_VERSION}"""

CONFUSION_MATRIX = f"""
    SELECT model_version, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
           unnest([tn, fp, fn, tp]) AS n_rows
    FROM {_METRICS_BY_VERSION}"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model_version, entry, {THRESHOLD_METRICS_SQL}, tp + fn AS support, tp
        FROM (SELECT model_version, 'fraud' AS entry, tp, fp, fn FROM {_METRICS_BY_VERSION}
              UNION ALL SELECT model_version, 'legit', tn, fn, fp FROM {_METRICS_BY_VERSION}))
    SELECT * EXCLUDE (tp) FROM classes
    UNION ALL
    SELECT model_version, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
    GROUP BY 1
    UNION ALL
    SELECT model_version, 'weighted avg', sum("precision" * support) / sum(support),
           sum(recall * support) / sum(support),
           sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY 1
    UNION ALL
    SELECT model_version, 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support),
           sum(support)::BIGINT
    FROM classes GROUP BY 1"""

PROMOTION_GATE = f"""
    SELECT *, current_ap - previous_ap AS delta, coalesce(delta >= 0.005, false) AS should_deploy
    FROM (SELECT model_version, lag(model_version) OVER by_number AS previous_version,
                 average_precision AS current_ap, lag(average_precision) OVER by_number AS previous_ap
          FROM {_METRICS_BY_VERSION} WINDOW by_number AS (ORDER BY model_version::INT))
    WHERE previous_version IS NOT NULL"""

THRESHOLD_SWEEP = f"""
    SELECT *, {THRESHOLD_METRICS_SQL}
    FROM (SELECT model_version, percentage::INT AS threshold_pct, {outcome_counts_sql("percentage / 100")}
          FROM (SELECT *, unnest(range(101)) AS percentage FROM validation_scores)
          GROUP BY model_version, percentage)"""

SCORE_CURVES = """
    SELECT DISTINCT model_version, fraud_probability AS score,
           (sum(isfraud) OVER falling)::BIGINT AS tp, (sum(1 - isfraud) OVER falling)::BIGINT AS fp,
           avg(isfraud) OVER falling AS "precision",
           tp / nullif(sum(isfraud) OVER (PARTITION BY model_version), 0) AS recall,
           fp / nullif(sum(1 - isfraud) OVER (PARTITION BY model_version), 0) AS false_positive_rate
    FROM validation_scores WINDOW falling AS (PARTITION BY model_version ORDER BY fraud_probability DESC)"""

BEST_THRESHOLD = f"""
    SELECT *, {THRESHOLD_METRICS_SQL}
    FROM (SELECT model_version, score AS threshold, tp, fp, max(tp) OVER (PARTITION BY model_version) - tp AS fn
          FROM ({SCORE_CURVES}))
    WHERE tp + fn > 0 QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold DESC) = 1"""

DECISION_CHANGES = """
    WITH decisions AS (
        SELECT transactionid, model_version, max(fraud_probability) >= 0.5 AS flagged, max(isfraud) AS isfraud
        FROM validation_scores GROUP BY ALL),
    chain AS (
        SELECT model_version, lag(model_version) OVER (ORDER BY model_version::INT) AS previous_version
        FROM (SELECT DISTINCT model_version FROM validation_scores))
    SELECT newer.model_version, previous_version, newer.isfraud, count(*) AS n_compared,
           count(*) FILTER (newer.flagged AND older.flagged) AS n_both_flagged,
           count(*) FILTER (newer.flagged AND NOT older.flagged) AS n_newly_flagged,
           count(*) FILTER (NOT newer.flagged AND older.flagged) AS n_newly_cleared,
           count(*) FILTER (NOT newer.flagged AND NOT older.flagged) AS n_both_cleared
    FROM decisions AS newer JOIN chain USING (model_version)
    JOIN decisions AS older ON older.transactionid = newer.transactionid AND older.model_version = previous_version
    GROUP BY ALL"""

_LOG_WITH_SEGMENTS = f"""(
    SELECT * REPLACE (coalesce(productcd, 'unknown') AS productcd, coalesce(devicetype, 'unknown') AS devicetype)
    FROM {DISTINCT_LOG})"""

ROC_AUC_BY_SEGMENT = f"""
    SELECT productcd, devicetype, n_labelled, n_fraud, roc_auc FROM {_ranking_metrics_sql(_LOG_WITH_SEGMENTS, "productcd, devicetype")}"""

_LOG_WITH_WEEK = (
    f"(SELECT *, date_trunc('week', logged_at)::DATE AS week_start FROM {DISTINCT_LOG})"
)

AVERAGE_PRECISION_BY_WEEK = f"""
    SELECT week_start, model_version, n_labelled, n_fraud, n_fraud / n_labelled AS fraud_rate, average_precision
    FROM {_ranking_metrics_sql(_LOG_WITH_WEEK, "week_start, model_version")}"""
