"""DuckDB SQL equivalents of the scoring queries that do not require a model."""

from riskloom.queries.common_sql import DISTINCT_LOG, REPORTED_LABELS

THRESHOLD_DECISION = """
    SELECT request_id, fraud_probability, fraud_probability >= 0.5 AS is_fraud, 0.5::DOUBLE AS threshold, model_version
    FROM prediction_log"""

MERGE_LATE_LABELS = f"""
    SELECT request_id, coalesce(reported, isfraud) AS isfraud,
           CASE WHEN reported IS NOT NULL THEN 'report' WHEN isfraud IS NOT NULL THEN 'log'
               ELSE 'none' END AS label_source,
           reported_at
    FROM {DISTINCT_LOG} LEFT JOIN {REPORTED_LABELS} USING (request_id)"""
