"""DuckDB SQL batch queries that reproduce the final output of the streaming jobs."""

from riskloom.operators.features import FREQUENCY_COLUMNS
from riskloom.operators.requests import REJECTION_REASONS
from riskloom.queries.common_sql import (
    DISTINCT_LOG,
    REPORTED_LABELS,
    THRESHOLD_METRICS_SQL,
    union_sides_sql,
    cells,
    format_columns,
)
from riskloom.queries.evaluation_sql import outcome_counts_sql
from riskloom.queries.ingestion_sql import VALID_RECORDS
from riskloom.queries.requests_sql import VALIDATION_RESULTS
from riskloom.schema import (
    LOGGED_FIELDS,
    TRANSACTION_FIELDS,
    numeric_fields,
    text_fields,
)

_DAILY_CELLS = cells(DISTINCT_LOG, LOGGED_FIELDS, "logged_at::DATE AS log_date")
_BASELINE_CELLS = cells("train_transaction", LOGGED_FIELDS)

STREAM_PREDICTION_LOG = f"""
    SELECT request_id, logged_at, logged_at::DATE AS log_date, model_version, fraud_probability,
           fraud_probability >= 0.5 AS is_fraud, 0.5::DOUBLE AS threshold
    FROM {DISTINCT_LOG}"""

STREAM_VALIDATE_REQUESTS = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected,
           {format_columns("count(*) FILTER (contains(reasons, '{0}')) AS n_{0}", REJECTION_REASONS)}
    FROM {VALIDATION_RESULTS} GROUP BY ALL"""

STREAM_FRAUD_RATE = f"""
    SELECT *, fraud_rate - baseline_rate AS rate_shift
    FROM (SELECT logged_at::DATE AS log_date, count(*) AS n_requests,
                 count(*) FILTER (fraud_probability >= 0.5) AS n_flagged,
                 count(isfraud) AS n_labelled, count(*) FILTER (isfraud = 1) AS n_fraud,
                 n_flagged / n_requests AS flagged_rate, avg(isfraud) AS fraud_rate,
                 (SELECT avg(isfraud) FROM train_transaction) AS baseline_rate
          FROM {DISTINCT_LOG} GROUP BY 1)"""

STREAM_MISSING_VALUES = f"""
    SELECT log_date, column_name, count(*) AS n_requests, count(*) - count(x) - count(t) AS n_missing,
           count(*) FILTER (isinf(x)) AS n_infinite, n_missing / n_requests AS missing_share, baseline_share
    FROM {_DAILY_CELLS}
    LEFT JOIN (SELECT column_name, avg((x IS NULL AND t IS NULL)::INT) AS baseline_share
               FROM {_BASELINE_CELLS} GROUP BY 1) USING (column_name)
    GROUP BY log_date, column_name, baseline_share"""

_BIN = "coalesce(t, len(list_filter(cuts, lambda cut: cut < x))::VARCHAR)"

STREAM_DRIFT = f"""
    WITH baseline AS (FROM {_BASELINE_CELLS} WHERE isfinite(x) OR t IS NOT NULL),
    frozen AS (
        SELECT column_name, list_distinct([numbers[ceil(k * len(numbers) / 10)::BIGINT] FOR k IN range(1, 10)]) AS cuts
        FROM (SELECT column_name, list(x ORDER BY x) AS numbers FROM baseline GROUP BY 1)),
    expected AS (SELECT column_name, {_BIN} AS bin, count(*) AS b FROM baseline JOIN frozen USING (column_name)
    GROUP BY 1, 2),
    observed AS (
        SELECT log_date, column_name, {_BIN} AS bin, count(*) AS c
        FROM {_DAILY_CELLS} JOIN frozen USING (column_name) WHERE isfinite(x) OR t IS NOT NULL GROUP BY 1, 2, 3),
    shares AS (
        SELECT log_date, column_name, c, coalesce(b, 0) / sum(b) OVER daily AS p,
               coalesce(c, 0) / sum(c) OVER daily AS q
        FROM (FROM expected JOIN (SELECT DISTINCT log_date, column_name FROM observed) USING (column_name))
        FULL JOIN observed USING (log_date, column_name, bin)
        WINDOW daily AS (PARTITION BY log_date, column_name))
    SELECT log_date, column_name, sum(c)::BIGINT AS n_current,
           sqrt(abs(sum(p * ln(if(p > 0, 2 * p / (p + q), 1)) + q * ln(if(q > 0, 2 * q / (p + q), 1))) / 2))
               AS distance,
           distance >= 0.1 AS drifted
    FROM shares GROUP BY 1, 2"""

STREAM_FREQUENCY_COUNTS = f"""
    SELECT column_name, x AS field_value, count(*) FILTER (side = 'baseline') AS n_initial,
           count(*) FILTER (side = 'current') AS n_added, count(*) AS n_total
    FROM {union_sides_sql(cells("train_transaction", FREQUENCY_COLUMNS), cells("test_transaction", FREQUENCY_COLUMNS))}
    WHERE x IS NOT NULL GROUP BY ALL"""

STREAM_LIVE_METRICS = f"""
    SELECT *, {THRESHOLD_METRICS_SQL}
    FROM (SELECT model_version, count(*) AS n_requests, count(isfraud) AS n_labelled, {outcome_counts_sql()}
          FROM (SELECT * REPLACE (coalesce(reported, isfraud) AS isfraud)
                FROM {DISTINCT_LOG} LEFT JOIN {REPORTED_LABELS} USING (request_id))
          GROUP BY model_version)"""

STREAM_MERGE_DELIVERIES = f"""
    SELECT transactionid, isfraud, line_id, [{", ".join(numeric_fields(TRANSACTION_FIELDS))}] AS numbers,
           [{", ".join(text_fields(TRANSACTION_FIELDS))}] AS texts
    FROM (FROM train_transaction UNION ALL BY NAME FROM {VALID_RECORDS} WHERE isfraud IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY line_id DESC NULLS LAST) = 1"""
