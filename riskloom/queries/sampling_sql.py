"""DuckDB SQL equivalents of the sampling queries that involve no randomness."""

from riskloom.queries.common_sql import format_columns
from riskloom.schema import TRANSACTION_FIELDS, numeric_fields

CLASS_BALANCE = """
    WITH sizes AS (
        SELECT isfraud, count(transactionid) AS size, sum(size) OVER () AS n, (n + 4) // 5 AS v
        FROM (VALUES (0), (1)) AS classes(isfraud) LEFT JOIN train_transaction USING (isfraud) GROUP BY isfraud),
    shares AS (SELECT *, v * size // greatest(n, 1) AS whole, v * size % greatest(n, 1) AS rest FROM sizes),
    quotas AS (
        SELECT isfraud, size,
               whole + if(row_number() OVER (ORDER BY rest DESC, isfraud DESC) <= v - sum(whole) OVER (), 1, 0) AS quota
        FROM shares),
    stages AS (
        SELECT isfraud, unnest(['all', 'validation', 'train', 'oversampled']) AS stage,
               unnest([size, quota, size - quota,
                       greatest(size - quota, (SELECT size - quota FROM quotas WHERE isfraud = 0) // 10)])::BIGINT
                           AS n_rows
        FROM quotas)
    SELECT stage, isfraud, n_rows, n_rows / nullif(sum(n_rows) OVER (PARTITION BY stage), 0) AS class_share,
           if(isfraud = 1, 10, 1)::DOUBLE AS weight, n_rows * weight AS weighted_rows
    FROM stages"""

# Intentionally brute force, to verify the pruned search against all pairs. Squares are summed in column order.
MINORITY_KNN = f"""
    WITH frauds AS (
        SELECT transactionid, [{format_columns("if(isfinite({0}), {0}, 0)", numeric_fields(TRANSACTION_FIELDS))}] AS point
        FROM train_transaction WHERE isfraud = 1),
    pairs AS (
        SELECT a.transactionid, b.transactionid AS neighbor_id,
               sqrt(list_reduce(list_transform(a.point, lambda x, i: (x - b.point[i]) * (x - b.point[i])),
                                lambda total, square: total + square)) AS distance
        FROM frauds AS a JOIN frauds AS b ON a.transactionid <> b.transactionid)
    SELECT transactionid, row_number() OVER (PARTITION BY transactionid ORDER BY distance, neighbor_id)::INT
           AS neighbor_rank,
           neighbor_id, distance
    FROM pairs QUALIFY neighbor_rank <= 5"""
