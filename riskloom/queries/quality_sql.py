"""DuckDB SQL equivalents of the data quality queries."""

from riskloom.queries.common_sql import (
    NAN_TO_NULL,
    union_sides_sql,
    cells,
    format_columns,
    unpivot_sides_sql,
)
from riskloom.schema import LOGGED_FIELDS, TABLES, numeric_fields, text_fields


def _unpivot_doubles_sql(table: str) -> str:
    return cells(
        table, [name for name, dtype in TABLES[table].items() if dtype == "double"]
    )


def _rows_as_strings_sql(table: str, columns: list[str]) -> str:
    """Build a subquery that casts each row to a list of strings, normalizing NaN to null and -0.0 to 0.0."""
    normalized_exprs = (
        NAN_TO_NULL.format(f"{name} + 0") if TABLES[table][name] == "double" else name
        for name in columns
    )
    return f"(SELECT row_number() OVER () AS place, [{format_columns('{0}::VARCHAR', normalized_exprs)}] AS texts FROM {table})"


def _missing_values_sql(table: str) -> str:
    columns = list(TABLES[table])
    return f"""(
        SELECT column_name, count(*) - count(cell) AS n_missing, n_missing / count(*) AS missing_share,
               count(*) AS n_rows,
               count(*) FILTER (is_incomplete) AS n_rows_with_missing,
               sum(sign(count(*) - count(cell))) OVER ()::BIGINT AS n_columns_with_missing
        FROM (SELECT unnest({columns}) AS column_name, unnest(texts) AS cell, is_incomplete
              FROM (SELECT texts, list_count(texts) < len(texts) AS is_incomplete FROM {_rows_as_strings_sql(table, columns)}))
        GROUP BY column_name)"""


def _table_summary_sql(table: str) -> str:
    _, *columns = TABLES[table]
    return f"""(
        WITH records AS MATERIALIZED {_rows_as_strings_sql(table, columns)},
        all_cells AS (
            SELECT place, unnest({columns}) AS name, unnest({[TABLES[table][name] for name in columns]}) AS kind,
                   unnest(texts) AS cell
            FROM records),
        contents AS (SELECT kind, list(cell ORDER BY place) FROM all_cells GROUP BY name, kind),
        spreads AS (
            SELECT count(*) AS n_distinct, max(n) * 20 >= sum(n) * 19 AS is_almost_constant
            FROM (SELECT name, cell, count(*) AS n FROM all_cells WHERE cell IS NOT NULL GROUP BY ALL) GROUP BY name)
        SELECT '{table}' AS table_name, count(*) AS n_rows, {len(columns)}::BIGINT AS n_columns,
               {len(columns)} - (SELECT count(*) FROM spreads) AS n_empty_columns,
               (SELECT count(*) FROM spreads WHERE n_distinct = 1) AS n_constant_columns,
               (SELECT count(*) FROM spreads WHERE is_almost_constant) AS n_almost_constant_columns,
               {len(columns)} - (SELECT count(*) FROM (SELECT DISTINCT * FROM contents)) AS n_duplicated_columns,
               count(*) FILTER (list_count(texts) = 0) AS n_empty_rows,
               count(*) - count(DISTINCT texts) AS n_duplicated_rows
        FROM records)"""


def _correlations_sql(source: str, target_column: str) -> str:
    return f"""(
        WITH all_pairs AS (SELECT side, column_name, x, t, {target_column} AS y FROM {source}),
        ranked AS (
            SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
                   (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank,
                   count(*) OVER (PARTITION BY side, column_name, t, y)
                       / count(*) OVER (PARTITION BY side, column_name, t)
                       / count(*) OVER (PARTITION BY side, column_name, y) AS phi_part
            FROM all_pairs WHERE isfinite(y) AND (isfinite(x) OR t IS NOT NULL)
            WINDOW by_x AS (PARTITION BY side, column_name ORDER BY x),
                   by_y AS (PARTITION BY side, column_name ORDER BY y)),
        measured AS (
            SELECT side, column_name, count(*) AS n,
                   if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
                   if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman,
                   if(min(t) < max(t) AND min(y) < max(y), sqrt(abs(fsum(phi_part) - 1)), NULL) AS cramers_v
            FROM ranked GROUP BY ALL)
        SELECT side, '{target_column}' AS outcome, column_name, coalesce(n, 0) AS n_pairs, pearson, spearman, cramers_v
        FROM (SELECT DISTINCT side, column_name FROM all_pairs) LEFT JOIN measured USING (side, column_name))"""


NUMERIC_PROFILE = f"""
    WITH numbers AS (
        SELECT *, if(isfinite(x), x, NULL) AS v, count(v) OVER (PARTITION BY side, column_name, x) AS copies
        FROM {union_sides_sql(_unpivot_doubles_sql("train_transaction"), _unpivot_doubles_sql("prediction_log"))})
    SELECT side, column_name, count(v) AS n_values, count(*) - count(x) AS n_missing, count(x) - count(v) AS n_infinite,
           avg(v) AS mean_value, stddev_samp(v) AS stddev_value, min(v) AS min_value,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
           max(v) AS max_value, count(DISTINCT v) AS n_distinct,
           first(v ORDER BY copies DESC, v) AS top_value, max(copies) AS top_count
    FROM numbers GROUP BY ALL"""

CATEGORICAL_PROFILE = f"""
    WITH texts AS (
        SELECT *, count(t) OVER (PARTITION BY side, column_name, t) AS copies,
               count(DISTINCT side) OVER (PARTITION BY column_name, t) AS n_sides
        FROM {unpivot_sides_sql(text_fields(LOGGED_FIELDS))})
    SELECT side, column_name, count(t) AS n_values, count(*) - count(t) AS n_missing, count(DISTINCT t) AS n_distinct,
           first(t ORDER BY copies DESC, t) AS top_value, max(copies) / nullif(count(t), 0) AS top_share,
           count(DISTINCT t) FILTER (n_sides = 1) AS n_only_here
    FROM texts GROUP BY ALL"""

MISSING_VALUES = f"SELECT * FROM {union_sides_sql(_missing_values_sql('train_transaction'), _missing_values_sql('prediction_log'))}"

DATASET_SUMMARY = " UNION ALL ".join(
    map(
        _table_summary_sql,
        (
            "train_transaction",
            "train_identity",
            "test_transaction",
            "test_identity",
            "prediction_log",
        ),
    )
)

OUTLIER_COUNTS = f"""
    WITH fences AS (
        SELECT column_name, quantile_cont(x, [0.25, 0.75]) FILTER (isfinite(x)) AS q,
               round(q[1] - 1.5 * (q[2] - q[1]), 6) AS lower_fence, round(q[2] + 1.5 * (q[2] - q[1]), 6) AS upper_fence
        FROM {cells("train_transaction", numeric_fields(LOGGED_FIELDS))} GROUP BY column_name)
    SELECT column_name, lower_fence, upper_fence, count(x) AS n_current,
           if(lower_fence IS NULL, NULL, count(*) FILTER (x < lower_fence)) AS n_below,
           if(upper_fence IS NULL, NULL, count(*) FILTER (x > upper_fence)) AS n_above,
           (n_below + n_above) / nullif(n_current, 0) AS outlier_share
    FROM fences LEFT JOIN {cells("prediction_log", numeric_fields(LOGGED_FIELDS))} USING (column_name)
    GROUP BY 1, 2, 3"""

_SCORE_PAIRS = f"""(
    SELECT 'current' AS side, * FROM {cells("prediction_log", numeric_fields(LOGGED_FIELDS), "fraud_probability")})"""

TARGET_CORRELATIONS = f"""
    {_correlations_sql(unpivot_sides_sql(LOGGED_FIELDS, "isfraud"), "isfraud")}
    UNION ALL {_correlations_sql(_SCORE_PAIRS, "fraud_probability")}"""

TARGET_BY_FEATURE = f"""
    WITH spanned AS (
        SELECT *, min(x) OVER (PARTITION BY column_name) AS lo, max(x) OVER (PARTITION BY column_name) AS hi
        FROM {unpivot_sides_sql(LOGGED_FIELDS, "isfraud")} WHERE isfraud IS NOT NULL AND (isfinite(x) OR t IS NOT NULL))
    SELECT side, column_name,
           coalesce(t, if(hi = lo, 0, least(9, floor(10 * (x - lo) / nullif(hi - lo, 0))))::INT::VARCHAR) AS bin,
           count(*) FILTER (isfraud = 0) AS n_legit, count(*) FILTER (isfraud = 1) AS n_fraud,
           avg(isfraud) AS fraud_rate
    FROM spanned GROUP BY ALL"""
