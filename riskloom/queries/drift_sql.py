"""DuckDB SQL equivalents of the drift queries."""

from riskloom.operators.drift import PRIORITY_COLUMNS, PRIORITY_FEATURES
from riskloom.queries.common_sql import (
    JOINED_TEST,
    JOINED_TRAIN,
    union_sides_sql,
    cells,
    unpivot_sides_sql,
)
from riskloom.queries.features_sql import engineered
from riskloom.queries.requests_sql import FLAT_REQUESTS
from riskloom.schema import (
    FIELDS,
    LOGGED_FIELDS,
    TRANSACTION_FIELDS,
    numeric_fields,
    text_fields,
)

_SHARED_COLUMNS = [*LOGGED_FIELDS, "isfraud"]
_DRIFT_RESULT_COLUMNS = "column_name, n_baseline, n_current, method, score, drifted"
_DATASET_DRIFT_COLUMNS = """
    count(*) FILTER (drifted) OVER () AS n_drifted, avg(drifted::INT) OVER () AS drift_share,
    drift_share >= 0.5 AS dataset_drift"""


def _chi_square_p_value_sql(statistic: str, dof: str) -> str:
    """Build a SQL expression for the chi-square p-value with ``dof`` degrees of freedom.

    Uses the finite series for integer degrees of freedom, with Craig's formula for the normal tail term.
    """
    normal_tail = f"list_avg([exp(-{statistic} / 2 / sin((i + 0.5) * pi() / 40000) ** 2) FOR i IN range(20000)])"
    terms = f"""[exp(k / 2 * ln(greatest({statistic}, 1e-300) / 2) - {statistic} / 2 - lgamma(k / 2 + 1))
                 FOR k IN range({dof} % 2, {dof}, 2)]"""
    return f"if({statistic} = 0, 1, if({dof} % 2 = 1, {normal_tail}, 0 * {statistic}) + coalesce(list_sum({terms}), 0))"


def drift_statistics_sql(source: str, keys: str = "column_name") -> str:
    """Build a subquery that computes all drift statistics and selects a test for each ``keys`` group.

    ``source`` holds the unpivoted baseline and current values.
    """
    return f"""(
        WITH all_cells AS {source},
        counts AS (
            SELECT {keys}, x, t, count(*) FILTER (side = 'baseline') AS b, count(*) FILTER (side = 'current') AS c
            FROM all_cells WHERE isfinite(x) OR t IS NOT NULL GROUP BY ALL),
        shares AS (
            SELECT *, sum(b) OVER whole AS nb, sum(c) OVER whole AS nc,
                   b / nullif(nb * sign(nc), 0) AS p, c / nullif(nc * sign(nb), 0) AS q,
                   abs(sum(b) OVER rising / nullif(nb, 0) - sum(c) OVER rising / nullif(nc, 0)) AS gap,
                   lead(x, 1, x) OVER rising - x AS width, lead(true) OVER rising IS NULL AS is_greatest
            FROM counts WINDOW whole AS (PARTITION BY {keys}), rising AS (PARTITION BY {keys} ORDER BY x, t)),
        sums AS (
            SELECT {keys}, sum(gap * width) AS area, max(gap) AS ks, count(*) AS n_values,
                   sqrt(abs(sum(p * ln(if(p > 0, 2 * p / (p + q), 1)) + q * ln(if(q > 0, 2 * q / (p + q), 1))) / 2))
                       AS js,
                   min(p) = 0 AS has_new,
                   if(has_new, NULL, sum((c - p * nc) ** 2 / nullif(p * nc, 0))) AS chi,
                   max(p) FILTER (is_greatest) AS baseline_share, max(q) FILTER (is_greatest) AS current_share,
                   max((b + c) / (nb + nc)) FILTER (is_greatest) AS pooled
            FROM shares GROUP BY {keys}),
        sizes AS (
            SELECT {keys}, count(t) = 0 AS is_numeric,
                   count(*) FILTER (side = 'baseline' AND (isfinite(x) OR t IS NOT NULL)) AS n_baseline,
                   count(*) FILTER (side = 'current' AND (isfinite(x) OR t IS NOT NULL)) AS n_current,
                   avg(x) FILTER (side = 'baseline' AND isfinite(x)) AS baseline_mean,
                   avg(x) FILTER (side = 'current' AND isfinite(x)) AS current_mean,
                   if(n_current > 0, stddev_pop(x) FILTER (side = 'baseline' AND isfinite(x)), NULL) AS baseline_stddev
            FROM all_cells GROUP BY {keys}),
        scaled AS (
            SELECT *, coalesce(n_values, 0) AS n_distinct, is_numeric AND n_distinct > 5 AS is_continuous,
                   area / greatest(baseline_stddev, 0.001) AS wasserstein,
                   1 / nullif(n_baseline, 0) + 1 / nullif(n_current, 0) AS spread, ks / sqrt(spread) AS ks_t,
                   (current_share - baseline_share) / if(pooled = 1, 1, sqrt(pooled * (1 - pooled) * spread)) AS z
            FROM sizes LEFT JOIN sums USING ({keys})),
        tails AS (
            SELECT *, if(ks_t < 0.05, 1, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * (k * ks_t) ** 2) FOR k IN range(1,
                   200)]))
                          AS ks_tail,
                   if(has_new, 0, {_chi_square_p_value_sql("chi", "(n_distinct - 1)")}) AS chi_tail,
                   {_chi_square_p_value_sql("(z * z)", "1")} AS z_tail
            FROM scaled)
        SELECT *, if(ks_tail < 1e-12, 0, ks_tail) AS ks_p, if(chi_tail < 1e-12, 0, chi_tail) AS chi_p,
               if(z_tail < 1e-12, 0, z_tail) AS z_p,
               CASE WHEN least(n_baseline, n_current) = 0 THEN NULL
                    WHEN is_continuous THEN if(n_baseline > 1000, 'wasserstein', 'ks')
                    WHEN n_baseline > 1000 THEN 'jensen_shannon'
                    ELSE if(n_distinct <= 2, 'z_test', 'chi_square') END AS method,
               CASE method WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN js
                           WHEN 'ks' THEN ks_p WHEN 'z_test' THEN z_p WHEN 'chi_square' THEN chi_p END AS score,
               coalesce(if(n_baseline > 1000, score >= 0.1, score < 0.05), false) AS drifted
        FROM tails)"""


_NUMERIC_STATISTICS = drift_statistics_sql(
    unpivot_sides_sql(numeric_fields(LOGGED_FIELDS))
)
_SHARED_COLUMN_STATISTICS = drift_statistics_sql(unpivot_sides_sql(_SHARED_COLUMNS))

MONITOR_DRIFT = f"SELECT {_DRIFT_RESULT_COLUMNS}, {_DATASET_DRIFT_COLUMNS} FROM {_SHARED_COLUMN_STATISTICS}"

MONITOR_TARGET_DRIFT = f"""
    SELECT column_name, n_baseline, n_current, baseline_mean AS baseline_rate, current_mean AS current_rate,
           current_mean - baseline_mean AS rate_shift, method, score, drifted
    FROM {drift_statistics_sql(unpivot_sides_sql(["isfraud"]))} WHERE method IS NOT NULL"""

DRIFT_COLUMNS = f"""
    SELECT column_name,
           row_number() OVER (ORDER BY list_position({list(PRIORITY_COLUMNS)}, column_name) NULLS LAST,
           column_name)::INT
               AS ordinal,
           CASE WHEN column_name = 'isfraud' THEN 'target'
                WHEN list_contains({text_fields(_SHARED_COLUMNS)}, column_name) THEN 'categorical'
                ELSE 'numerical' END AS column_role,
           n_baseline, n_current, n_distinct
    FROM {_SHARED_COLUMN_STATISTICS} QUALIFY ordinal <= 50"""

DRIFT_WASSERSTEIN = f"""
    SELECT column_name, n_baseline, n_current, area, baseline_stddev, wasserstein AS distance,
           coalesce(wasserstein >= 0.1, false) AS drifted
    FROM {_NUMERIC_STATISTICS}"""

DRIFT_KS = f"""
    SELECT column_name, n_baseline, n_current, ks AS statistic, ks_p AS p_value, coalesce(ks_p < 0.05, false) AS drifted
    FROM {_NUMERIC_STATISTICS}"""

DRIFT_JENSEN_SHANNON = f"""
    SELECT column_name, n_baseline, n_current, n_distinct, js AS distance, coalesce(js >= 0.1, false) AS drifted
    FROM {_SHARED_COLUMN_STATISTICS} WHERE NOT is_continuous"""

DRIFT_CHI_SQUARE = f"""
    SELECT column_name, n_baseline, n_current, n_distinct, chi AS statistic, chi_p AS p_value,
           coalesce(chi_p < 0.05, false) AS drifted
    FROM {_SHARED_COLUMN_STATISTICS} WHERE NOT is_continuous"""

DRIFT_Z_TEST = f"""
    SELECT column_name, n_baseline, n_current, baseline_share, current_share, z, z_p AS p_value,
           coalesce(z_p < 0.05, false) AS drifted
    FROM {_SHARED_COLUMN_STATISTICS} WHERE n_distinct <= 2"""

TRAIN_TEST_DRIFT = f"""
    SELECT {_DRIFT_RESULT_COLUMNS}, {_DATASET_DRIFT_COLUMNS}
    FROM {drift_statistics_sql(union_sides_sql(cells(JOINED_TRAIN, FIELDS), cells(JOINED_TEST, FIELDS)))}"""

_FEATURE_CELLS = (
    cells(engineered(table, "train_transaction"), PRIORITY_FEATURES)
    for table in ("train_transaction", "prediction_log")
)

ENGINEERED_FEATURE_DRIFT = f"SELECT {_DRIFT_RESULT_COLUMNS} FROM {drift_statistics_sql(union_sides_sql(*_FEATURE_CELLS))}"

_REQUEST_CELLS = (
    cells(source, TRANSACTION_FIELDS) for source in ("train_transaction", FLAT_REQUESTS)
)

REQUEST_DRIFT = f"SELECT {_DRIFT_RESULT_COLUMNS} FROM {drift_statistics_sql(union_sides_sql(*_REQUEST_CELLS))}"

_WEEKLY_LOG = (
    "(SELECT *, date_trunc('week', logged_at)::DATE AS week_start FROM prediction_log)"
)
_WEEKLY_BASELINE = (
    f"(FROM train_transaction, (SELECT DISTINCT week_start FROM {_WEEKLY_LOG}))"
)
_WEEKLY_CELLS = (
    cells(source, LOGGED_FIELDS, "week_start")
    for source in (_WEEKLY_BASELINE, _WEEKLY_LOG)
)

WEEKLY_DRIFT = f"SELECT week_start, {_DRIFT_RESULT_COLUMNS} FROM {drift_statistics_sql(union_sides_sql(*_WEEKLY_CELLS), 'week_start, column_name')}"

_SCORE_CELLS = (
    cells(table, ["fraud_probability"], "model_version")
    for table in ("validation_scores", "prediction_log")
)

PREDICTION_DRIFT = f"""
    SELECT model_version, n_baseline, n_current, baseline_mean, current_mean, method, score, drifted
    FROM {drift_statistics_sql(union_sides_sql(*_SCORE_CELLS), "model_version")} WHERE n_current > 0"""
