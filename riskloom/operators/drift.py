"""Drift detection between baseline and current data: five exactly computed statistics and automatic test selection.

All tests use the same paired value counts, so each dataset is scanned once regardless of the number
of columns and tests. Missing and infinite values are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.numbers import is_finite
from riskloom.functions.sqltext import literal, literals, quote
from riskloom.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    two_sided_normal_tail,
)
from riskloom.operators.columns import (
    NON_FEATURE_COLUMNS,
    numeric_columns,
    text_columns,
)
from riskloom.operators.counts import IS_VALID, VALUE_COLUMNS, cells, value_counts
from riskloom.operators.frames import aggregate, add_missing_column_rows, with_columns
from riskloom.operators.ordered import running_totals
from riskloom.schema import FIELDS, LABEL, SCORE
from riskloom.settings import DriftSettings

SAMPLE_SIZE_COLUMNS = ("n_baseline", "n_current")
DRIFT_RESULT_COLUMNS = ("method", "score", "drifted")

# Lower bound on the baseline standard deviation used to normalise the Wasserstein distance.
MIN_DEVIATION = 0.001

# Columns to include first when a report has a column limit, most informative first.
PRIORITY_COLUMNS = (
    "transactionamt",
    "transactiondt",
    "productcd",
    "card1",
    "card2",
    "card3",
    "card4",
    "card5",
    "card6",
    "addr1",
    "addr2",
    "dist1",
    "dist2",
    "p_emaildomain",
    "r_emaildomain",
    "c1",
    "c2",
    "c3",
    "c4",
    "c5",
    "c6",
    "c13",
    "c14",
    "d1",
    "d2",
    "d3",
    "d4",
    "d10",
    "d15",
    "v258",
    "v257",
    "v201",
    "v169",
    "v87",
    "v82",
    "v83",
    "v53",
    "v54",
    "v75",
    "v76",
    "v61",
    "v62",
    "tx_amt_log",
    "tx_hour",
    "tx_dayofweek",
    "tx_is_weekend",
    "email_domain_match",
    "card1_freq",
    "isfraud",
)
PRIORITY_FEATURES = tuple(
    name for name in PRIORITY_COLUMNS if name not in (*FIELDS, LABEL)
)

# Map each method to its score column in the output of ``compute_drift_statistics``.
DISTANCE_COLUMNS = {"wasserstein": "wasserstein", "jensen_shannon": "jensen_shannon"}
P_VALUE_COLUMNS = {
    "ks": "ks_p_value",
    "chi_square": "chi_square_p_value",
    "z_test": "z_p_value",
}

# Contribution of one value with proportions ``p`` and ``q`` to twice the Jensen-Shannon divergence.
JS_DIVERGENCE_SQL = " + ".join(
    f"if({prob} = 0, 0, {prob} * ln(2 * {prob} / (p + q)))" for prob in "pq"
)


def get_common_columns(
    baseline: DataFrame, current: DataFrame, max_columns: int | None = None
) -> list[str]:
    """Return non-key columns that are numeric in both datasets or string in both, sorted by priority, then name."""
    common_cols = set(numeric_columns(baseline)) & set(numeric_columns(current))
    common_cols |= set(text_columns(baseline)) & set(text_columns(current))
    common_cols -= set(NON_FEATURE_COLUMNS) - {LABEL}
    priority = {name: index for index, name in enumerate(PRIORITY_COLUMNS)}
    return sorted(
        common_cols, key=lambda name: (priority.get(name, len(priority)), name)
    )[:max_columns]


def infer_column_roles(
    df: DataFrame, target: str = LABEL, prediction: str = SCORE
) -> dict[str, str]:
    """Classify each numeric or string column as ``target``, ``prediction``, ``categorical`` or ``numerical``."""
    roles = dict.fromkeys(numeric_columns(df), "numerical") | dict.fromkeys(
        text_columns(df), "categorical"
    )
    return roles | {
        name: role
        for name, role in ((target, "target"), (prediction, "prediction"))
        if name in roles
    }


def join_value_counts(
    baseline_counts: DataFrame, current_counts: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Combine both datasets' value counts into one row per value, with ``in_baseline`` and ``in_current`` counts."""
    keys = [*map(quote, group_by), *VALUE_COLUMNS]
    union_df = baseline_counts.selectExpr(*keys, "n AS b", "0L AS c").union(
        current_counts.selectExpr(*keys, "0L", "n")
    )
    return aggregate(
        union_df, [*group_by, *VALUE_COLUMNS], in_baseline="sum(b)", in_current="sum(c)"
    )


def compute_paired_counts(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count the valid values in both datasets and combine them with ``join_value_counts``."""
    return join_value_counts(
        *(
            value_counts(df, columns, group_by, usable_only=True)
            for df in (baseline, current)
        ),
        group_by,
    )


def describe_columns(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's ordinal position in ``columns``, role, valid value counts and distinct count."""
    sample_sizes = aggregate(
        compute_paired_counts(baseline, current, columns),
        ["column_name"],
        n_baseline="sum(in_baseline)",
        n_current="sum(in_current)",
        n_distinct="count(*)",
    )
    roles = infer_column_roles(baseline)
    ordinal = f"CAST(array_position(array({literals(columns)}), column_name) AS INT)"
    return add_missing_column_rows(
        sample_sizes, columns, zeros=[*SAMPLE_SIZE_COLUMNS, "n_distinct"]
    ).selectExpr(
        "column_name",
        f"{ordinal} AS ordinal",
        f"element_at(array({literals(roles[name] for name in columns)}), {ordinal}) AS column_role",
        *SAMPLE_SIZE_COLUMNS,
        "n_distinct",
    )


def compute_drift_statistics(
    paired_counts: DataFrame,
    group_by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Compute all test statistics per group and column. They are null if either dataset has no values.

    - Counts: ``n_baseline``, ``n_current`` and ``n_distinct``, plus both means for numeric columns.
    - ``wasserstein``: the ``area`` between the empirical CDFs, normalised by ``baseline_stddev``.
    - ``jensen_shannon``: the square root of the divergence between the distributions, using natural logarithms.
    - ``ks_statistic`` and its asymptotic ``ks_p_value``.
    - ``chi_square`` and ``chi_square_p_value``; the p-value is 0 if any value is unseen in the baseline.
    - ``z`` and ``z_p_value``, comparing the ``baseline_share`` and ``current_share`` of the largest value.

    Spark prunes any statistics that are not selected downstream.
    """
    keys = [*group_by, "column_name"]
    sum_exprs = {"b": "in_baseline", "c": "in_current", "x": "number * in_baseline"}
    cumulative_df = running_totals(
        paired_counts.filter(IS_VALID),
        keys,
        ["number", "text"],
        sum_exprs,
        True,
        largest_group,
    )
    proportions_df = with_columns(
        cumulative_df,
        p="if(c_total > 0, try_divide(in_baseline, b_total), NULL)",
        q="if(b_total > 0, try_divide(in_current, c_total), NULL)",
        cdf_gap="abs(try_divide(b_running, b_total) - try_divide(c_running, c_total))",
    )
    aggregated_df = aggregate(
        proportions_df,
        keys,
        n_baseline="sum(in_baseline)",
        n_current="sum(in_current)",
        n_distinct="count(*)",
        is_numeric="count(number) > 0",
        baseline_mean="try_divide(sum(number * in_baseline), sum(in_baseline))",
        current_mean="try_divide(sum(number * in_current), sum(in_current))",
        baseline_stddev="sqrt(sum(p * pow(number - try_divide(x_total, b_total), 2)) FILTER (WHERE p > 0))",
        area="sum(cdf_gap * (coalesce(next_value, number) - number))",
        ks_statistic="max(cdf_gap)",
        jensen_shannon=f"sqrt(abs(sum({JS_DIVERGENCE_SQL}) / 2))",
        has_new_value="bool_or(p = 0)",
        chi_square="if(bool_or(p = 0), NULL, sum(c_total * try_divide(pow(q - p, 2), p)))",
        baseline_share="max_by(p, b_running + c_running)",
        current_share="max_by(q, b_running + c_running)",
        pooled_share="max_by((in_baseline + in_current) / (b_total + c_total), b_running + c_running)",
    )
    return with_test_scores(aggregated_df)


def with_test_scores(aggregated_df: DataFrame) -> DataFrame:
    """Add the distances and p-values derived from per-column aggregates."""
    effective_size = "try_divide(1D * n_baseline * n_current, n_baseline + n_current)"
    inverse_std_error = (
        f"try_divide(sqrt({effective_size}), sqrt(pooled_share * (1 - pooled_share)))"
    )
    scaled_df = with_columns(
        aggregated_df,
        wasserstein=f"area / greatest(baseline_stddev, {literal(MIN_DEVIATION)})",
        z=f"(current_share - baseline_share) * coalesce({inverse_std_error}, 0)",
        ks_scaled=f"ks_statistic * sqrt({effective_size})",
    )
    return with_columns(
        scaled_df,
        ks_p_value=kolmogorov_tail("ks_scaled"),
        chi_square_p_value=f"if(has_new_value, 0D, {chi_square_tail('chi_square', 'n_distinct - 1')})",
        z_p_value=two_sided_normal_tail("z"),
    )


def compare_columns(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute drift statistics between two DataFrames, with one row for each of ``columns``."""
    return compare_counts(compute_paired_counts(baseline, current, columns), columns)


def compare_counts(
    paired_counts: DataFrame, columns: Sequence[str], largest_group: int | None = None
) -> DataFrame:
    """Compute drift statistics from paired counts, with a row for each of ``columns`` even if it has no values."""
    return add_missing_column_rows(
        compute_drift_statistics(paired_counts, largest_group=largest_group),
        columns,
        zeros=[*SAMPLE_SIZE_COLUMNS, "n_distinct"],
    )


def is_continuous(settings: DriftSettings = DriftSettings()) -> str:
    return f"(n_distinct > {settings.max_categories} AND is_numeric)"


def compare_categorical_columns(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Compute drift statistics for the non-continuous columns in ``columns``.

    A HyperLogLog sketch of the current data first excludes high-cardinality numeric columns, whose distinct
    values would dominate the shuffle. The remaining columns are classified by exact distinct count.
    """
    numeric_cols = [name for name in numeric_columns(current) if name in columns]
    values_df = cells(current, numeric_cols, "double").filter(is_finite("value"))
    cardinality_df = aggregate(
        values_df,
        ["position"],
        estimate="hll_sketch_estimate(hll_sketch_agg(xxhash64(value)))",
    )
    high_cardinality_rows = cardinality_df.filter(
        f"estimate > {2 * settings.max_categories}"
    ).collect()
    excluded_cols = {numeric_cols[row.position] for row in high_cardinality_rows}
    statistics = compare_columns(
        baseline, current, [name for name in columns if name not in excluded_cols]
    )
    return statistics.filter(f"NOT {is_continuous(settings)}")


def is_drifted(method: str, settings: DriftSettings = DriftSettings()) -> str:
    """Return a SQL predicate over ``compute_drift_statistics`` output that is true if ``method`` detects drift."""
    if method in DISTANCE_COLUMNS:
        return f"coalesce({DISTANCE_COLUMNS[method]} >= {literal(settings.min_distance)}, FALSE)"
    return (
        f"coalesce({P_VALUE_COLUMNS[method]} < {literal(settings.significance)}, FALSE)"
    )


def with_drift_result(
    statistics: DataFrame, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Add ``method``, ``score`` and ``drifted``, selecting the test by column type, cardinality and baseline size."""
    continuous = is_continuous(settings)
    method = f"""
        CASE WHEN n_baseline = 0 OR n_current = 0 THEN NULL
             WHEN n_baseline > {settings.small_baseline} THEN if({continuous}, 'wasserstein', 'jensen_shannon')
             WHEN {continuous} THEN 'ks'
             WHEN n_distinct <= 2 THEN 'z_test'
             ELSE 'chi_square' END"""
    score_cases = " ".join(
        f"WHEN {literal(name)} THEN {column}"
        for name, column in (DISTANCE_COLUMNS | P_VALUE_COLUMNS).items()
    )
    scored_df = with_columns(
        with_columns(statistics, method=method), score=f"CASE method {score_cases} END"
    )
    meets_threshold = f"score >= {literal(settings.min_distance)}"
    is_significant = f"score < {literal(settings.significance)}"
    return with_columns(
        scored_df,
        drifted=f"coalesce(if(method IN ({literals(DISTANCE_COLUMNS)}), {meets_threshold}, {is_significant}), FALSE)",
    )


def summarize_column_drift(
    statistics: DataFrame,
    settings: DriftSettings = DriftSettings(),
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``with_drift_result`` and select each column's sample sizes, method, score and drift flag."""
    return with_drift_result(statistics, settings).select(
        *map(quote, group_by),
        "column_name",
        *SAMPLE_SIZE_COLUMNS,
        *DRIFT_RESULT_COLUMNS,
    )


def with_dataset_drift(
    column_drift_df: DataFrame, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Add the count and fraction of drifted columns, and a dataset-level drift flag."""
    # The unpartitioned window is safe: one row per column, regardless of data size.
    summary_df = with_columns(
        column_drift_df,
        n_drifted="count_if(drifted) OVER ()",
        drift_share="avg(if(drifted, 1, 0)) OVER ()",
    )
    return with_columns(
        summary_df, dataset_drift=f"drift_share >= {literal(settings.dataset_share)}"
    )


def compute_prediction_drift(
    baseline: DataFrame,
    current: DataFrame,
    group_by: Sequence[str],
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Compute drift in the predicted fraud probability for each group."""
    statistics = compute_drift_statistics(
        compute_paired_counts(baseline, current, [SCORE], group_by), group_by
    )
    return with_drift_result(statistics, settings).select(
        *group_by,
        *SAMPLE_SIZE_COLUMNS,
        "baseline_mean",
        "current_mean",
        *DRIFT_RESULT_COLUMNS,
    )


def target_drift(
    paired_counts: DataFrame, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Compute fraud rate drift over labelled rows. Return one row, or no rows if either dataset has no labels."""
    statistics = compute_drift_statistics(
        paired_counts.filter(f"column_name = '{LABEL}' AND number IN (0, 1)"),
        largest_group=2,
    )
    return with_drift_result(
        statistics.filter("n_baseline > 0 AND n_current > 0"), settings
    ).selectExpr(
        "column_name",
        *SAMPLE_SIZE_COLUMNS,
        "baseline_mean AS baseline_rate",
        "current_mean AS current_rate",
        "current_mean - baseline_mean AS rate_shift",
        *DRIFT_RESULT_COLUMNS,
    )
