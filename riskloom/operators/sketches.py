"""Approximate statistics with known error bounds.

The exact operators shuffle every distinct value. These shuffle a fixed-size summary per column and
task, which matters for high-cardinality columns such as timestamps, amounts and scores.
Quantiles come from KLL sketches (Karnin, Lang and Liberty, 2016), which are randomised: two runs
may give different estimates within the bound.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.numbers import is_finite
from riskloom.functions.sqltext import literal, literals, quote
from riskloom.operators import metrics
from riskloom.operators.counts import (
    cells,
    split_column_groups,
    column_name_at_position,
)
from riskloom.operators.drift import (
    SAMPLE_SIZE_COLUMNS,
    compare_counts,
    compute_drift_statistics,
    is_drifted,
    join_value_counts,
)
from riskloom.operators.frames import aggregate, add_missing_column_rows, with_columns
from riskloom.runtime import (
    broadcast_if_small,
    map_concurrently,
    checkpoint_with_metrics,
    num_shuffle_partitions,
    checkpoint_df,
    union_all,
)
from riskloom.schema import SCORE
from riskloom.settings import DriftSettings

_CDF_POINTS = 500
_CDF_RANK_ERROR = 0.0015
_MANTISSA_BITS = 10
_EPSILON = 1e-7
_LOGIT_LIMIT = 20
_BINS_PER_LOGIT = 2048

_NULL_TEXT_COLUMN = "CAST(NULL AS STRING) AS text"


def _kll_sketch_exprs(rank_error: float) -> tuple[str, str]:
    """Return the KLL aggregate and merge function. Rank error is about 1/k at size k, so this size leaves a wide margin."""
    return (
        f"kll_sketch_agg_double(value, {min(65535, math.ceil(8 / rank_error))})",
        "kll_merge_agg_double",
    )


def _quantiles_expr(probabilities: Sequence[float]) -> str:
    return f"kll_sketch_get_quantile_double(ranks, array({literals(probabilities)}))"


def _summarize_columns(
    df: DataFrame, columns: Sequence[str], predicate: str, **summaries: tuple[str, str]
) -> DataFrame:
    """Return one row of ``n_values`` and ``summaries`` for each column with a ``value`` matching ``predicate``.

    Each summary pairs a partial aggregate of ``value`` with its merge function. Input partitions are
    coalesced and merged in two stages, so that no task receives a sketch from every partition.
    """
    n_partitions = num_shuffle_partitions(df.sparkSession)
    summaries = {"n_values": ("count(*)", "sum"), **summaries}

    def summarize_group(group: Sequence[str]) -> DataFrame:
        rows = df.selectExpr(*map(quote, group)).coalesce(2 * n_partitions)
        values = cells(
            with_columns(
                rows, _lane=f"spark_partition_id() % {math.isqrt(n_partitions)}"
            ),
            group,
            "double",
            ["_lane"],
        )
        partial_exprs = {name: partial for name, (partial, _) in summaries.items()}
        return with_columns(
            aggregate(values.filter(predicate), ["_lane", "position"], **partial_exprs),
            column_name=column_name_at_position(group),
        )

    partials = union_all(map(summarize_group, split_column_groups(df, columns)))
    return aggregate(
        partials,
        ["column_name"],
        **{name: f"{merge}({name})" for name, (_, merge) in summaries.items()},
    )


def approx_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate medians with a normalised rank error of at most ``rank_error``. Infinite values are included."""
    sketches = _summarize_columns(
        df,
        columns,
        "value IS NOT NULL AND NOT isnan(value)",
        ranks=_kll_sketch_exprs(rank_error),
    )
    medians = sketches.selectExpr(
        "column_name", "n_values", f"{_quantiles_expr([0.5])}[0] AS median_value"
    )
    return add_missing_column_rows(medians, columns, zeros=["n_values"])


def approx_numeric_profile(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Profile finite values: exact count and range, quartiles within ``rank_error`` and distinct count within 2%."""
    sketches = _summarize_columns(
        df,
        columns,
        is_finite("value"),
        ranks=_kll_sketch_exprs(rank_error),
        hashes=("hll_sketch_agg(xxhash64(value), 16)", "hll_union_agg"),
        min_value=("min(value)", "min"),
        max_value=("max(value)", "max"),
    )
    profile = with_columns(
        sketches, quartiles=_quantiles_expr([0.25, 0.5, 0.75])
    ).selectExpr(
        "column_name",
        "n_values",
        "least(n_values, hll_sketch_estimate(hashes)) AS n_distinct",
        "min_value",
        *(
            f"quartiles[{index}] AS {name}"
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
        "max_value",
    )
    return add_missing_column_rows(profile, columns, zeros=["n_values", "n_distinct"])


def _count_quantized_values(
    df: DataFrame, columns: Sequence[str], centers: dict[str, float]
) -> DataFrame:
    """Compute value counts of finite values' offsets from their column's centre, rounded to the leading mantissa bits."""
    # Veltkamp splitting. It overflows only for offsets near the maximum double, which are left unrounded.
    scaled = f"(distance * {literal(2.0 ** (53 - _MANTISSA_BITS) + 1)})"
    rounded = f"if(abs(distance) < {literal(_EPSILON)}, 0D, nanvl({scaled} - ({scaled} - distance), distance))"

    def count_group(group: Sequence[str]) -> DataFrame:
        center = f"get(array({literals(centers.get(name, 0.0) for name in group)}), position)"
        offsets = with_columns(
            cells(df, group, "double").filter(is_finite("value")),
            distance=f"value - {center}",
        )
        counts = aggregate(
            with_columns(offsets, number=rounded), ["position", "number"], n="count(*)"
        )
        return counts.selectExpr(
            f"{column_name_at_position(group)} AS column_name",
            "number",
            _NULL_TEXT_COLUMN,
            "n",
        )

    return union_all(map(count_group, split_column_groups(df, columns)))


def approx_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic within 0.005 and the Wasserstein distance within 0.004 plus 0.3%.

    The KS statistic depends on ranks, so each dataset is reduced to evenly spaced quantiles. The Wasserstein
    distance depends on magnitudes, and quantiles would lose the tails. It instead uses values quantized to a
    grid that is fine near the baseline median and widens in proportion to the distance from it.
    """

    def compute_quantiles(df: DataFrame) -> DataFrame:
        sketches = _summarize_columns(
            df, columns, is_finite("value"), ranks=_kll_sketch_exprs(_CDF_RANK_ERROR)
        )
        probabilities = [(index + 0.5) / _CDF_POINTS for index in range(_CDF_POINTS)]
        return checkpoint_df(
            sketches.selectExpr(
                "column_name", f"{_quantiles_expr(probabilities)} AS quantiles"
            )
        )

    def to_value_counts(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "column_name", "explode(quantiles) AS number", _NULL_TEXT_COLUMN, "1L AS n"
        )

    quantile_dfs = map_concurrently(
        baseline.sparkSession, compute_quantiles, (baseline, current)
    )
    ks_stats = compute_drift_statistics(
        join_value_counts(*map(to_value_counts, quantile_dfs)),
        largest_group=2 * _CDF_POINTS,
    )

    baseline_medians = dict(
        quantile_dfs[0]
        .selectExpr("column_name", f"quantiles[{_CDF_POINTS // 2}]")
        .collect()
    )
    quantized_counts = join_value_counts(
        *(
            _count_quantized_values(df, columns, baseline_medians)
            for df in (baseline, current)
        )
    )
    wasserstein_stats = compare_counts(quantized_counts, columns).drop("ks_statistic")
    return wasserstein_stats.join(
        ks_stats.select("column_name", "ks_statistic"), "column_name", "left"
    ).selectExpr(
        "column_name",
        *SAMPLE_SIZE_COLUMNS,
        "ks_statistic",
        "wasserstein AS distance",
        f"{is_drifted('wasserstein', settings)} AS drifted",
    )


def approx_ranking_metrics(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Estimate ROC AUC and average precision from a score histogram, each within ``tolerance``.

    The histogram also gives an error bound, since only the order of distinct scores within a bin is
    unknown. Groups whose bound exceeds the tolerance fall back to exact computation.
    """
    logit = f"ln(greatest({SCORE}, 1e-300D) / greatest(1 - {SCORE}, 1e-300D))"
    bin_index = f"floor({_BINS_PER_LOGIT} * least({_LOGIT_LIMIT}, greatest(-{_LOGIT_LIMIT}, {logit})))"
    bins = aggregate(
        with_columns(metrics.labelled(scored), _bin=bin_index),
        [*by, "_bin"],
        is_mixed=f"min({SCORE}) < max({SCORE})",
        **metrics.CLASS_COUNTS,
    )
    ranked = metrics.rank_scores(
        bins.withColumnRenamed("_bin", SCORE),
        by,
        2 * _LOGIT_LIMIT * _BINS_PER_LOGIT + 1,
    )
    best_precision = "try_divide(tp_running, tp_running + fp_running - n_legit)"
    worst_precision = (
        "(tp_running - n_fraud + 1) / (tp_running - n_fraud + 1 + fp_running)"
    )
    mixed_bin_filter = "FILTER (WHERE is_mixed AND n_fraud > 0)"
    error_bound = f"""greatest(0, sum(try_divide(n_fraud, tp_total) * try_divide(n_legit, 2 * fp_total)) {mixed_bin_filter},
                            sum(try_divide(n_fraud, tp_total) * ({best_precision} - {worst_precision})) {mixed_bin_filter})"""
    estimates, observed_metrics = checkpoint_with_metrics(
        aggregate(
            ranked,
            by,
            **metrics.RANKING_AGGREGATES,
            is_rough=f"{error_bound} > {literal(tolerance)}",
        ),
        n_rough="count_if(is_rough)",
    )
    output_columns = [*map(quote, by), *metrics.RANKING_AGGREGATES]
    within_tolerance = estimates.filter("NOT is_rough").select(*output_columns)
    if not observed_metrics["n_rough"]:
        return within_tolerance
    group_key = f"struct({', '.join(map(quote, by))})"
    fallback_groups = broadcast_if_small(
        estimates.filter("is_rough").selectExpr(f"{group_key} AS _group"),
        observed_metrics["n_rough"] * 256,
    )
    return within_tolerance.union(
        metrics.measure(
            with_columns(scored, _group=group_key).join(
                fallback_groups, "_group", "left_semi"
            ),
            by,
        ).select(*output_columns)
    )
