import math

import numpy as np
import pyarrow as pa
import pytest

from riskloom.functions import tails
from riskloom.operators import drift, quality, sketches
from riskloom.operators.frames import from_records
from tests.support import collect_by_key


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def compare(spark, baseline, current):
    return drift.with_drift_result(
        drift.compare_columns(table(spark, x=baseline), table(spark, x=current), ["x"])
    ).collect()[0]


def test_drift_metrics_for_constant_shift(spark, at_any_size):
    result = compare(spark, [0.0, 1, 2, 3, math.nan, math.inf, None], [1.0, 2, 3, 4])
    assert (
        result.n_baseline,
        result.area,
        result.wasserstein,
        result.ks_statistic,
    ) == pytest.approx((4, 1, 0.894427, 0.25))


def test_two_categories_use_z_test(spark):
    result = compare(spark, ["a"] * 50 + ["b"] * 50, ["a"] * 80 + ["b"] * 20)
    assert (result.jensen_shannon, result.z) == pytest.approx(
        (0.225104, -4.447496), abs=1e-6
    )
    assert (result.method, result.score, result.drifted) == (
        "z_test",
        pytest.approx(math.erfc(-result.z / math.sqrt(2))),
        True,
    )


def test_chi_square_goodness_of_fit(spark):
    baseline = ["a"] * 50 + ["b"] * 30 + ["c"] * 20
    result = compare(spark, baseline, ["a"] * 40 + ["b"] * 30 + ["c"] * 30)
    assert (result.method, result.chi_square, result.score) == (
        "chi_square",
        pytest.approx(7),
        pytest.approx(math.exp(-3.5)),
    )
    unseen_result = compare(spark, baseline, ["a", "new"])
    assert (unseen_result.chi_square, unseen_result.score, unseen_result.drifted) == (
        None,
        0,
        True,
    )


@pytest.mark.parametrize(
    "n_rows, n_distinct, method, score",
    [
        (1000, 6, "ks", 1),
        (1000, 5, "chi_square", 1),
        (1000, 1, "z_test", 1),
        (1001, 6, "wasserstein", 0),
        (1001, 5, "jensen_shannon", 0),
    ],
)
def test_identical_data_has_no_drift(spark, n_rows, n_distinct, method, score):
    values = np.arange(n_rows) % n_distinct
    result = compare(spark, values, values)
    assert (result.method, result.score, result.drifted) == (method, score, False)


@pytest.mark.parametrize("baseline", [[1.0], [math.nan]])
def test_drift_is_not_scored_without_finite_values(spark, baseline):
    result = compare(spark, baseline, [math.inf])
    assert (
        result.n_current,
        result.method,
        result.score,
        result.wasserstein,
        result.drifted,
    ) == (0, None, None, None, False)


def test_tail_probabilities_match_closed_forms(spark):
    def exact_tail(statistic, dof):
        half = statistic / 2
        terms = (
            math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
            for k in range(dof % 2, dof, 2)
        )
        return math.fsum(terms) + dof % 2 * math.erfc(math.sqrt(half))

    cases = [
        {"statistic": max(1e-6, dof + shift * math.sqrt(2 * dof)), "degrees": dof}
        for dof in (1, 2, 3, 10, 67, 1000, 100_001)
        for shift in (-3, -0.5, 0, 0.1, 1.5, 3, 6, 60)
    ]
    df = from_records(spark, cases, "statistic double, degrees bigint")
    for row in df.selectExpr(
        "*", f"{tails.chi_square_tail('statistic', 'degrees')} AS p"
    ).collect():
        assert row.p == pytest.approx(
            exact_tail(row.statistic, row.degrees), rel=1e-8, abs=tails.MIN_P_VALUE
        )
    for row in (
        spark.range(1, 50)
        .selectExpr("id / 10 AS t")
        .selectExpr("t", f"{tails.kolmogorov_tail('t')} AS p")
        .collect()
    ):
        series = 2 * math.fsum(
            (-1) ** (k - 1) * math.exp(-2 * (k * row.t) ** 2) for k in range(1, 500)
        )
        assert row.p == pytest.approx(series, rel=1e-10, abs=tails.MIN_P_VALUE)


def test_common_columns_are_ordered_by_priority_and_exclude_keys_and_incompatible_types(
    spark,
):
    baseline_df = table(
        spark,
        transactionid=[1],
        zeta=[1.0],
        alpha=["x"],
        card1=[1.0],
        transactionamt=[1.0],
        kind=[1],
        gone=[1],
    )
    current_df = baseline_df.selectExpr(
        "* EXCEPT (kind, gone, zeta)", "string(kind) AS kind", "int(zeta) AS zeta"
    )
    assert drift.get_common_columns(baseline_df, current_df) == [
        "transactionamt",
        "card1",
        "alpha",
        "zeta",
    ]
    changes = {
        tuple(row) for row in quality.schema_changes(baseline_df, current_df).collect()
    }
    assert changes == {
        ("zeta", "double", "int", True),
        ("kind", "bigint", "string", False),
        ("gone", "bigint", None, False),
    }


def test_equal_value_counts_do_not_imply_duplicate_columns_or_rows(spark):
    df = table(
        spark,
        a=[1.0, None, None, 0.0],
        b=[None, 1.0, math.nan, 0.0],
        c=[1.0, math.nan, None, -0.0],
    )
    assert quality.summarize_table(df).collect()[0][-3:] == (1, 1, 0)
    assert quality.summarize_table(df.drop("c").union(df.drop("c"))).collect()[0][
        -3:
    ] == (0, 2, 4)


@pytest.fixture(scope="module")
def hard_columns():
    """Return baseline and current columns whose distributions each break a naive summarization method."""

    def generate_columns(seed, shift):
        rng = np.random.default_rng(seed)
        normal = rng.normal(size=(4, 60_000))
        return {
            "plain": normal[0] + shift,
            "sorted": np.sort(normal[1]) * (1 + shift),
            "heavy_tail": np.exp(3 * normal[2] + shift),
            "crowded": np.append(1e9 + (normal[3][1:] + shift) * 1e-3, 0),
            "rare_outliers": np.where(
                rng.uniform(size=60_000) < shift / 2000, 1e4, normal[0]
            ),
            "tied": rng.poisson(0.3 + shift, 60_000).astype(float),
            "constant": np.full(60_000, 5 + shift),
        }

    return generate_columns(0, 0.0), generate_columns(1, 0.4)


def test_approximate_drift_is_within_error_bounds(spark, hard_columns):
    dfs = [table(spark, **columns) for columns in hard_columns]
    column_names = list(hard_columns[0])
    exact = collect_by_key(drift.compare_columns(*dfs, column_names), "column_name")
    estimated = collect_by_key(sketches.approx_drift(*dfs, column_names), "column_name")
    for name in column_names:
        assert estimated[name].n_baseline == estimated[name].n_current == 60_000
        assert estimated[name].ks_statistic == pytest.approx(
            exact[name].ks_statistic, abs=0.005
        )
        assert (
            abs(estimated[name].distance - exact[name].wasserstein)
            <= 0.006 + 0.002 * exact[name].wasserstein
        )


def test_approximate_quantiles_and_distinct_counts_are_within_error_bounds(
    spark, hard_columns
):
    def rank_error(values, estimate, quantile):
        return max(
            np.mean(values < estimate) - quantile,
            np.mean(values > estimate) - (1 - quantile),
        )

    columns = hard_columns[1]
    df = table(spark, **columns, empty=np.full(60_000, math.nan))
    medians = collect_by_key(sketches.approx_medians(df, df.columns), "column_name")
    profile = collect_by_key(
        sketches.approx_numeric_profile(df, df.columns), "column_name"
    )
    for name, values in columns.items():
        stats = profile[name]
        assert rank_error(values, medians[name].median_value, 0.5) <= 0.0005 + 1 / len(
            values
        )
        assert max(
            rank_error(values, stats[f"p{percentile}"], percentile / 100)
            for percentile in (25, 50, 75)
        ) <= 0.002 + 1 / len(values)
        assert (stats.n_values, stats.min_value, stats.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert stats.n_distinct == pytest.approx(len(set(values)), rel=0.02)
    assert medians["empty"][1:] == (0, None) and profile["empty"][1:4] == (0, 0, None)
