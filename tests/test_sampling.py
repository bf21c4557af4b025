import math

import numpy as np
import pytest

from riskloom.operators.sampling import (
    StratifiedSplit,
    jitter,
    sample_exactly,
    allocate_validation_counts,
)
from riskloom.queries import sampling
from riskloom.settings import SplitSettings
from tests.support import run_duckdb_query


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(20_001).selectExpr(
        "id AS transactionid", "int(id % 1000 < 35) AS isfraud"
    )


def held_out(df, settings=SplitSettings()):
    split_df = StratifiedSplit.fit(df, settings).transform(df)
    return {
        (row.transactionid, row.isfraud)
        for row in split_df.where("is_validation").collect()
    }


@pytest.mark.parametrize(
    "sizes, share, quotas",
    [
        ([965, 35], 0.2, [193, 7]),
        ([1, 1], 0.2, [0, 1]),
        ([8, 3], 0.2, [2, 1]),
        ([100, 0], 0.07, [7, 0]),
        ([0, 0], 0.2, [0, 0]),
    ],
)
def test_validation_counts_use_largest_remainder_method(sizes, share, quotas):
    assert allocate_validation_counts(sizes, share) == quotas


def test_stratified_split_is_exact_uniform_and_deterministic(labelled):
    validation_rows = held_out(labelled)
    assert (len(validation_rows), sum(label for _, label in validation_rows)) == (
        4001,
        140,
    )
    assert np.mean(
        [transaction_id < 10_000 for transaction_id, _ in validation_rows]
    ) == pytest.approx(0.5, abs=0.03)
    assert validation_rows == held_out(labelled.repartition(7))
    assert len(
        validation_rows & held_out(labelled, SplitSettings(seed=43))
    ) == pytest.approx(800, abs=120)


def test_stratified_split_keeps_transaction_rows_together_except_at_cutoff(
    spark, at_any_size
):
    df = spark.range(990).selectExpr(
        "id DIV 30 AS transactionid", "id % 30 AS identity_copy", "0 AS isfraud"
    )
    split_df = StratifiedSplit.fit(
        df, keys=["transactionid", "identity_copy"]
    ).transform(df)
    counts_per_transaction = (
        split_df.where("is_validation").groupBy("transactionid").count().collect()
    )
    assert sorted(row["count"] for row in counts_per_transaction) == [
        18,
        30,
        30,
        30,
        30,
        30,
        30,
    ]


def test_stratified_split_rejects_null_labels(spark):
    with pytest.raises(ValueError, match="label"):
        StratifiedSplit.fit(
            spark.range(3).selectExpr(
                "id AS transactionid", "int(nullif(id, 2)) AS isfraud"
            )
        )


def test_sample_exactly_returns_requested_size(labelled):
    def sample_ids(df, size):
        sample_df, reported_size = sample_exactly(df, size)
        ids = sample_df.toPandas().transactionid
        assert len(ids) == reported_size == ids.nunique()
        return set(ids)

    sample = sample_ids(labelled, 5000)
    assert len(sample) == 5000 and sample == sample_ids(labelled.repartition(3), 5000)
    assert np.mean(
        [transaction_id < 10_000 for transaction_id in sample]
    ) == pytest.approx(0.5, abs=0.03)
    assert (len(sample_ids(labelled, 0)), len(sample_ids(labelled, 10**6))) == (
        0,
        20_001,
    )


def test_jitter_adds_independent_normal_noise(spark):
    edge_case_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN double('NaN') WHEN 2 THEN double('inf') ELSE 7 END AS constant"
    df = spark.range(20_000).selectExpr(
        "id AS transactionid", "double(id) AS a", "double(id) AS b", edge_case_expr
    )
    noisy_df = jitter(df, ["a", "b", "constant"]).orderBy("transactionid")
    noisy_pdf = noisy_df.toPandas()
    noise_a, noise_b = (
        (noisy_pdf[name] - noisy_pdf.transactionid)
        / (0.05 * noisy_pdf.transactionid.std())
        for name in "ab"
    )
    assert (
        noise_a.mean(),
        noise_a.std(),
        noise_a.corr(noise_b),
        (noise_a.abs() < 1).mean(),
    ) == pytest.approx((0, 1, 0, 0.683), abs=0.025)
    assert [row.constant for row in noisy_df.head(4)] == [None, None, math.inf, 7.0]


def test_sampling_queries_return_all_source_rows(spark, small_tables):
    expected = run_duckdb_query(
        "SELECT transactionid, isfraud FROM train_transaction ORDER BY 1", small_tables
    ).to_pylist()
    for query in (
        sampling.stratified_split,
        sampling.sample_baseline,
        sampling.jitter_numeric,
    ):
        assert (
            query(spark, small_tables)
            .select("transactionid", "isfraud")
            .orderBy(1)
            .toArrow()
            .to_pylist()
            == expected
        )
