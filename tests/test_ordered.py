import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.operators.counts import value_counts
from riskloom.operators.frames import aggregate, from_records
from riskloom.operators.ordered import (
    median,
    quantile,
    rank_numeric_values,
    running_totals,
)


def test_running_totals_match_pandas_cumsum(spark, at_any_size):
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "hot", "hot", "cold", None], 300)
    input_pdf = pd.DataFrame(
        {
            "key": groups,
            "value": rng.permutation(300),
            "amount": rng.integers(0, 9, 300),
        }
    )
    actual_pdf = running_totals(
        spark.createDataFrame(input_pdf),
        ["key"],
        ["value"],
        {"a": "amount"},
        with_next=True,
    ).toPandas()

    actual_pdf = actual_pdf.sort_values("value")
    by_key = input_pdf.sort_values("value").groupby("key", dropna=False)
    assert actual_pdf.a_running.tolist() == by_key.amount.cumsum().tolist()
    assert actual_pdf.a_total.tolist() == by_key.amount.transform("sum").tolist()
    assert (
        actual_pdf.next_value.fillna(-1).tolist()
        == by_key.value.shift(-1).fillna(-1).tolist()
    )


def test_large_group_is_distributed_across_partitions(spark, as_if_huge):
    totals_df = running_totals(
        spark.range(400_000).selectExpr("xxhash64(id) AS id"), [], ["id"], {"n": "1L"}
    )
    partition_maxima = (
        totals_df.selectExpr("spark_partition_id() AS task", "n_running")
        .groupBy("task")
        .max("n_running")
        .collect()
    )
    assert (
        len(partition_maxima) > 1 and max(row[1] for row in partition_maxima) == 400_000
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), min_size=1, max_size=40
    )
)
def test_quantiles_match_numpy(spark, at_any_size, values):
    counts_df = value_counts(
        from_records(spark, ({"x": value} for value in values), "x double"), ["x"]
    )
    actual_df = aggregate(
        rank_numeric_values(counts_df, [], "TRUE"),
        [],
        low=quantile(0.1),
        middle=median(),
        high=quantile(0.75),
    )
    assert list(actual_df.collect()[0]) == pytest.approx(
        np.quantile(values, [0.1, 0.5, 0.75]), abs=1e-6
    )
