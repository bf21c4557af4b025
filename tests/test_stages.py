"""Tests for the validation metrics computed after each boosting stage."""

import pytest

from riskloom.ml.boosting import boost_with_early_stopping
from riskloom.operators.metrics import measure, compute_metrics_by_stage
from riskloom.settings import BoostingSettings


@pytest.mark.parametrize("label", ["nullif(id % 3, 2)", "0", "1"])
def test_stage_metrics_match_metrics_on_exploded_scores(spark, at_any_size, label):
    staged_scores_expr = (
        "array(0.5D, id % 5 / 4D, pmod(xxhash64(id), 1000) / 1000D) AS staged"
    )
    scored_df = spark.range(300, numPartitions=3).selectExpr(
        f"int({label}) AS isfraud", staged_scores_expr
    )
    expected_df = measure(
        scored_df.selectExpr(
            "isfraud", "posexplode(staged) AS (stage, fraud_probability)"
        ),
        ["stage"],
    )
    assert [
        list(row) for row in sorted(compute_metrics_by_stage(scored_df, 300).collect())
    ] == [
        [None if value is None else pytest.approx(value, rel=1e-13) for value in row]
        for row in sorted(
            expected_df.select("stage", "average_precision", "log_loss").collect()
        )
    ]


def test_early_stopping_does_not_call_rank_scores(spark, monkeypatch):
    monkeypatch.setattr("riskloom.operators.metrics.rank_scores", None)
    df = spark.range(400).selectExpr(
        "id", "int(id % 10 = 9) AS isfraud", "array(id % 10D) AS features"
    )
    _, history = boost_with_early_stopping(
        df, 400, df, 400, BoostingSettings(n_estimators=2, max_depth=1)
    )
    assert history["average_precision"] == [1, 1]
