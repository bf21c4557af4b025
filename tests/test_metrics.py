import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import metrics, sketches, versions
from tests.support import collect_by_key


def make_scored_df(spark, labels, scores, group="a"):
    table = pa.table(
        {
            "isfraud": pa.array(labels).cast(pa.int32()),
            "fraud_probability": scores,
            "group": [group] * len(scores),
        }
    )
    return spark.createDataFrame(table)


@pytest.mark.parametrize(
    "labels, scores, expected",
    [
        ([0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9], (1, 1, 1)),
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], (3 / 4, 5 / 6, 2 / 3)),
        ([1, 0, 1, 0, 1, 0], [0.9, 0.5, 0.5, 0.5, 0.2, 0.1], (2 / 3, 0.7, 4 / 7)),
        ([0, 0, None], [0.1, 0.2, 0.9], (None, None, 0)),
        ([1, 1], [0.1, 0.2], (None, 1, 0)),
    ],
)
def test_metrics_match_known_values(spark, labels, scores, expected):
    actual = metrics.measure(make_scored_df(spark, labels, scores)).collect()[0]
    assert (actual.roc_auc, actual.average_precision, actual.f1) == pytest.approx(
        expected
    )


def test_ranking_metrics_match_their_definitions(spark, at_any_size):
    rng = np.random.default_rng(0)
    scores = rng.uniform(size=400).round(2)
    labels = rng.uniform(size=400) < scores**2
    actual = metrics.measure(make_scored_df(spark, labels, scores)).collect()[0]
    assert actual.roc_auc == pytest.approx(
        (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    )
    assert actual.average_precision == pytest.approx(
        np.mean([labels[scores >= score].mean() for score in scores[labels]])
    )


def test_approx_metrics_stay_within_tolerance_for_clustered_scores(spark):
    rng = np.random.default_rng(1)
    risk = rng.uniform(size=30_000)
    labels = rng.uniform(size=30_000) < risk**8
    distributions = {
        "spread": risk,
        "crowded": 0.5 + risk * 1e-9,
        "tiny": risk * 1e-30,
        "tied": risk.round(1),
    }
    scored_df = make_scored_df(spark, labels, distributions.pop("spread"), "spread")
    for name, scores in distributions.items():
        scored_df = scored_df.union(make_scored_df(spark, labels, scores, name))
    exact = collect_by_key(metrics.measure(scored_df, ["group"]), "group")
    estimated = collect_by_key(
        sketches.approx_ranking_metrics(scored_df, ["group"]), "group"
    )
    assert exact.keys() == estimated.keys()
    for name, row in estimated.items():
        assert row[1:] == pytest.approx(
            tuple(exact[name][column] for column in row.__fields__[1:]), abs=0.001
        )


def test_promotion_threshold_is_absolute_and_unrounded(spark):
    ap_pairs_df = spark.createDataFrame(
        [(0.645, 0.64), (0.105, 0.1), (0.9, None)],
        "current_ap double, previous_ap double",
    )
    assert [
        row.should_deploy
        for row in versions.with_promotion_decision(ap_pairs_df, 0.005).collect()
    ] == [True, False, False]


def test_latest_active_version_uses_numeric_order(spark):
    versions_df = spark.createDataFrame(
        [("9", "Production"), ("10", "None"), ("11", "Archived")],
        "model_version string, stage string",
    )
    assert versions.get_latest_active_version(versions_df).model_version == "10"
    with pytest.raises(LookupError):
        versions.get_latest_active_version(versions_df.filter("stage = 'Archived'"))
