import gc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor

from riskloom.functions.draws import random_uniform, random_uniform_array
from riskloom.ml import histograms
from riskloom.ml.binning import Bins
from riskloom.ml.boosting import (
    best_rounds,
    boost,
    boost_with_early_stopping_per_metric,
    boost_with_early_stopping,
)
from riskloom.ml.histograms import aggregate_blocks, mark_last
from riskloom.ml.trees import LEAF, read_splits
from riskloom.operators.metrics import measure
from riskloom.settings import BoostingSettings
from tests.support import physical_plan


def sample(spark, seed, n_rows=1200):
    """Generate data where fraud is likely if the first two features are high. The third is noise, the last constant."""
    rng = np.random.default_rng(seed)
    features = np.column_stack([rng.uniform(size=(n_rows, 3)), np.ones(n_rows)])
    features[:2, 2] = [np.inf, -np.inf]
    labels = rng.uniform(size=n_rows) < np.where(
        (features[:, :2] > 0.7).all(axis=1), 0.8, 0.01
    )
    return (
        features,
        labels,
        spark.createDataFrame(
            pa.table({"isfraud": labels.astype("int32"), "features": features.tolist()})
        ),
    )


def test_read_splits_matches_mllib_leaf_assignments(spark):
    features, _, df = sample(spark, 0)
    df = df.where("abs(features[2]) <= 1").withColumn(
        "vector", array_to_vector("features")
    )
    mllib_model = DecisionTreeRegressor(
        featuresCol="vector", labelCol="isfraud", leafCol="leaf"
    ).fit(df)
    rows = mllib_model.transform(df).collect()
    tree = read_splits(mllib_model, [0, 1, 2, 3])
    leaf_ids = replace(tree, value=list(range(len(tree.feature)))).predict(
        np.array([row.features for row in rows])
    )
    assert leaf_ids.tolist() == [tree.leaves[int(row.leaf)] for row in rows]


def test_default_boosting_takes_newton_steps_on_residuals(spark):
    features, labels, df = sample(spark, 1)
    settings = BoostingSettings(n_estimators=12)
    model = boost(df, len(features), settings)
    weights = np.where(labels, 10.0, 1.0)
    margin = np.full(
        len(features), np.log(weights[labels].sum() / weights[~labels].sum())
    )
    assert (
        len(model.trees) == 12
        and len({tuple(tree.sampled) for tree in model.trees}) > 1
    )
    for tree in model.trees:
        p, steps = 1 / (1 + np.exp(-margin)), tree.predict(features)
        leaf_ids = replace(tree, value=range(len(tree.value))).predict(features)
        for leaf_id, step in set(zip(leaf_ids, steps)):
            residual, hessian = (
                (weights * term)[leaf_ids == leaf_id].sum()
                for term in (labels - p, p * (1 - p))
            )
            assert step == pytest.approx(
                0.05 * np.sign(residual) * max(abs(residual) - 0.1, 0) / (hessian + 1),
                1e-5,
            )
            assert hessian >= settings.min_leaf_weight
        assert (
            len(tree.sampled) == 3
            and {*tree.feature} <= {*tree.sampled, LEAF}
            and tree.n_rows[0] == len(features)
        )
        margin += steps
    assert df.select(model.probability()).toPandas().iloc[
        :, 0
    ].tolist() == pytest.approx(1 / (1 + np.exp(-margin)))


def test_each_stump_uses_best_split_for_current_gradients(spark):
    features, labels, df = sample(spark, 8)
    settings = BoostingSettings(
        n_estimators=4, max_depth=1, learning_rate=0.5, subsample=1, colsample=1
    )
    model = boost(df, len(features), settings)
    cuts = Bins.fit(df, settings.max_bins).cuts
    weights = np.where(labels, 10.0, 1.0)
    margin = np.full(len(features), model.base_margin)
    for tree in model.trees:
        p = 1 / (1 + np.exp(-margin))
        split_scores = {
            (feature, cut): sum(
                (weights * (labels - p))[mask].sum() ** 2
                / (weights * p * (1 - p))[mask].sum()
                for mask in (features[:, feature] <= cut, features[:, feature] > cut)
            )
            for feature in range(4)
            for cut in cuts[feature]
        }
        assert (tree.feature[0], tree.threshold[0]) == max(
            split_scores, key=split_scores.get
        )
        margin += tree.predict(features)


def test_sql_and_arrow_scoring_agree_exactly(spark, monkeypatch):
    features, _, df = sample(spark, 6)
    model = boost(df, len(features), BoostingSettings(n_estimators=6, max_depth=3))

    def compute_scores():
        return df.select(
            model.probability().alias("last"),
            model.staged_probabilities(4).alias("staged"),
        )

    sql_scores_df = compute_scores()
    monkeypatch.setattr("riskloom.ml.trees.MAX_SQL_NODES", 0)
    assert "Python" not in physical_plan(
        sql_scores_df
    ) and "ArrowEvalPython" in physical_plan(compute_scores())
    assert sql_scores_df.collect() == compute_scores().collect()


def test_seed_determines_model_regardless_of_row_order_and_parallelism(
    spark, monkeypatch
):
    features, _, df = sample(spark, 2, n_rows=16_000)
    settings = BoostingSettings(n_estimators=3, learning_rate=0.25)
    four_task_model = boost(df, len(features), settings)
    monkeypatch.setattr("riskloom.ml.boosting._MAX_PARTITION_ROWS", 1)
    assert boost(df.repartition(7), len(features), settings) == four_task_model
    assert boost(df.coalesce(1), len(features), settings) == four_task_model
    assert boost(
        df, len(features), replace(settings, seed=1, n_estimators=1)
    ) != four_task_model.first(1)


def test_training_recovers_from_cache_eviction(spark, monkeypatch):
    def clear_cache_and_read_splits(*args):
        spark.catalog.clearCache()
        return read_splits(*args)

    features, _, df = sample(spark, 7, n_rows=3000)
    settings = BoostingSettings(n_estimators=4, max_depth=2, learning_rate=0.25)
    baseline_model = boost(df, len(features), settings)
    monkeypatch.setattr("riskloom.ml.boosting.read_splits", clear_cache_and_read_splits)
    assert boost(df, len(features), settings) == baseline_model


def test_early_stopping_on_validation_average_precision(spark):
    (_, _, train_df), (_, labels, val_df) = sample(spark, 3), sample(spark, 4)
    settings = BoostingSettings(max_depth=3, learning_rate=0.1, patience=6)
    model, curves = boost_with_early_stopping(
        train_df, len(labels), val_df, len(labels), settings
    )
    history = curves["average_precision"]

    def average_precision(ensemble):
        return (
            measure(val_df.withColumn("fraud_probability", ensemble.probability()))
            .collect()[0]
            .average_precision
        )

    assert len(model.trees) == np.argmax(history) + 1 == len(history) - 6
    assert (
        average_precision(model) == pytest.approx(max(history))
        and max(history) > 6 * labels.mean()
    )
    assert average_precision(model.first(1)) == pytest.approx(history[0])
    importances = model.importances(4)
    assert (
        sum(importances) == pytest.approx(1)
        and sum(importances[:2]) > 0.9
        and importances[3] == 0
    )


def test_early_stopping_on_validation_log_loss(spark):
    (_, _, train_df), (features, labels, val_df) = sample(spark, 3), sample(spark, 4)
    settings = BoostingSettings(
        max_depth=2,
        learning_rate=1.0,
        fraud_weight=1,
        patience=2,
        stopping_metric="log_loss",
    )
    model, curves = boost_with_early_stopping(
        train_df, len(labels), val_df, len(labels), settings
    )
    margin = model.base_margin + sum(tree.predict(features) for tree in model.trees)
    assert (
        len(model.trees)
        == np.argmin(curves["log_loss"]) + 1
        == len(curves["log_loss"]) - 2
    )
    assert min(curves["log_loss"]) == pytest.approx(
        np.logaddexp(0, np.where(labels, -margin, margin)).mean()
    )
    with pytest.raises(ValueError, match="stopping_metric"):
        BoostingSettings(stopping_metric="accuracy")


def test_tied_score_is_not_an_improvement():
    history = dict.fromkeys(
        ["average_precision", "log_loss"], [0.2, 0.3, 0.3, 0.1, 0.4]
    )
    assert best_rounds(history, "average_precision") == [1, 2, 2, 2, 5]
    assert best_rounds(history, "log_loss") == [1, 1, 1, 4, 4]


def test_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="both fraud and legit"):
        boost(sample(spark, 5)[2].where("isfraud = 0"), 1000, BoostingSettings())


def test_each_extra_tree_runs_at_most_one_job_per_level_plus_one_for_leaves(spark):
    features, _, df = sample(spark, 9)
    sc = spark.sparkContext

    def count_jobs(n_trees):
        sc.setLocalProperty("spark.jobGroup.id", f"boost {n_trees}")
        try:
            boost(
                df, len(features), BoostingSettings(n_estimators=n_trees, max_depth=3)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(f"boost {n_trees}"))

    assert 0 < count_jobs(3) - count_jobs(1) <= 2 * 4


def test_deep_tree_splits_match_mllib(spark, monkeypatch):
    rng = np.random.default_rng(10)
    features = rng.integers(0, 9, size=(1900, 60)).astype(float)
    labels = rng.uniform(size=1900) < features[:, 0] * features[:, 45] / 64
    df = spark.createDataFrame(
        pa.table({"isfraud": labels.astype("int32"), "features": features.tolist()})
    ).coalesce(1)
    monkeypatch.setattr("riskloom.ml.histograms._MAX_CELLS", 2 * 60 * 9)
    monkeypatch.setattr("riskloom.ml.histograms._MAX_RESULTS_AT_ONCE", 0)
    settings = BoostingSettings(
        n_estimators=1, max_depth=4, subsample=1, colsample=1, fraud_weight=1
    )
    (tree,) = boost(df, len(features), settings).trees
    min_frac = settings.min_leaf_weight / (len(labels) * labels.var())
    regressor = DecisionTreeRegressor(
        labelCol="isfraud",
        leafCol="leaf",
        maxDepth=4,
        minWeightFractionPerNode=min_frac,
    )
    expected = read_splits(
        regressor.fit(df.withColumn("features", array_to_vector("features"))),
        tree.sampled,
    )
    assert (tree.feature, tree.threshold, tree.right) == (
        expected.feature,
        expected.threshold,
        expected.right,
    )


def test_gradients_are_recomputed_after_eviction_and_unpersisted_after_training(
    spark, monkeypatch
):
    def get_cached_rdds():
        return dict(spark.sparkContext._jsc.getPersistentRDDs())

    def evict_gradients_and_read_splits(*args):
        evicted.extend(
            rdd.unpersist(True)
            for rdd_id, rdd in get_cached_rdds().items()
            if rdd_id not in initial_ids
        )
        return read_splits(*args)

    (features, _, df), initial_ids, evicted = (
        sample(spark, 7, n_rows=3000),
        set(get_cached_rdds()),
        [],
    )
    settings = BoostingSettings(n_estimators=5, max_depth=2, learning_rate=0.25)
    baseline_model = boost(df, len(features), settings)
    assert set(get_cached_rdds()) <= initial_ids
    monkeypatch.setattr(
        "riskloom.ml.boosting.read_splits", evict_gradients_and_read_splits
    )
    monkeypatch.setattr("riskloom.ml.boosting._TREES_PER_LINEAGE", 3)
    assert boost(df, len(features), settings) == baseline_model and len(evicted) == 5


def test_random_uniform_array_matches_sql(spark):
    draws = (
        spark.range(500)
        .selectExpr(
            "xxhash64(id) AS key",
            f"{random_uniform(-7, 'tree:3', 'key')} AS draw",
            "xxhash64(-7L, 'tree:3') AS prefix",
        )
        .toPandas()
    )
    assert (
        random_uniform_array(int(draws.prefix[0]), draws.key.to_numpy()).tolist()
        == draws.draw.tolist()
    )


def test_early_stopping_reuses_trees_across_metrics(spark, monkeypatch):
    inputs = sample(spark, 3)[2], 1200, sample(spark, 4)[2], 1200
    settings = BoostingSettings(
        n_estimators=9, max_depth=2, learning_rate=0.5, patience=2
    )
    metrics = ["log_loss", "average_precision"]
    calls = []
    expected = {
        metric: boost_with_early_stopping(
            *inputs, replace(settings, stopping_metric=metric)
        )
        for metric in metrics
    }
    monkeypatch.setattr(
        "riskloom.ml.boosting.read_splits",
        lambda *args: calls.append(args) or read_splits(*args),
    )
    assert boost_with_early_stopping_per_metric(*inputs, settings, metrics) == expected
    assert len(calls) == max(
        len(history["log_loss"]) for _, history in expected.values()
    )


def test_gradients_are_cached_without_compression(spark, monkeypatch):
    def record_levels_and_read_splits(*args):
        levels.extend(
            rdd.getStorageLevel()
            for rdd_id, rdd in dict(get_cached_rdds()).items()
            if rdd_id not in initial_ids
        )
        return read_splits(*args)

    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_ids, levels = set(get_cached_rdds()), []
    monkeypatch.setattr(
        "riskloom.ml.boosting.read_splits", record_levels_and_read_splits
    )
    boost(sample(spark, 7)[2], 1200, BoostingSettings(n_estimators=1, max_depth=1))
    assert [level.deserialized() for level in levels] == [True]


@pytest.mark.parametrize("n_partitions", [1, 2, 8])
def test_each_block_is_aggregated_exactly_once(spark, n_partitions):
    blocks = spark.sparkContext.parallelize(
        [{"value": 10**power} for power in range(5)], n_partitions
    )
    total = aggregate_blocks(
        blocks.mapPartitions(mark_last),
        (1,),
        lambda acc, block: np.add(acc, block["value"], out=acc),
    )
    assert total.tolist() == [11111]


def test_root_histogram_skips_sampled_row_lookup(spark, monkeypatch):
    features, _, df = sample(spark, 14)
    settings = BoostingSettings(n_estimators=2, max_depth=1, subsample=0.5)
    with monkeypatch.context() as patch:
        patch.setattr(
            histograms,
            "_root_histogram",
            lambda blocks, n: histograms._histograms(blocks, {}, [1], n)[0],
        )
        model_with_lookup = boost(df, len(features), settings)
    monkeypatch.setattr(histograms, "_members_among", None)
    monkeypatch.setattr(histograms, "_MEMBERS_IN_CACHE", 37)
    assert boost(df, len(features), settings) == model_with_lookup


def test_aggregation_workers_exclude_modules_from_garbage_collection(spark):
    def count_tracked_modules(acc, _):
        acc += any(obj is vars(np) for obj in gc.get_objects())

    blocks = spark.sparkContext.parallelize([{}] * 4, 4).mapPartitions(mark_last)
    assert aggregate_blocks(blocks, (1,), count_tracked_modules).tolist() == [0]


def test_histogram_is_built_for_child_with_fewer_rows_despite_higher_weight(
    spark, monkeypatch
):
    node_ids, original_fn = [], histograms._histograms
    monkeypatch.setattr(
        histograms,
        "_histograms",
        lambda *args: node_ids.extend(args[2]) or original_fn(*args),
    )
    df = spark.range(1000).selectExpr(
        "id", "int(id % 5 = 4) AS isfraud", "array(id % 5D) AS features"
    )
    boost(df, 1000, BoostingSettings(n_estimators=1, max_depth=2, subsample=1))
    assert node_ids == [3]
