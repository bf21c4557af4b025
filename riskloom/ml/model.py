"""A complete fraud model: preprocessing, boosted trees and training metadata."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sqltext import literal
from riskloom.ml.preparation import Preparation
from riskloom.ml.trees import LEAF, BoostedTrees
from riskloom.operators.frames import with_columns, from_records
from riskloom.operators.metrics import apply_threshold
from riskloom.operators.sampling import StratifiedSplit
from riskloom.schema import FEATURES, SCORE, VERSION
from riskloom.settings import Settings


@dataclass(frozen=True)
class FraudModel:
    """``results`` holds dataset sizes and validation metrics; ``history`` holds early stopping metrics per round.

    ``split`` is None for a model trained on the full dataset, and ``version`` is None until it is registered.
    """

    preparation: Preparation
    trees: BoostedTrees
    settings: Settings
    split: StratifiedSplit | None = None
    results: dict[str, Any] = field(default_factory=dict)
    history: dict[str, list[float]] = field(default_factory=dict)
    version: str | None = None

    def without_unused_features(self) -> "FraudModel":
        """Return an equivalent model that needs only the columns its splits depend on, so Spark prunes the rest."""
        feature_names = self.preparation.feature_names
        preparation = self.preparation.restricted_to(
            {feature_names[index] for index in self.trees.used_features}
        )
        retained_names = set(preparation.feature_names)
        retained_indices = (
            index for index, name in enumerate(feature_names) if name in retained_names
        )
        trees = self.trees.renumbered(
            {
                old_index: new_index
                for new_index, old_index in enumerate(retained_indices)
            }
        )
        return replace(self, preparation=preparation, trees=trees)

    def probabilities(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score raw rows and return ``keep_cols`` and ``fraud_probability``."""
        model = self.without_unused_features()
        assembled_df = model.preparation.assemble(
            self.preparation.rows_for(model.preparation, df), keep_cols
        )
        return assembled_df.withColumn(SCORE, model.trees.probability()).drop(FEATURES)

    def score(
        self, df: DataFrame, keep_cols: Sequence[str], threshold: float | None = None
    ) -> DataFrame:
        """Return ``probabilities`` with the ``is_fraud``, ``threshold`` and ``model_version`` columns added."""
        threshold = self.settings.decision.threshold if threshold is None else threshold
        predictions_df = apply_threshold(self.probabilities(df, keep_cols), threshold)
        return with_columns(
            predictions_df, **{VERSION: f"CAST({literal(self.version)} AS STRING)"}
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the split gain in descending order, breaking ties by name."""
        names = self.preparation.feature_names
        ranking = sorted(
            zip(names, self.trees.importances(len(names))),
            key=lambda pair: (-pair[1], pair[0]),
        )
        records = (
            {"feature": name, "importance": importance, "importance_rank": rank}
            for rank, (name, importance) in enumerate(ranking, 1)
        )
        return from_records(
            spark, records, "feature string, importance double, importance_rank int"
        )

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node of every tree, for auditing.

        Node ``k`` routes rows whose ``feature`` is at most ``split_value`` to node ``2k``, and the
        rest to ``2k + 1``. The log-odds of a row are ``base_margin`` plus the sum of its leaf values.
        """
        names = self.preparation.feature_names
        records = (
            {
                "boosting_round": boosting_round,
                "node_id": node_id,
                **(
                    {"leaf_value": value}
                    if feature == LEAF
                    else {"feature": names[feature], "split_value": threshold}
                ),
                "n_rows": n_rows,
                "sampled_features": (
                    [names[index] for index in tree.sampled] if node_id == 1 else None
                ),
                "base_margin": self.trees.base_margin,
            }
            for boosting_round, tree in enumerate(self.trees.trees, 1)
            for node_id, feature, threshold, value, n_rows in zip(
                tree.heap_numbers, tree.feature, tree.threshold, tree.value, tree.n_rows
            )
        )
        schema = """boosting_round int, node_id int, feature string, split_value double, leaf_value double,
                    n_rows bigint, sampled_features array<string>, base_margin double"""
        return from_records(spark, records, schema)
