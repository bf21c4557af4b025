"""Fitted regression trees and scoring for boosted tree ensembles."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.matrices import iter_columns, to_list_array
from riskloom.functions.sqltext import array, literal
from riskloom.schema import FEATURES

LEAF = -1
MAX_SQL_NODES = 700

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: ")


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel lists of node attributes in pre-order.

    A row goes to the left child (the next node) if its feature is at most the threshold, otherwise to ``right``.
    ``n_rows`` is the training row count per node, and ``sampled`` lists the features sampled for this tree.
    """

    feature: list[int]
    threshold: list[float]
    right: list[int]
    value: list[float]
    gain: list[float]
    n_rows: list[int]
    sampled: list[int]

    @property
    def leaves(self) -> list[int]:
        """Leaf node indices from left to right, matching MLlib's leaf order."""
        return [node for node, feature in enumerate(self.feature) if feature == LEAF]

    @property
    def heap_numbers(self) -> list[int]:
        """Heap index of each node: the root is 1 and the children of ``k`` are ``2k`` and ``2k + 1``."""
        indices = [1] * len(self.feature)
        for node, feature in enumerate(self.feature):
            if feature != LEAF:
                indices[node + 1], indices[self.right[node]] = (
                    2 * indices[node],
                    2 * indices[node] + 1,
                )
        return indices

    def sql(self, node: int = 0) -> str:
        if self.feature[node] == LEAF:
            return literal(self.value[node])
        split_condition = (
            f"{FEATURES}[{self.feature[node]}] <= {literal(self.threshold[node])}"
        )
        return (
            f"if({split_condition}, {self.sql(node + 1)}, {self.sql(self.right[node])})"
        )

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        values = np.array(self.value)
        rows_by_node = {0: np.arange(len(matrix))}
        predictions = np.empty(len(matrix), values.dtype)
        for node, (feature, threshold, right) in enumerate(
            zip(self.feature, self.threshold, self.right)
        ):
            row_indices = rows_by_node.pop(node)
            if feature == LEAF:
                predictions[row_indices] = values[node]
            else:
                left_mask = matrix[:, feature][row_indices] <= threshold
                rows_by_node[node + 1], rows_by_node[right] = row_indices.compress(
                    left_mask
                ), row_indices.compress(~left_mask)
        return predictions


def _traverse_preorder(
    splits: Mapping[int, tuple[int, float]], node: int = 1
) -> list[tuple[int, float]]:
    if node not in splits:
        return [(LEAF, 0.0)]
    return [
        splits[node],
        *_traverse_preorder(splits, 2 * node),
        *_traverse_preorder(splits, 2 * node + 1),
    ]


def read_splits(
    model: Mapping[int, tuple[int, float]] | DecisionTreeRegressionModel,
    sampled_features: list[int],
) -> Tree:
    """Build a ``Tree`` from splits fitted on ``sampled_features``, with values, gains and row counts set to 0.

    ``model`` maps each internal node's heap index to its feature and threshold. It may also be an
    MLlib tree, which is parsed from ``toDebugString`` because no other public API exposes its splits.
    """
    if isinstance(model, Mapping):
        nodes = _traverse_preorder(model)
    else:
        matches = _NODE_PATTERN.findall(model.toDebugString)
        nodes = [
            (sampled_features[int(index)] if index else LEAF, float(threshold or 0))
            for index, threshold in matches
        ]
        if len(nodes) != model.numNodes:
            raise RuntimeError("could not read the tree that MLlib grew")
    feature, threshold = map(list, zip(*nodes))
    right, parent_stack = [0] * len(nodes), []
    for node, index in enumerate(feature):
        if index != LEAF:
            parent_stack.append(node)
        elif parent_stack:
            right[parent_stack.pop()] = node + 1
    zeros = [0] * len(nodes)
    return Tree(feature, threshold, right, zeros, zeros, zeros, sampled_features)


def _margin_to_probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts the log-odds of fraud as ``base_margin`` plus one leaf value per tree."""

    base_margin: float
    trees: Sequence[Tree]

    def first(self, n_trees: int) -> "BoostedTrees":
        return BoostedTrees(self.base_margin, self.trees[:n_trees])

    @property
    def used_features(self) -> set[int]:
        return {feature for tree in self.trees for feature in tree.feature} - {LEAF}

    def renumbered(self, index_map: Mapping[int, int]) -> "BoostedTrees":
        """Return a copy for scoring a feature subset, with feature indices remapped by ``index_map``."""

        def remap_features(tree: Tree) -> Tree:
            features = [
                LEAF if feature == LEAF else index_map[feature]
                for feature in tree.feature
            ]
            return replace(
                tree,
                feature=features,
                sampled=[
                    index_map[index] for index in tree.sampled if index in index_map
                ],
            )

        return BoostedTrees(self.base_margin, list(map(remap_features, self.trees)))

    def _margins(self, n_stages: int, packed: bool) -> Column:
        """Return an array column with the log-odds after each of the last ``n_stages`` trees.

        Small models compile to a SQL expression. Large models would take Catalyst too long to analyse,
        so they use an Arrow UDF, as does any model scoring ``packed`` features.
        Both paths sum the same values in the same order.
        """
        prefix_trees, staged_trees = self.trees[:-n_stages], self.trees[-n_stages:]
        if (
            not packed
            and sum(len(tree.feature) for tree in self.trees) <= MAX_SQL_NODES
        ):
            terms = array(
                [literal(self.base_margin), *(tree.sql() for tree in prefix_trees)]
            )
            initial_margin = f"aggregate({terms}, 0D, (a, b) -> a + b)"
            merge_expr = (
                "(sums, step) -> array_append(sums, element_at(sums, -1) + step)"
            )
            margins = f"aggregate({array(tree.sql() for tree in staged_trees)}, array({initial_margin}), {merge_expr})"
            return F.expr(f"slice({margins}, 2, {n_stages})")

        used_features = sorted(self.used_features)
        remapped_trees = self.renumbered(
            {feature: index for index, feature in enumerate(used_features)}
        ).trees
        base_margin, prefix_trees, staged_trees = (
            self.base_margin,
            remapped_trees[:-n_stages],
            remapped_trees[-n_stages:],
        )

        @F.arrow_udf("array<double>")
        def tree_margins(features: pa.Array) -> pa.Array:
            matrix = (
                np.array(list(iter_columns(features, used_features)))
                .reshape(len(used_features), len(features))
                .T
            )
            initial_margin = sum(
                (tree.predict(matrix) for tree in prefix_trees),
                np.full(len(matrix), base_margin),
            )
            margins = np.column_stack(
                [initial_margin, *(tree.predict(matrix) for tree in staged_trees)]
            ).cumsum(axis=1)
            return to_list_array(margins[:, 1:])

        return tree_margins(FEATURES)

    def margin(self, packed: bool = False) -> Column:
        """Return the log-odds of fraud, computed from the ``features`` column."""
        return self._margins(1, packed)[0] if self.trees else F.lit(self.base_margin)

    def probability(self, packed: bool = False) -> Column:
        return _margin_to_probability(self.margin(packed))

    def staged_probabilities(self, n_stages: int, packed: bool = False) -> Column:
        """Return an array column with the probability after each of the last ``n_stages`` trees."""
        return F.transform(self._margins(n_stages, packed), _margin_to_probability)

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's fraction of the total split gain, or all zeros if no tree has a split."""
        gains = np.zeros(n_features)
        for tree in self.trees:
            np.add.at(gains, tree.feature, tree.gain)
        return (gains / (gains.sum() or 1)).tolist()

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, record: dict[str, Any]) -> "BoostedTrees":
        return cls(record["base_margin"], [Tree(**tree) for tree in record["trees"]])
