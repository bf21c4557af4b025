"""Second-order gradient boosting with early stopping.

MLlib's ``GBTClassifier`` cannot stop on average precision or sample features per tree, and its tree
learner re-bins all rows for every tree. Here rows are binned once, and each tree level takes one
aggregation. A regression tree fitted to ``residual / hessian`` with weights ``hessian`` chooses the
Newton boosting splits (Friedman, Hastie and Tibshirani, 2000); one more aggregation then sets the
regularized leaf values (Chen and Guestrin, 2016). Each tree fits the residuals of the ensemble so far.

A given seed produces the same model on any cluster: rows are sampled by a hash of their key, split
candidates are computed once, and gradients are quantized to binary fractions so that their sums are
order-independent.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from riskloom.functions.draws import random_uniform, random_uniform_array
from riskloom.functions.matrices import PACKED_TYPE
from riskloom.functions.sqltext import literal, names
from riskloom.ml.binning import Bins
from riskloom.ml.histograms import (
    Block,
    Routes,
    aggregate_blocks,
    grow_splits,
    mark_last,
    rows_by_leaf,
)
from riskloom.ml.trees import LEAF, BoostedTrees, Tree, read_splits
from riskloom.operators.metrics import compute_metrics_by_stage
from riskloom.runtime import checkpoint_with_metrics
from riskloom.schema import FEATURES, LABEL
from riskloom.settings import STOPPING_METRICS, BoostingSettings

_log = logging.getLogger(__name__)

type History = dict[str, list[float]]

# A tree in the form applied to blocks: its routes and leaf values.
type Step = tuple[Routes, dict[int, float]]

_BLOCK_DTYPES = {
    "key": "int64",
    "is_fraud": "bool",
    "members": "uint16",
    "starts": "int64",
}
_ROWS_FOR_BINS = 10_000
_MAX_BLOCK_ROWS = 2**16
_TREES_PER_LINEAGE = 25
_MIN_PARTITION_ROWS = 1_000
_MAX_PARTITION_ROWS = 1_000_000

# Blocks reach the JVM already serialized. A serialized storage level would decompress them again for every tree level.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def best_rounds(history: History, metric: str) -> list[int]:
    """Return, for each round, the smallest tree count that achieved the best ``metric`` value so far."""
    scores = [STOPPING_METRICS[metric] * value for value in history[metric]]
    best: list[int] = []
    for n_trees, score in enumerate(scores, 1):
        best.append(n_trees if not best or score > scores[best[-1] - 1] else best[-1])
    return best


def _row_key(df: DataFrame) -> str:
    return f"xxhash64({names([name for name in df.columns if name not in (LABEL, FEATURES)] or [FEATURES])})"


def bin_sample(df: DataFrame, n_rows: int, settings: BoostingSettings) -> DataFrame:
    """Sample about 10,000 of ``n_rows`` rows for fitting bins, hashing only the ID columns if there are any."""
    fraction = _ROWS_FOR_BINS / max(n_rows, 1)
    return df.filter(
        f"{random_uniform(settings.seed, 'bins', _row_key(df))} < {literal(fraction)}"
    )


@dataclass(frozen=True)
class _BinnedDataset:
    """The single checkpointed copy of the binned training data, with its class counts."""

    bins: Bins
    stored: DataFrame
    fraud: int
    legit: int

    def blocks(self, base_margin: float) -> RDD:
        def unpack_block(row: Row) -> Block:
            block = {
                name: np.frombuffer(row[name], dtype)
                for name, dtype in _BLOCK_DTYPES.items()
            }
            return block | {"margin": np.full(len(block["key"]), base_margin)}

        return self.stored.rdd.map(unpack_block).mapPartitions(mark_last)


def _bin_rows(
    df: DataFrame, n_rows: int, settings: BoostingSettings, bins: Bins | None = None
) -> _BinnedDataset:
    bins = bins or Bins.fit(bin_sample(df, n_rows, settings), settings.max_bins)
    df = df.selectExpr(f"{_row_key(df)} AS key", LABEL, FEATURES)

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_BLOCK_ROWS):
                chunk = batch.slice(start, _MAX_BLOCK_ROWS)
                label = chunk[LABEL].to_numpy()
                arrays = (
                    chunk["key"].to_numpy(),
                    label == 1,
                    *bins.members(chunk[FEATURES]),
                )
                packed = {
                    name: [values.tobytes()]
                    for name, values in zip(_BLOCK_DTYPES, arrays)
                }
                yield pa.record_batch(
                    packed
                    | {"fraud": [(label == 1).sum()], "legit": [(label == 0).sum()]}
                )

    blocks_df = df.mapInArrow(
        pack_blocks,
        "".join(f"{name} binary, " for name in _BLOCK_DTYPES)
        + "fraud bigint, legit bigint",
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if n_rows < parallelism * _MAX_PARTITION_ROWS:
        n_partitions = max(1, min(parallelism, n_rows // _MIN_PARTITION_ROWS))
        # Tasks have few blocks, so each assigns them round-robin from a different offset to avoid idle cores.
        partition_expr = f"CAST((spark_partition_id() + monotonically_increasing_id() % {2**33}) % {n_partitions} AS INT) AS turn"
        blocks_df = blocks_df.selectExpr("*", partition_expr).repartitionById(
            n_partitions, "turn"
        )
    checkpointed_df, class_counts = checkpoint_with_metrics(
        blocks_df, fraud="sum(fraud)", legit="sum(legit)"
    )
    if not class_counts["fraud"] or not class_counts["legit"]:
        raise ValueError("training needs both fraud and legit rows")
    return _BinnedDataset(bins, checkpointed_df, **class_counts)


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2**bits) / 2**bits


def _with_gradients(
    blocks: RDD, steps: Sequence[Step], sampling_seed: int, settings: BoostingSettings
) -> RDD:
    """Add ``steps`` to each block's margin, recompute the gradients and resample the rows.

    The Newton step and its weight are quantized coarsely because the tree also sums ``curvature * newton_step ** 2``.
    """
    fraud_weight = settings.fraud_weight
    subsample = settings.subsample

    def compute_gradients(block: Block) -> Block:
        margin = block["margin"].copy()
        label = block["is_fraud"]
        for routes, leaf_values in steps:
            for leaf, row_indices in rows_by_leaf(block, routes).items():
                margin[row_indices] += leaf_values[leaf]
        weight = np.where(label, fraud_weight, 1.0)
        p = 1 / (1 + np.exp(-margin.clip(-20, 20)))
        residual = _quantize(weight * (label - p), 30)
        hessian = _quantize(weight * p * (1 - p), 30)
        curvature = _quantize(hessian.clip(2**-14), 14)
        newton_step = _quantize(residual / curvature, 8)
        return block | {
            "margin": margin,
            "gradients": np.stack([residual, hessian]),
            "moments": np.stack(
                [
                    curvature,
                    curvature * newton_step,
                    curvature * newton_step * newton_step,
                ]
            ),
            "is_drawn": random_uniform_array(sampling_seed, block["key"]) < subsample,
        }

    return blocks.map(compute_gradients)


def _accumulate_leaf_sums(
    routes: Routes, leaves: list[int], sums: np.ndarray, block: Block
) -> None:
    leaf_rows = rows_by_leaf(block, routes)
    sums += [
        [*block["gradients"].take(leaf_rows[leaf], 1).sum(1), len(leaf_rows[leaf])]
        for leaf in leaves
    ]


def _compute_leaf_sums(blocks: RDD, routes: Routes, leaves: list[int]) -> np.ndarray:
    """Compute each leaf's residual sum, hessian sum and row count over all rows, including unsampled ones."""
    return aggregate_blocks(
        blocks, (len(leaves), 3), partial(_accumulate_leaf_sums, routes, leaves)
    )


def _with_leaf_values(
    tree: Tree, leaf_sums: np.ndarray, settings: BoostingSettings
) -> Tree:
    """Set leaf values, split gains and row counts from each leaf's residual sum, hessian sum and row count."""
    sums = np.zeros((len(tree.feature), 3))
    sums[tree.leaves] = leaf_sums
    split_nodes = [node for node, feature in enumerate(tree.feature) if feature != LEAF]
    for node in reversed(split_nodes):
        sums[node] = sums[node + 1] + sums[tree.right[node]]

    residual = np.sign(sums[:, 0]) * np.maximum(np.abs(sums[:, 0]) - settings.l1, 0)
    newton_step = residual / np.maximum(sums[:, 1] + settings.l2, 1e-12)
    scores = residual * newton_step
    gain = np.zeros(len(scores))
    gain[split_nodes] = [
        max(0, scores[node + 1] + scores[tree.right[node]] - scores[node])
        for node in split_nodes
    ]
    values = (settings.learning_rate * newton_step).tolist()
    return replace(
        tree, value=values, gain=gain.tolist(), n_rows=sums[:, 2].astype(int).tolist()
    )


def _grow_tree(
    blocks: RDD, bins: Bins, tree_index: int, settings: BoostingSettings
) -> tuple[Tree, Step]:
    """Grow one tree on its own sample of rows and features, then compute its leaf values from all rows."""
    shuffled_features = np.random.default_rng(
        [abs(settings.seed), tree_index]
    ).permutation(len(bins.cuts))
    sampled_features = sorted(
        shuffled_features[: max(1, int(settings.colsample * len(bins.cuts)))].tolist()
    )
    splits, routes = grow_splits(
        blocks, bins, sampled_features, settings.max_depth, settings.min_leaf_weight
    )
    tree = read_splits(splits, sampled_features)
    leaves = [node for node in tree.heap_numbers if node not in splits]
    tree = _with_leaf_values(tree, _compute_leaf_sums(blocks, routes, leaves), settings)
    return tree, (
        routes,
        {leaf: tree.value[node] for leaf, node in zip(leaves, tree.leaves)},
    )


def _iter_boosting_rounds(
    dataset: _BinnedDataset, settings: BoostingSettings
) -> Iterator[BoostedTrees]:
    """Lazily yield the model after each boosting round.

    Each round's gradients are cached and derived from the previous round's, but are periodically recomputed
    from the checkpointed bins and the trees. This keeps the lineage short for recovery after executor loss.
    """
    base_margin = math.log(settings.fraud_weight * dataset.fraud / dataset.legit)
    base_blocks = dataset.blocks(base_margin)
    tree_indices_df = dataset.stored.sparkSession.range(
        settings.n_estimators, numPartitions=1
    )
    tree_seeds = tree_indices_df.selectExpr(
        "id", f"xxhash64({literal(settings.seed)}, concat('tree:', id))"
    ).collect()
    steps: list[Step] = []
    trees: list[Tree] = []
    cached_rdds: list[RDD] = []
    try:
        for tree_index, sampling_seed in tree_seeds:
            source_rdd, pending_steps = (
                (cached_rdds[-1], steps[-1:])
                if tree_index % _TREES_PER_LINEAGE
                else (base_blocks, steps)
            )
            cached_rdds.append(
                _with_gradients(
                    source_rdd, pending_steps, sampling_seed, settings
                ).persist(_CACHE_LEVEL)
            )
            tree, step = _grow_tree(cached_rdds[-1], dataset.bins, tree_index, settings)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            trees, steps = [*trees, tree], [*steps, step]
            if len(trees) % 10 == 0:
                _log.info(
                    "grew %d of at most %d trees", len(trees), settings.n_estimators
                )
            yield BoostedTrees(base_margin, trees)
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()


def _evaluate_latest_stages(
    model: BoostedTrees, n_stages: int, validation_df: DataFrame, n_validation_rows: int
) -> History:
    is_packed = dict(validation_df.dtypes)[FEATURES] == PACKED_TYPE
    predictions_df = validation_df.select(
        LABEL, model.staged_probabilities(n_stages, is_packed).alias("staged")
    )
    stage_metrics = sorted(
        compute_metrics_by_stage(predictions_df, n_validation_rows).collect()
    )
    if not stage_metrics or stage_metrics[0].average_precision is None:
        raise ValueError("early stopping needs fraud among the held-out rows")
    return {
        metric: [row[metric] for row in stage_metrics] for metric in STOPPING_METRICS
    }


def boost(
    train_df: DataFrame,
    n_rows: int,
    settings: BoostingSettings,
    bins: Bins | None = None,
) -> BoostedTrees:
    """Fit all ``n_estimators`` trees on ``n_rows`` rows containing a label, ``features`` and optional ID columns.

    If ``bins`` is omitted, it is fitted on ``bin_sample``, which takes an extra pass over the data.
    """
    return boost_each(train_df, n_rows, [settings], bins)[0]


def boost_each(
    train_df: DataFrame,
    n_rows: int,
    run_settings: Sequence[BoostingSettings],
    bins: Bins | None = None,
) -> list[BoostedTrees]:
    """Fit one model per ``run_settings`` entry, like ``boost``, binning once with ``bins`` or the first entry."""
    dataset = _bin_rows(train_df, n_rows, run_settings[0], bins)
    return [
        list(_iter_boosting_rounds(dataset, settings))[-1] for settings in run_settings
    ]


def boost_with_early_stopping(
    train_df: DataFrame,
    n_rows: int,
    validation_df: DataFrame,
    n_validation_rows: int,
    settings: BoostingSettings,
) -> tuple[BoostedTrees, History]:
    """Boost until ``stopping_metric`` on the validation set has not improved for ``patience`` rounds.

    Returns the model truncated to its best round, and both metrics for every round up to the stop.
    """
    metric = settings.stopping_metric
    return boost_with_early_stopping_per_metric(
        train_df, n_rows, validation_df, n_validation_rows, settings, [metric]
    )[metric]


def boost_with_early_stopping_per_metric(
    train_df: DataFrame,
    n_rows: int,
    validation_df: DataFrame,
    n_validation_rows: int,
    settings: BoostingSettings,
    metrics: Iterable[str],
) -> dict[str, tuple[BoostedTrees, History]]:
    """Return the ``boost_with_early_stopping`` result per metric. Trees are metric-independent, so are grown once."""
    best_round = dict.fromkeys(metrics, 1)
    results = {}
    history: History = {name: [] for name in STOPPING_METRICS}

    def get_stopping_round(metric: str) -> int:
        return min(best_round[metric] + settings.patience, settings.n_estimators)

    with closing(
        _iter_boosting_rounds(_bin_rows(train_df, n_rows, settings), settings)
    ) as models:
        n_trees = 0
        while active_metrics := [
            metric for metric in best_round if metric not in results
        ]:
            # Defer evaluation until the first round at which early stopping could trigger.
            n_new_trees = min(map(get_stopping_round, active_metrics)) - n_trees
            *_, model = islice(models, n_new_trees)
            n_trees, new_history = len(model.trees), _evaluate_latest_stages(
                model, n_new_trees, validation_df, n_validation_rows
            )
            history = {name: history[name] + new_history[name] for name in history}
            for metric in active_metrics:
                values, best_round[metric] = (
                    history[metric],
                    best_rounds(history, metric)[-1],
                )
                _log.info(
                    "held-out %s is %.4f, and at best %.4f",
                    metric,
                    values[-1],
                    values[best_round[metric] - 1],
                )
                if n_trees == get_stopping_round(metric):
                    results[metric] = model.first(best_round[metric]), history
    return results
