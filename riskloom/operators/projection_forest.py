"""Approximate nearest neighbours from a forest of random projection trees (Dasgupta and Freund, 2008).

Each tree partitions the space along random directions into leaves of a few dozen points, and a point
is compared only with points in the same leaf. The upper levels of a tree are fitted on a sample and
distribute the points across tasks, which build the lower levels locally. Trees are added until the
recall measured on a sample of the points reaches the target.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import random_uniform
from riskloom.functions.matrices import to_list_array, to_matrix
from riskloom.operators.frames import aggregate, with_columns, from_records
from riskloom.operators.neighbors import (
    FOUND,
    Cells,
    best_found,
    closest,
    lengths,
    planning_size,
    some_points,
)
from riskloom.runtime import checkpoint_with_count, checkpoint_df

_log = logging.getLogger(__name__)

_N_PROJECTIONS = 8
_CALIBRATION_POINTS = 256
_FIRST_TREES = 3
_MAX_TREES_AT_ONCE = 16
_MAX_TREES = 1024


@dataclass(frozen=True)
class ApproximateNeighbors:
    """Search result: ``neighbors`` in the ``nearest_neighbors`` format, from at most ``n_compared`` comparisons per point."""

    neighbors: DataFrame
    n_compared: int


def _clip_points(points: np.ndarray) -> np.ndarray:
    return np.clip(points, -1e150, 1e150)


def _project_points(batch: pa.RecordBatch, tree: int) -> np.ndarray:
    """Project points onto a tree's random directions, adding a tiny coordinate to break ties between duplicates."""
    points = _clip_points(to_matrix(batch["point"]))
    directions = np.random.default_rng(tree).normal(
        size=(_N_PROJECTIONS, points.shape[1])
    )
    return np.column_stack(
        [np.einsum("pa,da->pd", points, directions), 1e-300 * batch["draw"].to_numpy()]
    )


def _split_into_leaves(
    points: np.ndarray, leaf_rows: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield each leaf's row indices, repeatedly bisecting along the direction between two random points."""
    stack = [rng.permutation(len(points))]
    while stack:
        if len(rows := stack.pop()) <= leaf_rows:
            yield np.sort(rows)
        else:
            start, end = points[rng.choice(rows, 2, replace=False)]
            sorted_rows = rows[(points[rows] @ (end - start)).argsort()]
            stack += np.split(sorted_rows, [int(len(rows) * rng.uniform(0.4, 0.6))])


def _search_trees(
    points: DataFrame,
    n_points: int,
    trees: range,
    k: int,
    leaf_rows: int,
    cell_rows: int,
) -> DataFrame:
    """Find each point's nearest neighbours within its leaf, for every tree."""
    depth, n_sampled = planning_size(n_points, cell_rows)

    def project_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "along": to_list_array(
                        np.hstack([_project_points(batch, tree) for tree in trees])
                    )
                }
            )

    sample = (
        some_points(points, n_points, n_sampled // 4)
        .mapInArrow(project_batches, "along array<double>")
        .toArrow()
    )
    projections = to_matrix(sample["along"]).reshape(
        len(sample), len(trees), _N_PROJECTIONS + 1
    )
    cells_by_tree = {
        tree: Cells.fit(np.arange(_N_PROJECTIONS + 1), projections[:, i], depth)
        for i, tree in enumerate(trees)
    }

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, cells in cells_by_tree.items():
                group_keys = {
                    "tree": np.full(len(batch), tree),
                    "cell": cells.of(_project_points(batch, tree)),
                }
                yield pa.record_batch(
                    {**group_keys, "id": batch["id"], "point": batch["point"]}
                )

    def search_cell(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids = cell["id"].to_numpy()
        matrix = to_matrix(cell["point"])
        leaf_results = []
        for rows in _split_into_leaves(
            _clip_points(matrix),
            leaf_rows,
            np.random.default_rng([part.as_py() for part in key]),
        ):
            candidates = np.broadcast_to(rows, (len(rows),) * 2)[
                ~np.eye(len(rows), dtype=bool)
            ].reshape(len(rows), -1)
            with np.errstate(over="ignore"):
                distances = lengths(matrix[rows, None] - matrix[candidates])
            top_k = distances.argsort(axis=1, kind="stable")[:, :k]
            nearest = np.arange(len(rows)).repeat(top_k.shape[1]), top_k.ravel()
            leaf_results.append(
                (ids[rows[nearest[0]]], ids[candidates[nearest]], distances[nearest])
            )
        return pa.table(
            list(map(np.concatenate, zip(*leaf_results))),
            ["id", "neighbor_id", "distance"],
        )

    assignments = points.mapInArrow(
        assign_cells, "tree bigint, cell bigint, id bigint, point array<double>"
    )
    return assignments.groupBy("tree", "cell").applyInArrow(search_cell, FOUND)


def _sample_exact_kth_distances(points: DataFrame, n_points: int, k: int) -> DataFrame:
    """Compute exact k-th neighbour distances for a fixed-size sample by scanning all points in batches."""
    queries = some_points(points, n_points, _CALIBRATION_POINTS).toArrow()

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore", invalid="ignore"):
                yield from closest(queries, pa.table(batch), k).to_batches()

    return checkpoint_df(
        aggregate(
            best_found(points.mapInArrow(search_batches, FOUND), k),
            ["id"],
            radius="max(distance)",
        )
    )


def approximate_neighbors(
    points: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    leaf_rows: int = 32,
    cell_rows: int = 512,
) -> ApproximateNeighbors:
    """Find ``k`` approximate nearest neighbours of each finite ``(id, point)`` row, excluding the row itself.

    Distances are exact. ``recall`` is the target fraction of results no farther than the true k-th neighbour.
    """
    if leaf_rows <= 3 * k:
        raise ValueError("leaves must hold several times k points")
    points = with_columns(
        points.select("id", "point"), draw=random_uniform(0, "ties", "id")
    )
    points, n_points = checkpoint_with_count(points)
    kth_distances = F.broadcast(_sample_exact_kth_distances(points, n_points, k))

    neighbors = from_records(points.sparkSession, [], FOUND)
    trees = range(_FIRST_TREES)
    while True:
        candidates = _search_trees(
            points, n_points, trees, k, leaf_rows, cell_rows
        ).unionByName(neighbors.drop("neighbor_rank"))
        neighbors, n_pairs = checkpoint_with_count(
            best_found(candidates.repartition("id").distinct(), k)
        )
        sample_recall = (
            aggregate(
                neighbors.join(kth_distances, "id"),
                [],
                share="avg(int(distance <= radius))",
            )
            .collect()[0]
            .share
        )
        if n_pairs == n_points * min(k, n_points - 1) and (
            sample_recall is None or sample_recall >= recall
        ):
            break
        if trees.stop >= _MAX_TREES:
            raise RuntimeError(
                f"{trees.stop} trees reach a recall of only {sample_recall:.3f}; raise leaf_rows"
            )
        _log.info("%d trees reach a recall of %.3f", trees.stop, sample_recall)
        trees = range(
            trees.stop, trees.stop + min(math.ceil(trees.stop / 2), _MAX_TREES_AT_ONCE)
        )
    return ApproximateNeighbors(
        neighbors.select("id", "neighbor_rank", "neighbor_id", "distance"),
        trees.stop * leaf_rows,
    )
