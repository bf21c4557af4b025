"""Histogram-based regression tree training, with statistics aggregated by Spark per node and bin.

Rows are stored in blocks, each with an inverted index from bins to rows. One aggregation covers
a whole tree level, and histogram subtraction avoids scanning rows in two cases: the most frequent
bin of each feature, and the larger child of each split.
Only aggregates are collected to the driver, and their size is independent of the row count.
"""

import operator
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
from pyspark import RDD

from riskloom.ml.binning import Bins
from riskloom.runtime import freeze_worker_gc

# Arrays keyed by name. The rows in the bin with code ``c`` are ``members[starts[c] : starts[c + 1]]``.
Block = dict[str, np.ndarray]

# Per node ``k``, parents first: the bin code range routed to one child, and whether that child is ``2k + 1``.
Routes = dict[int, tuple[int, int, bool]]

# Accumulates a block into the sums in place. Module-level functions ship to tasks much faster than closures.
AccumulateFn = Callable[[np.ndarray, Block], None]

_MAX_CELLS = 2**19
_MAX_RESULTS_AT_ONCE = 64
_MEMBERS_IN_CACHE = 2**15
_IMPURITY_EPSILON = np.finfo(float).eps


def mark_last(partition: Iterable[Block]) -> Iterator[Block]:
    for block, next_block in pairwise(chain(partition, [None])):
        yield block | {"is_last": np.bool_(next_block is None)}


def _sum_partition(
    partition: Iterable[Block], shape: tuple[int, ...], add: AccumulateFn
) -> Iterator[np.ndarray]:
    """Yield the partition's sums at its last block, since the task's end-of-input signal often arrives 40 ms late."""
    freeze_worker_gc()
    sums = np.zeros(shape)
    for block in partition:
        add(sums, block)
        if block["is_last"]:
            yield sums


def _to_sparse(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmask of the nonzero sums, and their values. Most bins are empty in deep nodes."""
    is_nonzero = sums.ravel() != 0
    return np.packbits(is_nonzero), sums.compress(is_nonzero)


def aggregate_blocks(
    blocks: RDD, shape: tuple[int, ...], add: AccumulateFn
) -> np.ndarray:
    """Sum over blocks flagged by ``mark_last``. With many partitions, reduce on the executors first."""
    sums = blocks.mapPartitions(partial(_sum_partition, shape=shape, add=add))
    if blocks.getNumPartitions() > _MAX_RESULTS_AT_ONCE:
        return sums.treeReduce(operator.add)
    total = np.zeros(shape)
    for bitmask, values in sums.map(_to_sparse).collect():
        total.ravel()[np.flatnonzero(np.unpackbits(bitmask).view(bool))] += values
    return total


def rows_by_leaf(
    block: Block, routes: Routes, rows: np.ndarray | None = None
) -> dict[int, np.ndarray]:
    """Group the block's row indices, or only those in ``rows``, by the leaf they are routed to."""
    n_rows = len(block["key"])
    starts = block["starts"]
    node_rows = {1: np.arange(n_rows) if rows is None else rows}
    for node, (start_code, end_code, to_right) in routes.items():
        in_range = np.zeros(n_rows, bool)
        in_range.put(block["members"][starts[start_code] : starts[end_code]], True)
        indices = node_rows.pop(node)
        mask = in_range.take(indices)
        node_rows[2 * node + to_right], node_rows[2 * node + 1 - to_right] = (
            indices.compress(mask),
            indices.compress(~mask),
        )
    return node_rows


def _accumulate_root_histogram(sums: np.ndarray, block: Block) -> None:
    moments = _pack_moments(block)
    sums = sums.view(complex)
    sums[-1:] += np.add.reduceat(moments, [0])
    for start in range(0, len(block["members"]), _MEMBERS_IN_CACHE):
        rows = block["members"][start : start + _MEMBERS_IN_CACHE]
        first, last = block["starts"].searchsorted([start, start + len(rows)], "right")
        sizes = np.diff(
            (block["starts"][first - 1 : last + 1] - start).clip(0, len(rows))
        )
        nonempty = np.flatnonzero(sizes)
        sums[nonempty + first - 1] += _sum_segments(moments, rows, sizes[nonempty])


def _root_histogram(blocks: RDD, n_codes: int) -> np.ndarray:
    """Compute ``_histograms`` for the root. Most rows are sampled, so adding zeros is faster than filtering."""
    return aggregate_blocks(
        blocks, (n_codes + 1, 4), _accumulate_root_histogram
    ).T.copy()


def _pack_moments(block: Block) -> np.ndarray:
    """Pack each sampled row's moments and a count of 1 as two complex numbers, for one gather and pairwise adds."""
    moments = np.ones((len(block["key"]), 4))
    moments[:, :3] = block["moments"].T
    moments[np.flatnonzero(~block["is_drawn"])] = 0
    return moments.view(complex)


def _sum_segments(
    moments: np.ndarray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(
        moments.take(rows, axis=0, mode="wrap"), sizes.cumsum() - sizes
    )


def _accumulate_node_histograms(
    routes: Routes, nodes: list[int], sums: np.ndarray, block: Block
) -> None:
    moments = _pack_moments(block)
    sums = sums.view(complex)
    node_rows = rows_by_leaf(block, routes, np.flatnonzero(block["is_drawn"]))
    cell_offsets = np.full(len(moments), -1)
    for node_index, node in enumerate(nodes):
        if len(node_rows[node]):
            cell_offsets[node_rows[node]] = node_index * sums.shape[1]
            sums[node_index, -1:] += np.add.reduceat(
                moments.take(node_rows[node], axis=0), [0]
            )
    for rows, codes, sizes in _members_among(block, cell_offsets >= 0):
        if len(nodes) == 1:
            sums[0, codes] += _sum_segments(moments, rows, sizes)
        else:
            cells = cell_offsets.take(rows, mode="wrap") + codes.repeat(sizes)
            for total, moment_pair in zip(
                sums.reshape(-1, 2).T, moments.take(rows, axis=0, mode="wrap").T
            ):
                np.add.at(total, cells, moment_pair)


def _histograms(
    blocks: RDD, routes: Routes, nodes: list[int], n_codes: int
) -> np.ndarray:
    """Sum the three ``moments`` and count sampled rows per node and bin. The last column holds the node totals."""
    return (
        aggregate_blocks(
            blocks,
            (len(nodes), n_codes + 1, 4),
            partial(_accumulate_node_histograms, routes, nodes),
        )
        .swapaxes(1, 2)
        .copy()
    )


def _members_among(
    block: Block, row_mask: np.ndarray, chunk_size: int = 2**16
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the selected rows of all bins, with each bin's code and row count, in chunks that fit the CPU cache."""
    for start in range(0, len(block["members"]), chunk_size):
        members = block["members"][start : start + chunk_size].astype(np.intp)
        selected = np.flatnonzero(row_mask.take(members, mode="wrap"))
        if len(selected):
            first, last = block["starts"].searchsorted(
                [start, start + chunk_size], "right"
            )
            sizes = np.diff(
                selected.searchsorted(block["starts"][first - 1 : last + 1] - start)
            )
            nonempty = np.flatnonzero(sizes)
            yield members.take(selected, mode="wrap"), nonempty + first - 1, sizes[
                nonempty
            ]


def _variance(sums: np.ndarray) -> np.ndarray:
    weight, total, sum_squares, _ = sums
    return (sum_squares - total * total / weight) / weight


def _fill_most_frequent_bins(histogram: np.ndarray, bins: Bins) -> np.ndarray:
    """Fill each feature's most frequent bin by subtracting its other bins from the node totals."""
    sums = histogram[:, :-1].copy()
    sums[:, bins.origin_codes] = histogram[:, -1:] - np.add.reduceat(
        sums, bins.first_codes[:-1], axis=1
    )
    return sums


def _find_candidate_splits(
    root_histogram: np.ndarray, bins: Bins, sampled: list[int]
) -> np.ndarray:
    """Return the bin codes a tree may split after: midpoints between nonempty bins of the ``sampled`` features."""
    nonempty = np.flatnonzero(_fill_most_frequent_bins(root_histogram, bins)[0] > 0)
    feature = bins.feature_of(nonempty)
    return ((nonempty[:-1] + nonempty[1:]) // 2)[
        (feature[:-1] == feature[1:]) & np.isin(feature[1:], sampled)
    ]


def _find_best_split(
    histogram: np.ndarray, bins: Bins, candidates: np.ndarray, min_weight: float
) -> tuple[int, bool] | None:
    """Return the first candidate with the largest variance reduction, and whether its right child has fewer rows."""
    total = histogram[:, -1:]
    sums = _fill_most_frequent_bins(histogram, bins)
    # Reset the cumulative sums at each feature boundary.
    sums[:, bins.first_codes[1:] - 1] -= total
    left = sums.cumsum(axis=1).take(candidates, axis=1)
    smaller_child_weight = np.minimum(left[0], total[0] - left[0])
    valid_indices = np.flatnonzero(
        (smaller_child_weight > 0) & (smaller_child_weight >= min_weight)
    )
    if not len(valid_indices) or _variance(total) < _IMPURITY_EPSILON:
        return None
    left = left.take(valid_indices, axis=1)
    right = total - left
    gain = (
        _variance(total)
        - left[0] / total[0] * _variance(left)
        - right[0] / total[0] * _variance(right)
    )
    best = gain.argmax()
    if (
        gain[best] <= 0
        or left[1, best] / left[0, best] == right[1, best] / right[0, best]
    ):
        return None
    return int(candidates[valid_indices[best]]), bool(right[3, best] < left[3, best])


def grow_splits(
    blocks: RDD, bins: Bins, sampled: list[int], max_depth: int, min_leaf_weight: float
) -> tuple[dict[int, tuple[int, float]], Routes]:
    """Grow a tree and return each internal node's feature and threshold, plus the equivalent block routes.

    Only rows with ``is_drawn`` set are used. Their ``moments`` are ``weight * target**p`` for ``p`` from 0 to 2.
    """
    n_codes = int(bins.first_codes[-1])
    root_histogram = _root_histogram(blocks, n_codes)
    if not (weight := root_histogram[0, -1]):
        raise ValueError("subsample is too small to leave any row for a tree")
    candidates = _find_candidate_splits(root_histogram, bins, sampled)
    min_weight = min(min_leaf_weight / weight, 0.499) * weight
    splits, routes, pending = {}, {}, []

    def split_node(node: int, histogram: np.ndarray) -> None:
        if best_split := _find_best_split(histogram, bins, candidates, min_weight):
            code, right_is_smaller = best_split
            splits[node], routes[node] = bins.split_after(code), bins.route_after(code)
            if node.bit_length() < max_depth:
                pending.append((2 * node + right_is_smaller, histogram))

    split_node(1, root_histogram)
    batch_size = max(1, _MAX_CELLS // n_codes)
    while pending:
        parent_histograms = dict(pending[-batch_size:])
        del pending[-batch_size:]
        for node, histogram in zip(
            parent_histograms,
            _histograms(blocks, routes, list(parent_histograms), n_codes),
        ):
            split_node(node, histogram)
            split_node(node ^ 1, parent_histograms[node] - histogram)
    return splits, routes
