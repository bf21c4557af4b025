"""Feature binning: compute split candidates once before boosting and map feature values to bin indices."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.matrices import iter_columns, to_matrix
from riskloom.schema import FEATURES


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute finite edges for roughly equal-frequency bins. A very frequent value occupies only one bin."""
    values, counts = np.unique(np.nan_to_num(column), return_counts=True)
    lower_indices = np.arange(len(values) - 1)
    if len(values) > max_bins:
        cum_counts = np.minimum(counts, len(column) / max_bins).cumsum()
        lower_indices = np.intersect1d(
            lower_indices,
            cum_counts.searchsorted(cum_counts[-1] * np.arange(1, max_bins) / max_bins),
        )
    midpoints = values[lower_indices] / 2 + values[lower_indices + 1] / 2
    return np.where(
        midpoints < values[lower_indices + 1], midpoints, values[lower_indices]
    )


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges (``cuts``) for each feature.

    A bin's code is its global index across all features. ``origins`` holds each feature's default
    (most frequent) bin. Storage is sparse: rows in the default bin are omitted.
    """

    cuts: list[np.ndarray]
    origins: list[int]

    @classmethod
    def fit(cls, sample_df: DataFrame, max_bins: int) -> "Bins":
        """Fit bins on ``sample_df``. Its ``features`` are collected to the driver, so its size must be bounded."""
        columns = to_matrix(sample_df.select(FEATURES).toArrow()[FEATURES]).T.copy()
        bin_edges = [_compute_bin_edges(column, max_bins) for column in columns]
        return cls(
            bin_edges,
            [
                int(np.bincount(edges.searchsorted(column)).argmax())
                for edges, column in zip(bin_edges, columns)
            ],
        )

    @cached_property
    def first_codes(self) -> np.ndarray:
        """The code of each feature's first bin, followed by the total number of bins."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.cuts)])

    @cached_property
    def origin_codes(self) -> np.ndarray:
        return self.first_codes[:-1] + self.origins

    def feature_of(self, codes: np.ndarray | int) -> np.ndarray:
        return self.first_codes.searchsorted(codes, "right") - 1

    def members(self, rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices grouped by bin, and each bin's offset into them. Supports at most 65,536 ``rows``."""
        row_indices, bin_counts = [], [[0]]
        for edges, default_bin, column in zip(
            self.cuts, self.origins, iter_columns(rows, range(len(self.cuts)))
        ):
            low = edges[default_bin - 1] if default_bin else -np.inf
            high = edges[default_bin] if default_bin < len(edges) else np.inf
            candidate_rows = np.flatnonzero(~((column > low) & (column <= high)))
            bins = edges.searchsorted(column[candidate_rows]).astype(np.uint16)
            non_default_rows = candidate_rows[bins != default_bin]
            bins = bins[bins != default_bin]
            row_indices.append(
                non_default_rows[bins.argsort(kind="stable")].astype(np.uint16)
            )
            bin_counts.append(np.bincount(bins, minlength=len(edges) + 1))
        return np.concatenate(row_indices), np.concatenate(bin_counts).cumsum()

    def split_after(self, code: int) -> tuple[int, float]:
        """Return the feature index and threshold for a split at this bin's upper edge."""
        feature = int(self.feature_of(code))
        return feature, float(self.cuts[feature][code - self.first_codes[feature]])

    def route_after(self, code: int) -> tuple[int, int, bool]:
        """Return the code range on the side of the split without the default bin, and whether it is the upper side."""
        feature = self.feature_of(code)
        if self.origin_codes[feature] <= code:
            return code + 1, int(self.first_codes[feature + 1]), True
        return int(self.first_codes[feature]), code + 1, False
