"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges whose total size exceeds ``target_size`` by at most one item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``n_bytes`` of text, to limit derived array sizes."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy(), n_bytes
        ):
            yield batch.slice(start, end - start)


class WorkerCache[T]:
    """Caches an expensive object across tasks, building it once per Python worker from a fixed-size broadcast model."""

    def __init__(self, spark: SparkSession, build: Callable[[Any], T], model: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"model": model})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["model"])
        return cache["built"]
