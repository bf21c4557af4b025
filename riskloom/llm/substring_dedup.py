"""Substring deduplication based on recompression.

A window is a fixed number of consecutive words. A word is removed if it is in a window that also
occurs earlier, in the same document or in one with a smaller ID. Windows are evaluated on the
original input.

1. Recompression assigns each window an anchor, a high-level symbol shared by about seven adjacent
   windows. Spark counts the anchors. If an anchor occurs once, its windows are guaranteed unique.
2. Windows with repeated anchors are verified individually: they are grouped by a 128-bit hash of
   their words, and each group yields its first occurrence.
3. A window that is neither unique nor a first occurrence is a duplicate.

Both groupings are plain aggregations and are never joined back to their input, so even a passage
found in a third of all documents costs only one row per task.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import quote
from riskloom.llm.batches import (
    lengths_to_offsets,
    list_array,
    list_lengths,
    concat_ranges,
    slice_batches,
)
from riskloom.llm.corpus import documents
from riskloom.llm.recompression import find_anchors
from riskloom.llm.words import (
    Words,
    combine_hashes,
    span_hashes,
    string_array,
    text_bytes,
)
from riskloom.runtime import hint_shuffle_join

WINDOW = 20

_SLICE_BYTES = 2**19


class _Windows:
    """Sliding windows over a batch of documents, each identified by the index of its first word in the batch.

    A ``stretch`` column packs a run of consecutive windows into one integer, ``length << 32 | start``, where
    ``start`` is relative to the document.
    """

    def __init__(self, batch: pa.RecordBatch, size: int):
        self.words = Words.of(batch["text"])
        self._batch, self._size = batch, size
        self.all = concat_ranges(
            self.words.bounds[:-1], np.maximum(self.words.counts - size + 1, 0)
        )

    def locate(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's ``doc_id`` and its word offset within that document."""
        rows = self.words.bounds.searchsorted(windows, "right") - 1
        return self._batch["doc_id"].to_numpy()[rows], windows - self.words.bounds[rows]

    def outside(self, *columns: str) -> np.ndarray:
        """Return the windows that are not covered by any run in the given columns."""
        is_covered = np.zeros(len(self.words.starts), bool)
        for column in map(self._batch.column, columns):
            runs = column.flatten().to_numpy()
            starts = np.repeat(self.words.bounds[:-1], list_lengths(column)) + (
                runs & 0xFFFFFFFF
            )
            is_covered[concat_ranges(starts, runs >> 32)] = True
        return self.all[~is_covered[self.all]]

    def anchored_stretches(self) -> pa.RecordBatch:
        anchors, positions = (
            values[self.all] for values in find_anchors(self.words.hashes(), self._size)
        )
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(positions) != 0) | (np.diff(anchors) != 0))
        )
        doc_ids, starts = self.locate(self.all[run_starts])
        lengths = np.diff(run_starts, append=len(self.all))
        return pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "doc_id": doc_ids,
                "stretch": lengths << 32 | starts,
            }
        )

    def named(self, windows: np.ndarray) -> pa.RecordBatch:
        """Return the windows with their 128-bit hashes, keeping only the first occurrence within each document."""
        hashes = self.words.hashes()
        high, low = (
            span_hashes(hashes, windows, windows + self._size, family)
            for family in (1, 2)
        )
        doc_ids, starts = self.locate(windows)
        _, first_indices = np.unique(
            combine_hashes(high ^ low, doc_ids.view(np.uint64)), return_index=True
        )
        columns = {
            "high": high.view(np.int64),
            "low": low.view(np.int64),
            "doc_id": doc_ids,
            "start": starts,
        }
        return pa.record_batch(columns).take(np.sort(first_indices))

    def without(self, duplicates: np.ndarray) -> dict[str, pa.Array]:
        """Remove the words in the given windows from the texts, along with the whitespace on one side of each span."""
        words = self.words
        rows = words.bounds.searchsorted(duplicates, "right") - 1
        is_start = (np.diff(duplicates, prepend=0) > self._size) | (
            np.diff(rows, prepend=-1) != 0
        )
        rows = rows[is_start]
        start = duplicates[is_start]
        end = duplicates[np.roll(is_start, -1)] + self._size

        _, offsets = text_bytes(self._batch["text"])
        is_suffix = end == words.bounds[rows + 1]
        is_prefix = start == words.bounds[rows]
        byte_start = np.where(
            is_suffix,
            np.where(is_prefix, offsets[rows], words.ends[start - 1]),
            words.starts[start],
        )
        byte_end = np.where(is_suffix, offsets[rows + 1], words.starts[end - is_suffix])
        n_removed_bytes = np.bincount(
            rows, byte_end - byte_start, len(words.counts)
        ).astype(np.int64)
        remaining_data = np.delete(
            words.data, concat_ranges(byte_start, byte_end - byte_start)
        )

        spans = pa.StructArray.from_arrays(
            [start - words.bounds[rows], end - words.bounds[rows]], ["start", "end"]
        )
        return {
            "text": string_array(
                lengths_to_offsets(np.diff(offsets) - n_removed_bytes), remaining_data
            ),
            "n_words": pa.array(words.counts),
            "n_removed": pa.array(
                np.bincount(rows, end - start, len(words.counts)).astype(np.int64)
            ),
            "removed": list_array(
                lengths_to_offsets(np.bincount(rows, minlength=len(words.counts))),
                spans,
            ),
        }


def _with_spans(docs: DataFrame, runs: DataFrame, output_col: str) -> DataFrame:
    """Add each document's window runs as an array column.

    The runs of a document are spread across all partitions, so map-side aggregation would not help.
    """
    runs_by_doc = (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("stretch").alias(output_col))
    )
    return docs.join(hint_shuffle_join(runs_by_doc), "doc_id", "left")


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove duplicate passages from each document.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` word spans.
    The columns in ``carry`` are passed through in a ``carried`` struct.

    Words are split on ASCII whitespace, which is preserved around the remaining words. A text shorter
    than one window is unchanged, and a null text becomes an empty string. Rows with a null ID are
    dropped, the rest are deduplicated by ID, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            if len((windows := _Windows(batch, window_size)).all):
                yield windows.anchored_stretches()

    def hash_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            windows = _Windows(batch, window_size)
            yield windows.named(windows.outside("unique"))

    def remove_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            windows = _Windows(batch, window_size)
            cleaned = windows.without(windows.outside("unique", "earliest"))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **cleaned,
                    **{name: batch[name] for name in extra_cols},
                }
            )

    extra_cols = ["carried"] if carry else []
    docs = documents(
        docs, *(F.struct(*map(quote, carry)).alias(name) for name in extra_cols)
    )
    unique_runs = (
        docs.select("doc_id", "text")
        .mapInArrow(extract_anchors, "anchor long, doc_id long, stretch long")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("stretch").alias("stretch"),
        )
        .filter("n = 1")
    )
    with_unique_runs = _with_spans(docs, unique_runs, "unique")
    first_occurrences = (
        with_unique_runs.mapInArrow(
            hash_candidates, "high long, low long, doc_id long, start long"
        )
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.min_by("start", "doc_id") + (1 << 32)).alias("stretch"),
        )
    )
    spans_expr = "CAST(NULL AS array<struct<start: long, end: long>>) AS removed"
    schema = docs.selectExpr(
        "doc_id", "text", "0L AS n_words", "0L AS n_removed", spans_expr, *extra_cols
    ).schema
    return _with_spans(with_unique_runs, first_occurrences, "earliest").mapInArrow(
        remove_duplicates, schema
    )
