"""Toxicity classifier: logistic regression on character n-grams scaled by their naive Bayes
log-count ratios (Wang and Manning, 2012).

Each feature indicates the presence of an n-gram within a lowercased, space-padded word. Only n-grams
positively associated with toxicity are used, and texts are not normalised by length, so an insult
has the same weight in a long text as in a short one. Counting and fitting use all labelled rows, and
every n-gram is counted under its own 64-bit key.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    lengths_to_offsets,
    list_array,
    list_lengths,
    slice_batches,
)
from riskloom.llm.corpus import documents
from riskloom.llm.workspace import Workspace, dropping_shuffle_files
from riskloom.runtime import (
    broadcast_if_small,
    cached,
    checkpoint_with_count,
    num_shuffle_partitions,
)
from riskloom.sources import files

NGRAM_SIZES = range(3, 9)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20
# A task flushes a class's partial counts once it buffers this many keys; they are summed after the shuffle.
_MAX_KEYS_IN_MEMORY = 2**21
# Use one key partition per this many bytes of text, so partitions stay small regardless of corpus size.
_TEXT_BYTES_PER_PART = 2**21
_SLICE_BYTES = 2**18
_ROWS_PER_FITTING_TASK = 20_000
_CANDIDATES_PER_TEXT = 96
# In a large corpus even very common n-grams can be significant, so a feature must also double the odds.
_MIN_LOG_RATIO = math.log(2)


def _keys_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) >> (64 - _SLOT_BITS)).view(np.int64)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the row index and 64-bit key of every n-gram."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    codepoints = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), _SPACE
    )
    positions = np.flatnonzero(codepoints != _SPACE)
    rows = np.repeat(np.arange(len(padded)), list(map(len, padded)))[positions]
    keys = (
        codepoints[positions - 1] * _HASH_MULTIPLIER + codepoints[positions]
    ) * _HASH_MULTIPLIER
    for _ in NGRAM_SIZES:
        positions = positions + 1
        next_codepoints = codepoints[positions]
        keys = (keys + next_codepoints) * _HASH_MULTIPLIER
        yield rows, keys.view(np.int64)
        extendable = np.flatnonzero(next_codepoints != _SPACE)
        positions = positions[extendable]
        rows = rows[extendable]
        keys = keys[extendable]


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (row, value) pairs. Both must be small non-negative integers."""
    pairs = np.sort(rows << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _ngrams_in_slots(
    texts: pa.Array, slot_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, key) pairs of the n-grams whose hash slot is set in ``slot_mask``."""
    matches = [
        (rows[hits], keys[hits])
        for rows, keys in _hash_ngrams(texts)
        for hits in [slot_mask[_keys_to_slots(keys)]]
    ]
    rows, keys = map(np.concatenate, zip(*matches))
    distinct_keys, indices = np.unique(keys, return_inverse=True)
    rows, indices = _distinct_pairs(rows, indices)
    return rows, distinct_keys[indices]


def _slot_mask(slots: np.ndarray) -> np.ndarray:
    return np.bincount(slots, minlength=2**_SLOT_BITS) > 0


def _g_statistic(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute the G statistic for each column of (clean, toxic) counts, or 0 unless the toxic rate is higher."""
    sizes = class_sizes[:, None].astype(float)
    observed = np.stack([counts, sizes - counts])
    expected = observed.sum(axis=1, keepdims=True) * sizes / sizes.sum()
    statistic = 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    return np.where(counts[1] / sizes[1] > counts[0] / sizes[0], statistic, 0)


def _significance_threshold(class_sizes: np.ndarray) -> float:
    """Return the minimum significant G statistic. It grows with corpus size to account for multiple comparisons."""
    return 2 * math.log(class_sizes.sum())


def _log_count_ratios(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute the smoothed log-count ratio for each column of (clean, toxic) counts."""
    clean, toxic = np.log((counts + 1) / (class_sizes[:, None] + 2))
    return toxic - clean


def _distinct_keys(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct n-gram keys of each text."""
    rows, keys = map(np.concatenate, zip(*_hash_ngrams(texts)))
    keys = keys[rows.argsort(kind="stable")]
    for start, end in pairwise(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))).tolist()
    ):
        text_keys = np.sort(keys[start:end])
        yield np.concatenate(
            [text_keys[:1], text_keys[1:][text_keys[1:] != text_keys[:-1]]]
        )


def _merge_counts(
    *partials: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (keys, counts) pairs into sorted distinct keys and the total count per key."""
    keys, counts = map(np.concatenate, zip(*partials))
    order = keys.argsort(kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _keys_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Buffer n-gram keys by label and yield (label, keys) chunks. A key appears once per text that contains it."""
    buffers, buffer_sizes = {}, [0, 0]
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        for label, keys in zip(
            batch["label"].to_pylist(), _distinct_keys(batch["text"])
        ):
            buffers.setdefault(label, []).append(keys)
            buffer_sizes[label] += len(keys)
            if buffer_sizes[label] >= _MAX_KEYS_IN_MEMORY:
                buffer_sizes[label] = 0
                yield label, np.concatenate(buffers.pop(label))
    yield from ((label, np.concatenate(keys)) for label, keys in buffers.items())


def _iter_partial_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield partial document frequencies as (label, (sorted keys, counts))."""
    buffers = {}
    for label, keys in _keys_by_label(batches):
        key_counts = np.unique(keys, return_counts=True)
        buffers[label] = (
            _merge_counts(buffers[label], key_counts)
            if label in buffers
            else key_counts
        )
        if len(buffers[label][0]) >= _MAX_KEYS_IN_MEMORY:
            yield label, buffers.pop(label)
    yield from buffers.items()


def _find_significant_ngrams(
    examples: DataFrame, class_sizes: np.ndarray, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and (clean, toxic) counts of all n-grams significantly associated with toxicity."""
    n_partitions = max(
        num_shuffle_partitions(examples.sparkSession),
        math.ceil(n_bytes / _TEXT_BYTES_PER_PART),
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, (keys, counts) in _iter_partial_counts(batches):
            partitions, lengths = np.unique(
                (keys >> 32) * n_partitions >> 32, return_counts=True
            )
            lists = [
                list_array(lengths_to_offsets(lengths), values)
                for values in (keys, counts)
            ]
            yield pa.record_batch(
                [partitions, np.full(len(partitions), label), *lists],
                ["part", "label", "keys", "n"],
            )

    def filter_significant(
        partials: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.int64)
        counts = np.zeros((0, 2), np.int64)
        for batch in partials:
            batch_keys, n = (batch[name].flatten().to_numpy() for name in ("keys", "n"))
            labels = np.repeat(batch["label"].to_numpy(), list_lengths(batch["keys"]))
            keys, counts = _merge_counts(
                (keys, counts),
                (batch_keys, np.column_stack([n * (1 - labels), n * labels])),
            )
        meets_min_ratio = _log_count_ratios(counts.T, class_sizes) >= _MIN_LOG_RATIO
        is_significant = meets_min_ratio & (
            _g_statistic(counts.T, class_sizes) >= _significance_threshold(class_sizes)
        )
        yield pa.record_batch(
            [keys[is_significant], *counts[is_significant].T], ["key", "clean", "toxic"]
        )

    partials = examples.mapInArrow(
        count_ngrams, "part long, label long, keys array<long>, n array<long>"
    )
    with dropping_shuffle_files(examples.sparkSession):
        table = (
            partials.groupBy("part")
            .applyInArrow(filter_significant, "key long, clean long, toxic long")
            .toArrow()
        )
    keys, *counts = (column.to_numpy() for column in table.sort_by("key"))
    return keys, np.stack(counts)


def _select_top_ngrams(
    examples: DataFrame,
    keys: np.ndarray,
    counts: np.ndarray,
    class_sizes: np.ndarray,
    top_k: int,
) -> np.ndarray:
    """Return the indices of the ``top_k`` candidate keys with the highest G statistics.

    A key is a candidate only if its log-count ratio is among the highest in at least one toxic text.
    Otherwise, the n-grams of a single heavily duplicated text could dominate the selection.
    """
    ratios = _log_count_ratios(counts, class_sizes)

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, indices in _match_ngrams(batches, keys):
            is_top_ranked = (
                np.arange(len(rows)) - rows.searchsorted(rows) < _CANDIDATES_PER_TEXT
            )
            yield pa.record_batch(
                {
                    "place": np.unique(
                        indices[np.lexsort((-ratios[indices], rows))][is_top_ranked]
                    )
                }
            )

    candidates = (
        examples.filter("label = 1")
        .mapInArrow(find_candidates, "place long")
        .distinct()
        .toArrow()["place"]
    )
    ranked_indices = np.argsort(-_g_statistic(counts, class_sizes), kind="stable")
    return np.sort(
        ranked_indices[np.isin(ranked_indices, candidates.to_numpy())][:top_k]
    )


def _match_ngrams(
    batches: Iterable[pa.RecordBatch], keys: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Look up n-grams in the sorted ``keys`` and yield each batch slice with the row and key indices of its matches."""
    slot_mask = _slot_mask(_keys_to_slots(keys))
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        rows, batch_keys = _ngrams_in_slots(batch["text"], slot_mask)
        indices = np.minimum(keys.searchsorted(batch_keys), len(keys) - 1)
        is_match = keys[indices] == batch_keys
        yield batch, rows[is_match], indices[is_match]


def _with_ngrams(examples: DataFrame, keys: np.ndarray) -> DataFrame:
    """Return each example's ``label`` and the subset of ``keys`` present in its text."""

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, indices in _match_ngrams(batches, keys):
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            yield pa.record_batch(
                {"label": batch["label"], "keys": list_array(offsets, keys[indices])}
            )

    return examples.mapInArrow(extract_keys, "label int, keys array<long>")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose log-odds are ``intercept`` plus ``ratio * coefficient`` for each key present in a text."""

    keys: list[int]
    ratios: list[float]
    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        n_features: int | None = None,
        penalty: float = 1.0,
    ) -> "ToxicityModel":
        """Fit the model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Texts are deduplicated, and a text is toxic if any of its labels is 1. If either class is missing or
        no n-gram is significant, the model predicts the smoothed toxic-class prior for every text.
        ``penalty`` is the elastic net regularisation strength, relative to the log loss summed over all texts.
        All significant n-grams are used as features unless ``n_features`` sets a lower limit.
        """
        valid_labels = labels.select(
            "doc_id", F.col("toxic").cast("int").alias("label")
        ).filter("label IN (0, 1)")
        valid_labels, n_labels = checkpoint_with_count(valid_labels)
        labelled = documents(docs).join(
            broadcast_if_small(valid_labels, 48 * n_labels), "doc_id"
        )
        with Workspace(docs.sparkSession) as workspace:
            examples = workspace.store(
                labelled.groupBy("text").agg(F.max("label").alias("label"))
            )
            class_stats = (
                examples.groupBy("label")
                .agg(F.count("*"), F.sum(F.octet_length("text")))
                .collect()
            )
            size_by_label = {label: n_texts for label, n_texts, _ in class_stats}
            class_sizes = np.array([size_by_label.get(0, 0), size_by_label.get(1, 0)])
            prior_model = cls(
                [], [], [], math.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
            )
            if not class_sizes.all():
                return prior_model
            keys, counts = _find_significant_ngrams(
                examples, class_sizes, sum(n_bytes for *_, n_bytes in class_stats)
            )
            if n_features is not None and len(keys) > n_features:
                indices = _select_top_ngrams(
                    examples, keys, counts, class_sizes, n_features
                )
                keys, counts = keys[indices], counts[:, indices]
            if not len(keys):
                return prior_model
            ngrams_df = workspace.store(_with_ngrams(examples, keys))
            return cls._regress(
                ngrams_df,
                int(class_sizes.sum()),
                keys,
                _log_count_ratios(counts, class_sizes),
                penalty,
            )

    @classmethod
    def _regress(
        cls,
        ngrams_df: DataFrame,
        n_rows: int,
        keys: np.ndarray,
        ratios: np.ndarray,
        penalty: float,
    ) -> "ToxicityModel":
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, keys)), inputCol="keys", outputCol="present"
        )
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="features"
        )
        train_df = ngrams_df.withColumn("keys", F.col("keys").cast("array<string>"))
        train_df = scaler.transform(vectorizer.transform(train_df)).select(
            "label", "features"
        )
        # Standardisation would undo the scaling. The L1 term drops n-grams that merely co-occur with predictive ones.
        estimator = LogisticRegression(
            regParam=penalty / n_rows,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=60,
        )
        with cached(
            train_df.coalesce(math.ceil(n_rows / _ROWS_PER_FITTING_TASK))
        ) as train_df:
            model = estimator.fit(train_df)
        return cls(
            keys.tolist(),
            ratios.tolist(),
            model.coefficients.toArray().tolist(),
            model.intercept,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``score``, the probability that its full text is toxic.

        A null or empty text has no n-grams and is scored from the intercept alone. Rows with a null ID are
        dropped, the rest are deduplicated by ID, and empty input produces empty output.
        """
        weights = np.multiply(self.ratios, self.coefficients)
        keys, weights, intercept = (
            np.array(self.keys, np.int64)[weights != 0],
            weights[weights != 0],
            self.intercept,
        )

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slot_mask = _slot_mask(_keys_to_slots(keys))
            for batch in slice_batches(batches, "text", _SLICE_BYTES):
                rows, batch_keys = _ngrams_in_slots(batch["text"], slot_mask)
                indices = np.minimum(keys.searchsorted(batch_keys), len(keys) - 1)
                margins = intercept + np.bincount(
                    rows, weights[indices] * (keys[indices] == batch_keys), len(batch)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": np.exp(-np.logaddexp(0, -margins)),
                    }
                )

        return documents(docs).mapInArrow(score_batches, "doc_id long, score double")

    def save(self, spark: SparkSession, path: str) -> None:
        files.create_record_atomically(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**files.read_json_record(spark, path))
