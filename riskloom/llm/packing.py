"""Pack documents into training sequences without splitting any that fit in one sequence (Ding et al., 2024).

Spark tokenizes the documents, builds a histogram of piece lengths and ranks the pieces within each length.
The packing plan is computed from the histogram alone and maps each rank to a sequence and offset.
"""

import os
import sys
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import (
    WorkerCache,
    lengths_to_offsets,
    list_array,
    list_lengths,
    concat_ranges,
    slice_batches,
)
from riskloom.llm.corpus import documents
from riskloom.llm.patterns import Pattern, plan_packing
from riskloom.llm.words import WordCache, Words
from riskloom.llm.workspace import write_table
from riskloom.operators.frames import from_records
from riskloom.operators.ordered import with_row_number
from riskloom.runtime import hint_shuffle_join

SEQUENCE_LENGTH = 2048

_ID_LIST_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 1024
_SLICE_BYTES = 4 * 2**20
_WORD_END = "\x01"
_WHITESPACE_PROBE = f" It's  12.5\tkm,\n\nto Zürich ́(a b) {_WORD_END} c\r\n"
_SLOT_SCHEMA = "length long, first_rank long, n_ranks long, per_sequence long, first_sequence long, first_offset long"


class _Encoder:
    """Tokenizer wrapper. If the tokenizer discards whitespace, words are encoded independently and cached."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so the tokenizer's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marker = self._ids(_WORD_END)
        per_word_ids = list(
            chain.from_iterable(map(self._ids, _WHITESPACE_PROBE.split()))
        )
        self._cache = (
            WordCache(self._encode_words)
            if per_word_ids == self._ids(_WHITESPACE_PROBE)
            else None
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_together(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode delimited words in one call. Falls back to one call per word if the delimiter id is ambiguous."""
        ids = np.array(self._ids(f" {_WORD_END} ".join([*words, ""])), np.int32)
        word_ends = (
            np.flatnonzero(ids == self._marker[0]) if len(self._marker) == 1 else ()
        )
        if len(word_ends) != len(words):
            return pa.array(map(self._ids, words), _ID_LIST_TYPE)
        return list_array(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.concat_arrays(
            [self._encode_together(batch) for batch in batched(words, _WORDS_PER_CALL)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(map(self._ids, texts.to_pylist()), _ID_LIST_TYPE)
        words = Words.of(texts)
        return self._cache.encode(words.strings, words.bounds)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields one piece containing only ``eos_id``.
    Rows with a null id are dropped, rows are deduplicated by id, and empty input returns no rows.
    """
    encoder = WorkerCache(
        docs.sparkSession, _Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoded = encoder.get().encode(batch["text"])
            doc_lengths = list_lengths(encoded).astype(np.int64) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_id
            ).astype("<u4")
            n_pieces = -(-doc_lengths // capacity)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_lengths = np.minimum(
                np.repeat(doc_lengths, n_pieces) - piece_indices * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(
                    (ids.itemsize * lengths_to_offsets(piece_lengths)).astype(np.int32)
                ),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_pieces),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(piece_indices), buffers
                    ),
                }
            )

    return documents(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _iter_slots(plan: list[tuple[Pattern, int]]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each distinct length in each pattern, with its placement."""
    next_rank_by_length: dict[int, int] = {}
    sequence_id = 0
    for pattern, repeats in plan:
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            rank = next_rank_by_length.get(length, 0)
            yield {
                "length": length,
                "first_rank": rank,
                "n_ranks": per_sequence * repeats,
                "per_sequence": per_sequence,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            next_rank_by_length[length] = rank + per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats


def assign_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    ``pieces`` must be materialized, unique on (``doc_id``, ``piece``) and have a ``length`` column.
    Pieces of equal length are assigned in order of a hash of that key.
    """
    piece_lengths = pieces.select(
        "doc_id", "piece", "length", F.xxhash64("doc_id", "piece").alias("draw")
    )
    plan = plan_packing(
        dict(piece_lengths.groupBy("length").count().collect()), capacity
    )
    # The plan's size depends on the capacity alone, so it is safe to broadcast.
    slots = from_records(pieces.sparkSession, _iter_slots(plan), _SLOT_SCHEMA)
    ranked = with_row_number(
        piece_lengths,
        ["length"],
        ["draw", "doc_id", "piece"],
        "rank",
        largest_group=sys.maxsize,
    )
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_ranks")
        .selectExpr(
            "doc_id",
            "piece",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return pieces.drop("sequence_id", "offset").join(
        hint_shuffle_join(assignments), ["doc_id", "piece"]
    )


def pack_documents(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write the pieces from ``tokenize_and_split`` to the new directory ``path`` and assign them to sequences."""
    return assign_to_sequences(
        write_table(tokenize_and_split(docs, tokenizer_path, eos_id, capacity), path),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
