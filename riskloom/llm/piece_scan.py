"""Distributed SentencePiece encoding and decoding. Encoding uses a max-plus parallel scan.

Large documents are split into chunks at arbitrary characters. The state at a chunk boundary is the piece
covering the preceding character and its overhang, i.e. how far it extends past the boundary. Each chunk
yields a transfer matrix: the best score from each entry state to each exit state. Matrix multiplication
is associative in the (max, +) semiring, so a tree reduction finds the boundary states on the best path,
and each chunk is then backtraced independently. Smaller documents are a single chunk with known states.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    WorkerCache,
    lengths_to_offsets,
    list_array,
    list_lengths,
    slice_batches,
)
from riskloom.llm.corpus import documents
from riskloom.llm.piece_lattice import NO_PIECE, SPACE, Decoder, Lattice, is_bpe
from riskloom.llm.words import WordCache, string_array, text_bytes
from riskloom.llm.workspace import dropping_shuffle_files
from riskloom.runtime import (
    hint_shuffle_join,
    checkpoint_with_metrics,
    num_shuffle_partitions,
    checkpoint_df,
)

Matrix = dict[tuple[int, int], float]

# A state is encoded as piece * _OVERHANGS + overhang. Documents start and end in state _EDGE.
_OVERHANGS = 2**16
_EDGE = NO_PIECE * _OVERHANGS
_SLICE_BYTES = 2 * 2**20
_WORD_START_PATTERN = re.compile(f"(?<=[^{SPACE}]){SPACE}")
_LAST_WORD_START_PATTERN = re.compile(f".*[^{SPACE}](?={SPACE})", re.DOTALL)

_CHUNK_SCHEMA = "doc_id long, part long, before string, body string, after string"
_CELLS_SQL_TYPE = "array<struct<entry: long, exit: long, score: double>>"
_CELL_LIST_TYPE = pa.list_(
    pa.struct({"entry": pa.int64(), "exit": pa.int64(), "score": pa.float64()})
)
_STATE_LIST_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("part", "entry", "exit"), pa.int64()))
)


def multiply(first: Matrix, second: Matrix) -> Matrix:
    """Return the max-plus product of two sparse matrices. Missing cells represent minus infinity."""
    product: Matrix = {}
    for (entry_state, middle_state), prefix_score in first.items():
        for (start_state, exit_state), score in second.items():
            if start_state == middle_state and prefix_score + score > product.get(
                (entry_state, exit_state), -np.inf
            ):
                product[entry_state, exit_state] = prefix_score + score
    return product


def find_best_states(
    matrices: list[Matrix], entry_state: int, exit_state: int
) -> list[int]:
    """Return the boundary states on the best path from ``entry_state`` to ``exit_state``, inclusive."""
    prefix_products = list(
        accumulate(matrices[:-1], multiply, initial={(entry_state, entry_state): 0.0})
    )
    states = [exit_state]
    for prefix, matrix in zip(reversed(prefix_products), reversed(matrices)):
        candidates = (
            (score + matrix.get((state, states[-1]), -np.inf), state)
            for (_, state), score in prefix.items()
        )
        states.append(max(candidates)[1])
    return states[::-1]


def _cells_to_matrix(cells: list[dict]) -> Matrix:
    return {(cell["entry"], cell["exit"]): cell["score"] for cell in cells}


def _matrices_to_cells(matrices: Iterable[Matrix]) -> pa.Array:
    return pa.array(
        [[(*states, score) for states, score in matrix.items()] for matrix in matrices],
        _CELL_LIST_TYPE,
    )


def _scan(matrices: DataFrame, n_parts: int, fan_out: int) -> DataFrame:
    """Find each ``part``'s ``entry`` and ``exit`` state: multiply matrices up a tree, then propagate states down."""

    @F.arrow_udf(_CELLS_SQL_TYPE)
    def multiply_groups(groups: pa.Array) -> pa.Array:
        return _matrices_to_cells(
            reduce(
                multiply, (_cells_to_matrix(part["cells"]) for part in parts.as_py())
            )
            for parts in groups
        )

    @F.arrow_udf("array<struct<part: long, entry: long, exit: long>>")
    def resolve_states(
        groups: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        part_states = []
        for group, entry_state, exit_state in zip(
            groups, entry_states.to_pylist(), exit_states.to_pylist()
        ):
            parts = group.as_py()
            states = find_best_states(
                [_cells_to_matrix(part["cells"]) for part in parts],
                entry_state,
                exit_state,
            )
            part_states.append(
                list(zip((part["part"] for part in parts), states, states[1:]))
            )
        return pa.array(part_states, _STATE_LIST_TYPE)

    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "cells"))).alias(
        "parts"
    )
    groups = matrices.groupBy(
        "doc_id", F.expr(f"part DIV {fan_out}").alias("part")
    ).agg(sorted_parts)
    if n_parts <= fan_out:
        groups = groups.withColumns(
            dict.fromkeys(("entry", "exit"), F.lit(_EDGE).cast("long"))
        )
    else:
        parent_states = _scan(
            groups.select("doc_id", "part", multiply_groups("parts").alias("cells")),
            -(-n_parts // fan_out),
            fan_out,
        )
        groups = groups.join(hint_shuffle_join(parent_states), ["doc_id", "part"])
    return groups.select(
        "doc_id", F.inline_outer(resolve_states("parts", "entry", "exit"))
    )


class _ChunkSolver:
    """Computes transfer matrices and token ids for individual chunks.

    When no piece spans a word boundary, word encodings are cached to avoid recomputing them.
    """

    def __init__(self, model: bytes):
        self.lattice = Lattice(model)
        self._cache = WordCache(self.lattice.encode, capacity=500_000)

    def _first_word_end(self, text: str, start: int = 0) -> int:
        match = self.lattice.splits_at_spaces and _WORD_START_PATTERN.search(
            text, start
        )
        return match.start() if match else len(text)

    def _without_inner_words(self, body: str) -> str:
        """Drop a chunk's interior words. They add a constant to every matrix cell, so the best path is unchanged."""
        head_end = self._first_word_end(body, self.lattice.longest)
        return (
            body
            if head_end == len(body)
            else body[:head_end] + body[_LAST_WORD_START_PATTERN.match(body).end() :]
        )

    def _entries(self, chunks: list[dict]) -> list[tuple[int, int, int]]:
        """Return (chunk index, piece, overhang) for every possible entry state of each chunk."""
        lattice = self.lattice
        code_points, offsets = lattice.codes(
            [chunk["before"] + chunk["body"][: lattice.longest] for chunk in chunks]
        )
        starts, pieces = lattice.edges(code_points)
        chunk_indices = offsets.searchsorted(starts, "right") - 1
        boundaries = (offsets[:-1] + [len(chunk["before"]) for chunk in chunks])[
            chunk_indices
        ]
        overhangs = starts + lattice.lengths[pieces] - boundaries
        boundary_edges = np.column_stack([chunk_indices, pieces, overhangs])[
            (starts < boundaries) & (overhangs >= 0)
        ]
        return boundary_edges.tolist() + [
            (index, NO_PIECE, 0)
            for index, chunk in enumerate(chunks)
            if not chunk["before"]
        ]

    def transfer_matrices(self, chunks: list[dict]) -> list[Matrix]:
        entry_states = self._entries(chunks)
        spans = [
            self._without_inner_words(chunk["body"]) + chunk["after"]
            for chunk in chunks
        ]
        texts = [spans[index][overhang:] for index, _, overhang in entry_states]
        forward_passes = self.lattice.sweeps(
            texts, [piece for _, piece, _ in entry_states]
        )
        results = (
            (end, best_scores, last_pieces)
            for _, offsets, best_scores, last_pieces in forward_passes
            for end in (offsets[1:] - 1).tolist()
        )

        matrices: list[Matrix] = [{} for _ in chunks]
        for (index, piece, overhang), (end, best_scores, last_pieces) in zip(
            entry_states, results
        ):
            boundary = end - len(chunks[index]["after"])
            for position in range(boundary, end + 1):
                if (
                    best_scores[position] > -np.inf
                    and self.lattice.lengths[last_pieces[position]]
                    > position - boundary
                ):
                    state = (
                        _EDGE
                        if boundary == end
                        else int(last_pieces[position]) * _OVERHANGS
                        + position
                        - boundary
                    )
                    matrices[index][piece * _OVERHANGS + overhang, state] = float(
                        best_scores[position]
                    )
        return matrices

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of normalized texts that start at a word boundary."""
        if not self.lattice.splits_at_spaces:
            return self.lattice.encode(texts)
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        space_bytes = SPACE.encode()
        spaces = np.flatnonzero(data == space_bytes[0])
        spaces = spaces[
            (data[spaces + 1] == space_bytes[1]) & (data[spaces + 2] == space_bytes[2])
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[np.diff(spaces, prepend=-1) != len(space_bytes)]] = (
            is_boundary[offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._cache.encode(
            string_array(word_offsets, data), word_offsets.searchsorted(offsets)
        )

    def backtrace(self, chunks: list[dict]) -> pa.ListArray:
        """Return the ids of the pieces that start within each chunk, given its ``entry`` and ``exit`` states."""
        heads, tails = [], []
        for chunk in chunks:
            text = (chunk["body"] + chunk["after"][: chunk["exit"] % _OVERHANGS])[
                chunk["entry"] % _OVERHANGS :
            ]
            heads.append(text[: self._first_word_end(text)])
            tails.append(text[len(heads[-1]) :])
        prev_pieces = [chunk["entry"] // _OVERHANGS for chunk in chunks]
        segments = pa.concat_arrays(
            [self.lattice.encode(heads, prev_pieces), self.encode(tails)]
        )
        segments = segments.take(np.arange(len(segments)).reshape(2, -1).T.ravel())
        return list_array(
            lengths_to_offsets(list_lengths(segments))[::2], segments.flatten()
        )


class PieceCodec:
    """Encodes and decodes with a unigram or BPE model.

    BPE ids match the SentencePiece library exactly. Unigram ids can differ only when paths tie on score.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        model = Path(model_file).read_bytes()
        is_bpe(model)
        self._solver = WorkerCache(spark, _ChunkSolver, model)
        self._decoder = WorkerCache(spark, Decoder, model)

    def encode(
        self,
        docs: DataFrame,
        round_trip: bool = False,
        giant_bytes: int = 2**14,
        chunk_chars: int = 2**12,
        fan_out: int = 16,
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each document. A null or empty text yields an empty array.

        ``round_trip`` adds a ``decoded`` text column, avoiding the second Python process per task that
        ``decode`` would need. Texts larger than ``giant_bytes`` are distributed across the cluster in chunks;
        the size settings do not affect the token ids. Rows with a null id are dropped, rows are
        deduplicated by id, and empty input returns no rows.
        """
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        solver, decoder = self._solver, self._decoder
        schema = "doc_id long, ids array<int>" + ", decoded string" * round_trip

        def maybe_add_decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
            return (
                batch.append_column("decoded", decoder.get().decode(batch["ids"]))
                if round_trip
                else batch
            )

        def encode_small_docs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", _SLICE_BYTES):
                texts = list(
                    map(solver.get().lattice.normalize, batch["text"].to_pylist())
                )
                yield maybe_add_decoded(
                    pa.record_batch(
                        {"doc_id": batch["doc_id"], "ids": solver.get().encode(texts)}
                    )
                )

        docs = documents(docs)
        is_large = F.octet_length("text") > giant_bytes
        encoded_large_docs = self._encode_in_chunks(
            docs.filter(is_large), chunk_chars, fan_out
        )
        if round_trip:
            encoded_large_docs = encoded_large_docs.mapInArrow(
                lambda batches: map(maybe_add_decoded, batches), schema
            )
        return (
            docs.filter(~is_large)
            .mapInArrow(encode_small_docs, schema)
            .union(encoded_large_docs)
        )

    def _encode_in_chunks(
        self, docs: DataFrame, chunk_chars: int, fan_out: int
    ) -> DataFrame:
        solver = self._solver
        key_cols = ["doc_id", "part"]

        def split_into_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                lattice = solver.get().lattice
                overlap, chunk_size = lattice.longest, max(chunk_chars, lattice.longest)
                rows = [
                    (
                        doc_id,
                        start // chunk_size,
                        text[max(start - overlap, 0) : start],
                        text[start:end],
                        text[end : end + overlap],
                    )
                    for doc_id, raw_text in zip(
                        batch["doc_id"].to_pylist(), batch["text"].to_pylist()
                    )
                    for text in [lattice.normalize(raw_text)]
                    for start in range(0, max(len(text), 1), chunk_size)
                    for end in [start + chunk_size]
                ]
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows))),
                    [*key_cols, "before", "body", "after"],
                )

        def compute_transfer_matrices(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "body"):
                matrices = solver.get().transfer_matrices(batch.to_pylist())
                yield batch.select(key_cols).append_column(
                    "cells", _matrices_to_cells(matrices)
                )

        def backtrace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "body", _SLICE_BYTES):
                yield batch.select(key_cols).append_column(
                    "ids", solver.get().backtrace(batch.to_pylist())
                )

        chunks = docs.mapInArrow(split_into_chunks, _CHUNK_SCHEMA).repartition(
            num_shuffle_partitions(docs.sparkSession), *key_cols
        )
        with dropping_shuffle_files(docs.sparkSession):
            matrices = chunks.mapInArrow(
                compute_transfer_matrices,
                f"doc_id long, part long, cells {_CELLS_SQL_TYPE}",
            )
            matrices, metrics = checkpoint_with_metrics(
                matrices, n_parts="coalesce(max(part), 0) + 1"
            )
            states = checkpoint_df(_scan(matrices, metrics["n_parts"], fan_out))
        encoded_chunks = chunks.join(hint_shuffle_join(states), key_cols).mapInArrow(
            backtrace, "doc_id long, part long, ids array<int>"
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", "ids")))
        return (
            encoded_chunks.repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.flatten(sorted_parts["ids"]).alias("ids"))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token ids to normalized text. Null ids are skipped and invalid UTF-8 becomes U+FFFD.

        As in the SentencePiece library, a literal U+2581 decodes to a space.
        """
        decoder = self._decoder

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return decoder.get().decode(id_lists)

        return decode_pieces(ids)
