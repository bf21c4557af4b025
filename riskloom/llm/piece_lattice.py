"""A SentencePiece model as a max-plus lattice, whose best path is the encoding of a text.

Each edge is an occurrence of a piece. In a unigram model, its weight is the piece's score. A BPE encoding
is the unique segmentation in which every adjacent pair of pieces re-encodes to the same pair (Berglund
and van der Merwe, 2023), so a BPE edge has weight 0 after a compatible piece and minus infinity otherwise.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import (
    lengths_to_offsets,
    list_array,
    list_lengths,
    chunk_by_size,
)

SPACE = "▁"
NO_PIECE = -1

# Model protobuf: field numbers of the trainer spec and its model type, then the unigram and BPE enum values.
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2
# Field numbers of the pieces and the piece type, then the enum value for a user-defined symbol.
_PIECES, _PIECE_KIND, _USER_DEFINED = 1, 3, 4
# Subtracted from the lowest piece score to score an unknown character.
_UNKNOWN_PENALTY = 10.0

_CODE_BITS = 21
_GAP = 2**_CODE_BITS - 1
_PAIR_SLOTS = 4_000_037
_CHARS_PER_SWEEP = 2**17
_IDS_PER_CHUNK = 2**19


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _read_proto_field(message: bytes, field_number: int) -> Iterator[int | bytes]:
    """Yield every value of the given field in a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        if tag >> 3 == field_number:
            yield value


def is_bpe(model: bytes) -> bool:
    """Return True for BPE and False for unigram. Raises ``ValueError`` if the lattice cannot represent the model."""
    model_type = [
        _UNIGRAM,
        *(
            value
            for spec in _read_proto_field(model, _TRAINER_SPEC)
            for value in _read_proto_field(spec, _MODEL_TYPE)
        ),
    ][-1]
    if model_type not in (_UNIGRAM, _BPE) or any(
        _USER_DEFINED in _read_proto_field(p, _PIECE_KIND)
        for p in _read_proto_field(model, _PIECES)
    ):
        raise ValueError(
            "only unigram and BPE models without user-defined symbols are supported"
        )
    return model_type == _BPE


class Decoder:
    """Decodes token ids to text using a lookup table of surface forms."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)

        def piece_to_bytes(piece_id: int) -> bytes:
            if processor.is_byte(piece_id):
                return bytes([int(processor.id_to_piece(piece_id)[1:-1], 16)])
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return processor.id_to_piece(piece_id).replace(SPACE, " ").encode()

        self._surfaces = pa.array(
            map(piece_to_bytes, range(processor.vocab_size())), pa.binary()
        )
        self._added_prefix = b" " if processor.normalize("a").startswith(SPACE) else b""

    def _decode(self, ids: pa.Array) -> pa.Array:
        parts = list_array(
            lengths_to_offsets(list_lengths(ids)),
            self._surfaces.take(ids.flatten()).fill_null(b""),
        )
        joined = pc.binary_join(parts, pa.scalar(b"")).to_pylist()
        return pa.array(
            [
                text.removeprefix(self._added_prefix).decode(errors="replace")
                for text in joined
            ]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        texts = [
            self._decode(ids[start:end])
            for start, end in chunk_by_size(list_lengths(ids), _IDS_PER_CHUNK)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()


class Lattice:
    """Runs a vectorized Viterbi search over a batch of normalized texts, one character position at a time."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.vocab_size()))
        self.normalize = processor.normalize
        self._is_bpe = is_bpe(model)
        self._unknown = processor.unk_id()
        self._pieces = processor.id_to_piece(all_ids)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        self._score_of = {
            self._pieces[piece_id]: processor.get_score(piece_id)
            for piece_id in normal_ids
        }

        self._scores = np.full(
            len(all_ids), min(self._score_of.values()) - _UNKNOWN_PENALTY
        )
        self._scores[normal_ids] = list(self._score_of.values())
        self.lengths = np.ones(len(all_ids), np.int64)
        self.lengths[normal_ids] = list(map(len, self._score_of))
        self.longest = int(self.lengths.max())
        self.splits_at_spaces = not any(
            re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._score_of
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        prefixes = sorted(
            {
                piece[:end]
                for piece in self._score_of
                for end in range(1, len(piece) + 1)
            }
        )
        prefix_to_node = {
            prefix: node for node, prefix in enumerate(["", *prefixes], -1)
        }
        piece_to_id = {self._pieces[piece_id]: piece_id for piece_id in normal_ids}
        self._trie = pd.Index(
            [
                prefix_to_node[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._piece_at = np.array(
            [piece_to_id.get(prefix, NO_PIECE) for prefix in [*prefixes, ""]], np.int32
        )
        self._pairs = np.zeros(_PAIR_SLOTS, np.int64)

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges naively. Intended for short inputs made of two pieces."""
        symbols = list(text)
        while merges := [
            (self._score_of[pair], -index)
            for index, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in self._score_of
        ]:
            index = -max(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    def _may_follow(self, pair_key: int) -> bool:
        ids = (pair_key >> 24) + NO_PIECE, (pair_key & 0xFFFFFF) + NO_PIECE
        texts = [
            self._pieces[piece_id]
            for piece_id in ids
            if piece_id not in (NO_PIECE, self._unknown)
        ]
        return self._merged("".join(texts)) == texts

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return edge weights given the preceding pieces. BPE pair compatibility is cached in each entry's low bit."""
        if not self._is_bpe:
            return self._scores[pieces]
        pair_keys = (prev_pieces.astype(np.int64) - NO_PIECE) << 24 | (
            pieces - NO_PIECE
        )
        cache_entries = self._pairs[pair_keys % _PAIR_SLOTS]
        if (is_miss := cache_entries >> 1 != pair_keys).any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = new_keys << 1 | np.fromiter(
                map(self._may_follow, new_keys.tolist()), bool
            )
            self._pairs[new_keys % _PAIR_SLOTS], cache_entries[is_miss] = (
                new_entries,
                new_entries[inverse],
            )
        return np.where(cache_entries & 1, 0.0, -np.inf)

    @staticmethod
    def codes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points and text offsets. Each text ends with a sentinel that no piece spans."""
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.int32
        ).copy()
        code_points[offsets[1:] - 1] = _GAP
        return code_points, offsets

    def edges(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every edge. Out-of-vocabulary characters get the unknown id."""
        starts = np.flatnonzero(code_points != _GAP)
        nodes = np.full(len(starts), -1)
        matches = []
        for depth in range(self.longest):
            nodes = self._trie.get_indexer(
                nodes << _CODE_BITS | code_points[starts + depth]
            )
            pieces = self._piece_at[nodes]
            if not depth:
                pieces[pieces == NO_PIECE] = self._unknown
            matches.append((starts[pieces != NO_PIECE], pieces[pieces != NO_PIECE]))
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
        starts, pieces = map(np.concatenate, zip(*matches))
        return starts, pieces

    def sweeps(
        self, texts: Sequence[str], prev_pieces: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the Viterbi forward pass in batches. ``prev_pieces`` holds the piece preceding each text.

        Yields each batch's code points and text offsets and, for each position, the best path score
        and the last piece on that path.
        """
        for batch_start, batch_end in chunk_by_size(
            np.fromiter(map(len, texts), np.int64) + 1, _CHARS_PER_SWEEP
        ):
            code_points, offsets = self.codes(texts[batch_start:batch_end])
            starts, pieces = self.edges(code_points)
            steps = starts - np.repeat(offsets[:-1], np.diff(offsets))[starts]
            order = steps.astype(np.min_scalar_type(steps.max(initial=0))).argsort(
                kind="stable"
            )
            starts, pieces = starts[order], pieces[order]
            ends = starts + self.lengths[pieces]

            best_scores = np.full(len(code_points), -np.inf)
            last_pieces = np.full(len(code_points), NO_PIECE, np.int32)
            best_scores[offsets[:-1]], last_pieces[offsets[:-1]] = (
                0,
                prev_pieces[batch_start:batch_end],
            )
            for low, high in pairwise(lengths_to_offsets(np.bincount(steps)).tolist()):
                start = starts[low:high]
                stop = ends[low:high]
                piece = pieces[low:high]
                scores = best_scores[start] + self._weights(last_pieces[start], piece)
                is_better = scores > best_scores[stop]
                best_scores[stop[is_better]], last_pieces[stop[is_better]] = (
                    scores[is_better],
                    piece[is_better],
                )
            yield code_points, offsets, best_scores, last_pieces

    def encode(
        self, texts: Sequence[str], prev_pieces: Sequence[int] | None = None
    ) -> pa.ListArray:
        """Encode each text by backtracking along its best path."""
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for code_points, offsets, _, last_pieces in self.sweeps(
            texts, [NO_PIECE] * len(texts) if prev_pieces is None else prev_pieces
        ):
            on_path = np.zeros(len(code_points), bool)
            positions, starts = offsets[1:] - 1, offsets[:-1]
            while (is_active := positions > starts).any():
                positions = positions[is_active]
                starts = starts[is_active]
                on_path[positions] = True
                positions = positions - self.lengths[last_pieces[positions]]
            encoded.append(
                self._spelled(
                    code_points, offsets, last_pieces, np.flatnonzero(on_path)
                )
            )
        return pa.concat_arrays(encoded)

    def _spelled(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        last_pieces: np.ndarray,
        ends: np.ndarray,
    ) -> pa.ListArray:
        """Return the token ids of the edges ending at ``ends``.

        Unknown characters use byte fallback. If the model has no byte pieces, each run becomes one unknown id.
        """
        is_unknown = last_pieces[ends] == self._unknown
        repeats = np.ones(len(ends), np.int64)
        if self._byte_ids[0] == self._unknown:
            repeats[is_unknown] = last_pieces[ends[is_unknown] - 1] != self._unknown
            ids = np.repeat(last_pieces[ends], repeats)
        else:
            unknown_code_points = code_points[ends[is_unknown] - 1]
            repeats[is_unknown] = 1 + np.digitize(
                unknown_code_points, [0x80, 0x800, 0x10000]
            )
            ids = np.repeat(last_pieces[ends], repeats)
            utf8 = np.frombuffer(
                unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[np.repeat(is_unknown, repeats)] = self._byte_ids[utf8]
        return list_array(lengths_to_offsets(repeats)[ends.searchsorted(offsets)], ids)
