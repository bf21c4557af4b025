"""Recompression of word sequences (Jeż, 2015) and anchor selection for sliding windows of words.

Each round replaces every run of a repeated symbol with a new symbol, then does the same for every
adjacent "left"/"right" pair. A symbol's ID and its left/right assignment are derived from its content
hash and the round, so IDs are globally consistent without a dictionary and a round needs no shuffle.

Whether a symbol is created depends only on a few surrounding words, its context. Identical windows
therefore have the same interior symbols, i.e. those whose context is contained in the window.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.words import combine_hashes, mix64, span_hashes

_LEVEL_BITS = 4


class Symbols(NamedTuple):
    """Symbol hashes (``names``) in text order. Symbol ``k`` depends on words ``first[k]`` through ``last[k]``."""

    names: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def first_of_previous(self) -> np.ndarray:
        return np.append(np.int32(-1), self.first[:-1])

    def last_of_next(self) -> np.ndarray:
        return np.append(self.last[1:], np.int32(2**30))


def compress_runs(symbols: Symbols) -> Symbols:
    """Collapse each run into one symbol. Its context includes both neighbours, as they define the run's boundaries."""
    starts = np.flatnonzero(np.append(True, symbols.names[1:] != symbols.names[:-1]))
    lengths = np.diff(starts, append=len(symbols.names))
    hashes = symbols.names[starts]
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = combine_hashes(hashes[runs], mix64(lengths[runs].view(np.uint64)))
    return Symbols(
        hashes,
        symbols.first_of_previous()[starts],
        symbols.last_of_next()[starts + lengths - 1],
    )


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Merge each adjacent left/right pair into one symbol.

    A left symbol depends on the next symbol and a right symbol on the previous one, even if they are not merged.
    """
    is_left = (symbols.names >> level & 1).astype(bool)
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    hashes = symbols.names[starts]
    pairs = np.flatnonzero(is_pair_start[starts])
    hashes[pairs] = combine_hashes(hashes[pairs], symbols.names[starts[pairs] + 1])
    first = np.where(is_left, symbols.first, symbols.first_of_previous())
    last = np.where(is_left, symbols.last_of_next(), symbols.last)
    return Symbols(hashes, first[starts], last[starts])


def recompress(word_hashes: np.ndarray, rounds: int) -> list[Symbols]:
    """Return the symbols at every level, starting with the word hashes at level 0."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    levels = [Symbols(word_hashes, positions, positions)]
    for level in range(rounds):
        levels.append(compress_pairs(compress_runs(levels[-1]), level))
    return levels


def estimate_rounds(window_size: int) -> int:
    """Estimate the rounds needed for a typical context of just under half a window, so many windows share an anchor."""
    return min(max(1, round(2 * np.log2(window_size / 10))), 2**_LEVEL_BITS - 1)


def find_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sliding window's anchor hash and the start position of the anchor's context.

    The anchor is the highest-level interior symbol, hashed together with its context. Ties are broken
    by smallest hash, then by earliest position. Identical windows have the same anchor at the same
    offset.
    """
    rounds = estimate_rounds(window_size)
    offset_bits = window_size.bit_length()
    levels = recompress(word_hashes, rounds)
    depths = np.repeat(
        np.arange(rounds, dtype=np.uint64)[::-1],
        [len(level.names) for level in levels[1:]],
    )
    symbol_hashes, first, last = map(np.concatenate, zip(*levels[1:]))
    candidates = np.flatnonzero((first >= 0) & (last - first < window_size))
    candidates = candidates[
        (last - first)[candidates]
        .astype(np.min_scalar_type(window_size))
        .argsort(kind="stable")
    ]
    first, last = first[candidates], last[candidates]

    def pack_ranks(hashes: np.ndarray, depth: np.ndarray | np.uint64) -> np.ndarray:
        return (
            depth << (64 - _LEVEL_BITS)
            | hashes >> (_LEVEL_BITS + offset_bits) << offset_bits
        )

    ranks = pack_ranks(
        combine_hashes(
            symbol_hashes[candidates], span_hashes(word_hashes, first, last + 1)
        ),
        depths[candidates],
    )
    width_bounds = (last - first).searchsorted(np.arange(window_size + 1))
    # min_ranks[k] is the best rank among symbols with context within words k to k + width. Its low bits hold the offset.
    min_ranks = pack_ranks(word_hashes, np.uint64(rounds))
    for width in range(1, window_size):
        min_ranks = np.minimum(min_ranks[:-1], min_ranks[1:] + 1)
        width_slice = slice(width_bounds[width], width_bounds[width + 1])
        np.minimum.at(min_ranks, first[width_slice], ranks[width_slice])
    offsets = (min_ranks & (2**offset_bits - 1)).view(np.int64)
    return (min_ranks >> offset_bits).view(np.int64), np.arange(
        len(min_ranks)
    ) + offsets
