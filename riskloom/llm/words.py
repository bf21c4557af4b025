"""Vectorized whitespace tokenization of text batches, word sequence hashing, and a cache of encoded words."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.batches import lengths_to_offsets, list_array, list_lengths

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * np.uint64(_GOLDEN_RATIO_64) + second)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a position-independent 64-bit hash of each ``hashes[start:end]``. ``seed`` selects the hash function."""
    base = pow(_GOLDEN_RATIO_64, 2 * seed + 1, 2**64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        combine_hashes(hashes, seed) * _powers(base, len(hashes)), out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(pow(base, -1, 2**64), len(prefix_sums))[starts]
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of all texts, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace.

    Word ``k`` is ``strings[k]``, with bytes ``data[starts[k]:ends[k]]``. Text ``t`` contains the words
    from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    strings: pa.StringArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = text_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data,
            starts,
            ends,
            starts.searchsorted(text_offsets),
            string_array(lengths_to_offsets(ends - starts), data[is_word_byte]),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        encoded = pc.dictionary_encode(self.strings.view(pa.binary()))
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            encoded.indices.to_numpy()
        ]


class WordCache:
    """Encodes texts word by word, calling ``encode`` only on cache misses.

    At most ``capacity`` words are cached between calls. The newest entries are evicted first, since
    frequent words tend to appear early.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], capacity: int = 800_000
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.StringArray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token IDs of each text, where text ``t`` is ``words[offsets[t]:offsets[t + 1]]``."""
        encoded = pc.dictionary_encode(words)
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            uncached_words = encoded.dictionary.take(misses)
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode(
                        uncached_words.to_numpy(zero_copy_only=False).tolist()
                    ),
                ]
            )
        ids_per_word = self._ids.take(cache_indices[encoded.indices.to_numpy()])
        while (
            len(self._words) > self._capacity or self._ids.nbytes > 64 * self._capacity
        ):
            self._words, self._ids = (
                self._words[: len(self._words) * 3 // 4],
                self._ids[: len(self._ids) * 3 // 4],
            )
        return list_array(
            lengths_to_offsets(list_lengths(ids_per_word))[offsets],
            ids_per_word.flatten(),
        )
