"""The task-local part of a signature tree (Deppisch, 1986) and its dual-tree traversal.

Each leaf is a token set. Every node stores the bitwise OR of its descendants' token bitmaps and the
range of their set sizes. A node pair is pruned if no two sets under it can reach the required overlap,
or if all of them are already connected. The latter keeps the cost of a near-duplicate cluster linear.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import lengths_to_offsets, list_lengths

_BITS_PER_TOKEN = 32


def build_bitmap(tokens: np.ndarray, n_bits: int) -> np.ndarray:
    """Return a byte-packed bitmap of ``n_bits`` bits in which each token sets one bit."""
    bits = np.zeros(n_bits, bool)
    bits[tokens % n_bits] = True
    return np.packbits(bits)


@dataclass(slots=True)
class _Node:
    """A tree node that summarises the token sets under it.

    ``hidden`` is the maximum number of tokens that a set loses to bitmap collisions. ``reach`` is an upper
    bound on a set's overlap with another set in this tree.
    """

    bits: int
    smallest: int
    largest: int
    hidden: int
    reach: int
    leaf: int
    children: tuple["_Node", ...] = ()
    connected: bool = True
    height: int = 0


class SignatureTrees:
    """In-memory signature trees that collect links between similar token sets.

    ``members`` has columns ``doc_id``, ``component``, ``reach`` and sorted ``tokens``. With ``every_link``,
    links do not merge components, so no pair is pruned for being already connected.
    """

    def __init__(self, members: pa.Table, threshold: Fraction, every_link: bool):
        self._every_link = every_link
        tokens = members["tokens"].combine_chunks()
        self._sets = np.split(
            tokens.flatten().to_numpy(), lengths_to_offsets(list_lengths(tokens))[1:-1]
        )
        self._ids, self._components, self._reaches = (
            members[c].to_pylist() for c in ("doc_id", "component", "reach")
        )
        self._width = _BITS_PER_TOKEN * (
            sum(map(len, self._sets)) // len(self._sets) + 1
        )
        self._part, self._whole = threshold.as_integer_ratio()
        self._parents = {component: component for component in self._components}
        self.links: list[list[int]] = []

    def build(self, rows: list[int]) -> _Node:
        """Build a balanced tree with leaves ordered by size bucket, then by lowest token, and return its root."""
        rows = sorted(
            rows,
            key=lambda row: (
                len(self._sets[row]).bit_length(),
                self._sets[row][0],
                self._ids[row],
            ),
        )
        level = list(map(self._leaf, rows))
        while len(level) > 1:
            level = [
                *map(self._above, level[::2], level[1::2]),
                *level[len(level) // 2 * 2 :],
            ]
        return level[0]

    def _leaf(self, row: int) -> _Node:
        bits = int.from_bytes(build_bitmap(self._sets[row], self._width))
        size = len(self._sets[row])
        return _Node(bits, size, size, size - bits.bit_count(), self._reaches[row], row)

    @staticmethod
    def _above(a: _Node, b: _Node) -> _Node:
        size_range = min(a.smallest, b.smallest), max(a.largest, b.largest)
        upper_bounds = max(a.hidden, b.hidden), max(a.reach, b.reach)
        return _Node(
            a.bits | b.bits,
            *size_range,
            *upper_bounds,
            a.leaf,
            (a, b),
            connected=False,
            height=a.height + 1,
        )

    def _root(self, node: _Node) -> int:
        component = self._components[node.leaf]
        while (parent := self._parents[component]) != component:
            self._parents[component], component = self._parents[parent], parent
        return component

    def _is_connected(self, node: _Node) -> bool:
        if not node.connected:
            node.connected = self._are_connected(*node.children)
        return node.connected

    def _are_connected(self, a: _Node, b: _Node) -> bool:
        return (
            self._root(a) == self._root(b)
            and self._is_connected(a)
            and self._is_connected(b)
        )

    def _is_enough(self, overlap: int, a: _Node, b: _Node) -> bool:
        return overlap * (self._whole + self._part) >= self._part * (
            a.smallest + b.smallest
        )

    def link_within(self, node: _Node) -> None:
        if not self._is_connected(node):
            for child in node.children:
                self.link_within(child)
            self.link_between(*node.children)

    def link_between(self, a: _Node, b: _Node) -> None:
        if not self._is_enough(min(a.largest, b.largest, a.reach, b.reach), a, b):
            return
        if not self._is_enough(
            (a.bits & b.bits).bit_count() + min(a.hidden, b.hidden), a, b
        ):
            return
        if self._are_connected(a, b):
            return
        if a.height < b.height:
            a, b = b, a
        for child in a.children:
            self.link_between(child, b)
        if not a.children:
            common_tokens = np.intersect1d(
                self._sets[a.leaf], self._sets[b.leaf], assume_unique=True
            )
            if self._is_enough(len(common_tokens), a, b):
                self.links.append(
                    sorted((self._ids[a.leaf], self._ids[b.leaf]), reverse=True)
                )
                if not self._every_link:
                    self._parents[self._root(a)] = self._root(b)
