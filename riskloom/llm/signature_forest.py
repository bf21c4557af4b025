"""Distributed traversal of signature trees of any size.

Each task processes a block of a tree's members, bounded by member and token count. Most trees fit in
one block. A larger tree is first traversed in random blocks, which cheaply connects clusters of
near-duplicates. If it still has multiple components, its blocks become the leaves of upper levels
stored as DataFrames. Joins traverse those levels top-down to find the block pairs that may contain
additional links.
"""

import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.signature_tree import SignatureTrees, build_bitmap
from riskloom.operators.frames import aggregate
from riskloom.operators.ordered import running_totals
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.runtime import (
    broadcast_if_small,
    hint_shuffle_join,
    checkpoint_with_count,
    checkpoint_with_metrics,
    num_shuffle_partitions,
    checkpoint_df,
)

# Minimum number of tokens that a member contributes to the size of its block.
_MEMBER_TOKENS = 8192
_FAN_OUT = 8
_UPPER_BITS = 2**17
_NODE_SCHEMA = """tree long, node long, bits array<long>, smallest long, largest long, hidden long, reach long,
            lowest long, highest long"""
_PARENT_AGGREGATES = {
    "bits": f"""aggregate(collect_list(bits), array_repeat(0L, {_UPPER_BITS // 64}),
                          (so_far, more) -> zip_with(so_far, more, (p, q) -> p | q))""",
    **{name: f"min({name})" for name in ("smallest", "lowest")},
    **{name: f"max({name})" for name in ("largest", "hidden", "reach", "highest")},
}


def _traverse(members: DataFrame, threshold: Fraction, every_link: bool) -> DataFrame:
    """Find links within each (``tree``, ``task``) group of ``members``, or between its sides if it has two."""

    def find_links(table: pa.Table) -> pa.Table:
        trees = SignatureTrees(table, threshold, every_link)
        sides = table["side"].to_numpy()
        roots = [
            trees.build(np.flatnonzero(sides == side).tolist())
            for side in np.unique(sides)
        ]
        link_fn = trees.link_between if len(roots) == 2 else trees.link_within
        link_fn(*roots)
        return pa.table(
            list(np.array(trees.links, np.int64).reshape(-1, 2).T),
            ["doc_id", "other_id"],
        )

    # Assign a tree's tasks to consecutive partitions to avoid skew from hash collisions.
    n_partitions = num_shuffle_partitions(members.sparkSession)
    partition_id = (
        F.pmod(F.hash("tree") + F.col("task"), n_partitions).cast("int").alias("owner")
    )
    projected = members.select(
        partition_id, "tree", "task", "side", "doc_id", "component", "reach", "tokens"
    )
    tasks = projected.repartitionById(n_partitions, "owner").groupBy(
        "owner", "tree", "task"
    )
    return tasks.applyInArrow(find_links, "doc_id long, other_id long")


def _summarise_block(block: pa.Table) -> pa.Table:
    """Build the summary node for a block. ``lowest`` and ``highest`` are its minimum and maximum component IDs."""
    bits = np.zeros(_UPPER_BITS // 8, np.uint8)
    max_collisions = 0
    for tokens in block["tokens"]:
        bitmap = build_bitmap(tokens.values.to_numpy(), _UPPER_BITS)
        bits = bits | bitmap
        max_collisions = max(
            max_collisions, len(tokens) - int(np.bitwise_count(bitmap).sum())
        )
    size_range = pc.min_max(pc.list_value_length(block["tokens"])).as_py()
    component_range = pc.min_max(block["component"]).as_py()
    node = {
        "tree": block["tree"][0].as_py(),
        "node": block["block"][0].as_py(),
        "bits": bits.view(np.int64),
        "smallest": size_range["min"],
        "largest": size_range["max"],
        "hidden": max_collisions,
        "reach": pc.max(block["reach"]).as_py(),
        "lowest": component_range["min"],
        "highest": component_range["max"],
    }
    return pa.Table.from_pylist([node])


def _find_candidate_pairs(
    nodes: DataFrame, n_nodes: int, threshold: Fraction
) -> DataFrame:
    """Return the node pairs ``i <= j`` that are not pruned at this level or at any ancestor level."""
    if n_nodes <= _FAN_OUT:
        parent_pairs = nodes.filter("node = 0").selectExpr(
            "tree", "node AS i", "node AS j"
        )
    else:
        parents = aggregate(
            nodes.withColumn("node", F.expr(f"node DIV {_FAN_OUT}")),
            ["tree", "node"],
            **_PARENT_AGGREGATES,
        )
        parent_pairs = _find_candidate_pairs(
            checkpoint_df(parents), -(-n_nodes // _FAN_OUT), threshold
        )
    pairs = parent_pairs
    for id_col in "ij":
        pairs = pairs.withColumn(
            id_col,
            F.explode(
                F.sequence(F.col(id_col) * _FAN_OUT, (F.col(id_col) + 1) * _FAN_OUT - 1)
            ),
        )
    pairs = pairs.filter("i <= j")
    for id_col, alias in {"i": "a", "j": "b"}.items():
        summaries = nodes.selectExpr(
            "tree", f"node AS {id_col}", f"struct(*) AS {alias}"
        )
        pairs = pairs.join(hint_shuffle_join(summaries), ["tree", id_col])

    numerator, denominator = threshold.as_integer_ratio()
    common_bits = "aggregate(zip_with(a.bits, b.bits, (p, q) -> bit_count(p & q)), 0L, (n, more) -> n + more)"
    max_overlap = f"least(a.largest, b.largest, a.reach, b.reach, {common_bits} + least(a.hidden, b.hidden))"
    spans_components = "least(a.lowest, b.lowest) < greatest(a.highest, b.highest)"
    may_meet_threshold = f"{max_overlap} * {denominator + numerator} >= {numerator} * (a.smallest + b.smallest)"
    return pairs.filter(f"{spans_components} AND {may_meet_threshold}").select(
        "tree", "i", "j"
    )


def _build_block_pair_tasks(
    members: DataFrame, token_sets: DataFrame, block_tokens: int, threshold: Fraction
) -> DataFrame:
    """Sort each tree's members by component, split them into blocks and create one task per candidate block pair."""
    load_exprs = {"load": f"least(load, {block_tokens})"}
    cumulative = running_totals(
        members,
        ["tree"],
        ["component", "doc_id"],
        load_exprs,
        largest_group=sys.maxsize,
    )
    assignments, metrics = checkpoint_with_metrics(
        cumulative.selectExpr(
            "tree",
            f"(load_running - 1) DIV {block_tokens} AS block",
            "doc_id",
            "component",
            "reach",
        ),
        n_blocks="max(block) + 1",
        n_bytes="80 * count(*)",
    )
    blocks = checkpoint_df(
        token_sets.join(broadcast_if_small(assignments, metrics["n_bytes"]), "doc_id")
    )
    nodes = checkpoint_df(
        blocks.groupBy("tree", "block").applyInArrow(_summarise_block, _NODE_SCHEMA)
    )
    task_blocks = _find_candidate_pairs(
        nodes, metrics["n_blocks"], threshold
    ).selectExpr(
        "tree",
        f"i * {metrics['n_blocks']} + j AS task",
        "posexplode(array_distinct(array(i, j))) AS (side, block)",
    )
    return blocks.join(hint_shuffle_join(task_blocks), ["tree", "block"])


class SignatureForest:
    """A distributed collection of signature trees for finding similar token sets.

    ``members`` has columns ``tree``, ``doc_id``, ``size`` and ``reach``; ``token_sets`` has ``doc_id`` and ``tokens``.
    """

    def __init__(
        self,
        members: DataFrame,
        token_sets: DataFrame,
        threshold: Fraction,
        block_size: int,
    ):
        self._sets = token_sets
        self._threshold = threshold
        self._block_tokens = block_size * _MEMBER_TOKENS
        members, n_members = checkpoint_with_count(
            members.withColumn("load", F.greatest("size", F.lit(_MEMBER_TOKENS)))
        )
        tree_stats = aggregate(
            members,
            ["tree"],
            count="count(*)",
            n_blocks=f"ceil(sum(load) / {self._block_tokens})",
        )
        self._hot = find_hot_keys(tree_stats, "tree", n_members)
        non_singletons = salted_join(
            members, tree_stats.filter("count > 1"), "tree", ["doc_id"], hot=self._hot
        )
        self._members, metrics = checkpoint_with_metrics(
            non_singletons, in_large_trees="count_if(n_blocks > 1)"
        )
        self._has_large_trees = metrics["in_large_trees"] > 0

    def _links_in_random_blocks(
        self, members: DataFrame, every_link: bool
    ) -> DataFrame:
        """Find links within random blocks. Each member is hashed to two, so clusters connect across blocks."""
        block_ids = (
            F.pmod(F.xxhash64("tree", "doc_id", F.lit(seed)), "n_blocks")
            for seed in range(2)
        )
        tasks = members.join(hint_shuffle_join(self._sets), "doc_id").withColumns(
            {
                "task": F.explode(F.array_distinct(F.array(*block_ids))),
                "side": F.lit(0),
                "component": F.col("doc_id"),
            }
        )
        return _traverse(tasks, self._threshold, every_link)

    def _links_in_whole_trees(self, members: DataFrame, every_link: bool) -> DataFrame:
        """Find links in all candidate block pairs, using larger blocks because each is shuffled once per pair."""
        tasks = _build_block_pair_tasks(
            members, self._sets, 4 * self._block_tokens, self._threshold
        )
        return _traverse(tasks, self._threshold, every_link)

    def every_link(self) -> tuple[DataFrame, DataFrame]:
        """Return all distinct pairs of similar sets within each tree, and their ``connected_components``."""
        links = self._links_in_random_blocks(
            self._members.filter("n_blocks = 1"), every_link=True
        )
        if self._has_large_trees:
            large_trees = self._members.filter("n_blocks > 1").withColumn(
                "component", F.col("doc_id")
            )
            links = links.union(
                self._links_in_whole_trees(large_trees, every_link=True)
            )
        links = checkpoint_df(links.distinct())
        return links, connected_components(links)

    def spanning_links(self) -> tuple[DataFrame, DataFrame]:
        """Return enough links to connect all similar sets within each tree, and their ``connected_components``."""
        links = checkpoint_df(
            self._links_in_random_blocks(self._members, every_link=False)
        )
        components = connected_components(links)
        if not self._has_large_trees:
            return links, components

        large_trees = self._members.filter("n_blocks > 1").join(
            hint_shuffle_join(components), "doc_id", "left"
        )
        large_trees = checkpoint_df(
            large_trees.withColumn("component", F.coalesce("component_id", "doc_id"))
        )
        disconnected = aggregate(
            large_trees, ["tree"], is_mixed="min(component) < max(component)"
        ).filter("is_mixed")
        pending, n_pending = checkpoint_with_count(
            salted_join(large_trees, disconnected, "tree", ["doc_id"], hot=self._hot)
        )
        if not n_pending:
            return links, components
        new_links, n_new_links = checkpoint_with_count(
            self._links_in_whole_trees(pending, every_link=False)
        )
        return links.union(new_links), (
            connected_components(components.union(new_links))
            if n_new_links
            else components
        )
