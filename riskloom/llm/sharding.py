"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on the ring. A row is assigned to the first node clockwise from its
key whose shard has spare capacity. Rows are inserted arc by arc, and by position within an arc, so
the load per arc determines the assignment. Only those loads are collected to the driver, which uses
them to compute the offsets at which each arc overflows into another shard.
"""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import deduplicate_by_key
from riskloom.operators.frames import from_records
from riskloom.operators.ordered import with_row_number, running_totals
from riskloom.runtime import hint_shuffle_join, checkpoint_df


class HashRing:
    """A consistent-hash ring of virtual nodes in clockwise order. Arc ``k`` is the range that ends at node ``k``.

    A node's position depends only on its shard and index, so adding a shard does not move existing nodes.
    """

    def __init__(self, n_shards: int, virtual_nodes: int = 256):
        if n_shards < 1 or virtual_nodes < 1:
            raise ValueError("a ring needs at least one shard and one virtual node")
        nodes = sorted(
            (
                xxhash.xxh3_64_intdigest(f"{shard}/{vnode_id}".encode()) - 2**63,
                shard,
                vnode_id,
            )
            for shard in range(n_shards)
            for vnode_id in range(virtual_nodes)
        )
        self.n_shards = n_shards
        self.positions, self.shards, vnode_ids = map(np.array, zip(*nodes))
        self.insertion_order = np.lexsort((self.shards, vnode_ids)).tolist()

    def arcs(self, positions: np.ndarray) -> np.ndarray:
        return self.positions.searchsorted(positions) % len(self.positions)

    def capacities(self, total_load: int, slack: float) -> list[int]:
        """Return shard capacities that differ by at most one and sum to ``1 + slack`` times the total load."""
        base_capacity, remainder = divmod(
            total_load + int(total_load * slack), self.n_shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.n_shards)]

    def pour(
        self, arc_loads: Mapping[int, int], slack: float
    ) -> Iterator[dict[str, int]]:
        """Split each arc's load into ``[begin, end)`` ranges and allocate each range to a shard.

        Yields one range per arc, plus one each time a shard reaches capacity.
        """
        free_capacity = self.capacities(sum(arc_loads.values()), slack)
        for arc in self.insertion_order:
            offset, node = 0, arc
            while offset < arc_loads.get(arc, 0):
                shard = int(self.shards[node % len(self.shards)])
                if allocated := min(free_capacity[shard], arc_loads[arc] - offset):
                    yield {
                        "arc": arc,
                        "begin": offset,
                        "end": offset + allocated,
                        "shard": shard,
                    }
                    free_capacity[shard] -= allocated
                    offset += allocated
                node += 1


def assign_shards(
    docs: DataFrame,
    ring: HashRing,
    key: Column | str = "doc_id",
    weight: Column | None = None,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each document to a shard and return ``doc_id``, ``shard``, ``slot`` and ``home_shard``.

    ``slot`` is a contiguous, zero-based row number within the shard, in pseudorandom order.

    Without ``weight`` and ``slack``, shard row counts differ by at most one. With them, no shard
    exceeds ``1 + slack`` times the mean weight by more than the rows that straddle an overflow
    boundary. More slack keeps more rows in their home shard, so fewer move when the ring changes.

    Rows with the same ``key`` are co-located unless the shard reaches capacity partway through them,
    in which case smaller IDs are assigned first. Null is treated as a regular key, and a weight that
    is null or below 1 counts as 1. Rows with a null ID are dropped, the rest are deduplicated by ID,
    and empty input produces empty output.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")

    @F.arrow_udf("long")
    def find_arcs(positions: pa.Array) -> pa.Array:
        return pa.array(ring.arcs(positions.to_numpy()))

    load = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    keyed = deduplicate_by_key(docs).select(
        "doc_id", F.xxhash64(key).alias("position"), load.cast("long").alias("load")
    )
    keyed = checkpoint_df(keyed.withColumn("arc", find_arcs("position")))
    arc_loads = dict(keyed.groupBy("arc").sum("load").collect())
    ranges = from_records(
        docs.sparkSession,
        ring.pour(arc_loads, slack),
        "arc long, begin long, end long, shard int",
    )
    home_shards = (
        {"arc": arc, "home_shard": shard}
        for arc, shard in enumerate(ring.shards.tolist())
    )
    ranges = ranges.join(
        from_records(docs.sparkSession, home_shards, "arc long, home_shard int"), "arc"
    )

    # The ranges are small enough to broadcast: at most one per virtual node plus one per shard.
    cumulative = running_totals(
        keyed,
        ["arc"],
        ["position", "doc_id"],
        {"load": "load"},
        largest_group=sys.maxsize,
    )
    assigned = cumulative.join(F.broadcast(ranges), "arc").filter(
        "load_running - load BETWEEN begin AND end - 1"
    )
    with_sort_key = assigned.selectExpr(
        "doc_id", "shard", "home_shard", "xxhash64(shard, doc_id) AS draw"
    )
    numbered = with_row_number(
        with_sort_key, ["shard"], ["draw", "doc_id"], "slot", largest_group=sys.maxsize
    )
    return numbered.select("doc_id", "shard", "slot", "home_shard")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to a new Parquet dataset, partitioned by shard and sorted by slot.

    Any existing ``shard`` and ``slot`` columns are replaced.
    """
    shard_slots = hint_shuffle_join(assignments.select("doc_id", "shard", "slot"))
    sharded_docs = (
        deduplicate_by_key(docs).drop("shard", "slot").join(shard_slots, "doc_id")
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
