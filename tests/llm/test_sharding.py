import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm.queries import document_shards
from riskloom.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_noisy_docs_df,
    read_stored_texts,
)
from tests.support import collect_by_key


def assign_shards_sequentially(positions, ring):
    """Assign rows one at a time, each to the next shard clockwise on the hash ring that has spare capacity."""
    remaining_capacity = ring.capacities(len(positions), 0)
    shards = {}
    arcs = dict(zip(positions, ring.arcs(np.array(list(positions.values())))))
    for doc_id in sorted(
        positions,
        key=lambda row_id: (
            ring.insertion_order.index(arcs[row_id]),
            positions[row_id],
            row_id,
        ),
    ):
        shards[doc_id] = next(
            shard
            for shard in np.roll(ring.shards, -arcs[doc_id])
            if remaining_capacity[shard]
        )
        remaining_capacity[shards[doc_id]] -= 1
    return shards


def test_overflow_continues_clockwise_with_hot_key(spark):
    docs_df = make_docs_df(
        spark, {n: "hot" if n % 3 == 0 else f"text {n % 400}" for n in range(1003)}
    )
    ring = HashRing(7, 5)
    assignments = dict(
        assign_shards(docs_df, ring, key="text").select("doc_id", "shard").collect()
    )
    assert assignments == assign_shards_sequentially(
        dict(docs_df.select("doc_id", F.xxhash64("text")).collect()), ring
    )
    assert set(Counter(assignments.values()).values()) == {143, 144}


def test_adding_shard_reassigns_few_rows(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text")
    before, after = (
        collect_by_key(assign_shards(docs_df, HashRing(n), slack=0.05), "doc_id")
        for n in (24, 25)
    )
    assert (
        sum(before[doc_id].shard != after[doc_id].shard for doc_id in before)
        < 2 * 20_000 / 25
    )


def test_weights_are_balanced(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('x', 1 + id % 97) AS text"
    )
    loads = Counter()
    for row in assign_shards(docs_df, HashRing(6), weight=F.length("text")).collect():
        loads[row.shard] += 1 + row.doc_id % 97
    assert len(loads) == 6 and max(loads.values()) - min(loads.values()) <= 4 * 97


def test_document_shards_returns_metadata_for_every_document(spark, small_tables):
    rows = collect_by_key(document_shards(spark, small_tables), "doc_id")
    texts = read_stored_texts(small_tables)
    assert {doc_id: (row.size, row.text_crc32) for doc_id, row in rows.items()} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    sizes = Counter(row.shard for row in rows.values())
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in rows.values()} == {
        (s, slot) for s in sizes for slot in range(sizes[s])
    }


def test_writes_edge_case_rows_to_shards(spark, tmp_path):
    docs_df = make_noisy_docs_df(spark)
    write_shards(
        docs_df,
        assign_shards(docs_df, HashRing(3), key="text", weight=F.length("text")),
        str(tmp_path / "shards"),
    )
    written_rows = collect_by_key(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id"
    )
    assert {doc_id: row.text for doc_id, row in written_rows.items()} == EDGE_CASE_TEXTS


def test_handles_empty_input(spark):
    assert assign_shards(make_docs_df(spark, {}), HashRing(3)).collect() == []
