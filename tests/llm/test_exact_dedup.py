import hashlib
import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm.exact_dedup import HashIndex, find_exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, make_noisy_docs_df
from tests.support import collect_by_key


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_handles_edge_case_rows(spark):
    texts = EDGE_CASE_TEXTS | {
        20: "tie\t tie\r\ntie",
        21: " tie tie tie",
        22: "Tie tie tie",
        23: "\x0b",
        24: "tie tie tie",
    }
    assert collect_by_key(
        find_exact_duplicates(make_noisy_docs_df(spark, texts)), "doc_id"
    ) == brute_force_exact_dedup(texts)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_docs_df(spark, {})).collect() == []


def test_chains_hash_collisions_and_splits_hot_key_across_pages(spark, tmp_path):
    texts = {
        doc_id: "hot  text" if doc_id % 3 == 1 else f"text {doc_id % 200}"
        for doc_id in range(900)
    }
    HashIndex.build(
        make_docs_df(spark, texts),
        str(tmp_path / "index"),
        bucket_capacity=2,
        key_bits=4,
    )
    index = HashIndex.open(spark, str(tmp_path / "index"))
    assert collect_by_key(index.groups(), "doc_id") == brute_force_exact_dedup(texts)

    entries = index.entries().collect()
    assert max(entry.link for entry in entries) > 3
    assert max(Counter((entry.key, entry.page) for entry in entries).values()) < 150
    probes_df = make_docs_df(
        spark, {1: "hot\ntext", 2: "text 5", 3: "text 500", 4: None}
    )
    assert dict(index.lookup(probes_df).collect()) == {1: 1, 2: 5, 3: None, 4: None}


def test_directory_doubles_only_until_no_bucket_overflows(spark, tmp_path):
    index = HashIndex.build(
        make_docs_df(spark, {n: str(n) for n in range(500)}),
        str(tmp_path / "index"),
        bucket_capacity=8,
    )
    slots = collect_by_key(index.directory(), "slot")
    sizes = Counter(entry.bucket for entry in index.entries().collect())
    assert sorted(slots) == list(range(2**index.depth)) and max(sizes.values()) <= 8
    assert len({slot.local_depth for slot in slots.values()}) > 1
    for bucket, n_slots in Counter(slot.bucket for slot in slots.values()).items():
        assert n_slots == 2 ** (index.depth - slots[bucket].local_depth)
        pre_split_size = sum(
            size
            for other, size in sizes.items()
            if other // (2 * n_slots) == bucket // (2 * n_slots)
        )
        assert pre_split_size > 8


def test_rejects_invalid_key_bits(spark, tmp_path):
    with pytest.raises(ValueError, match="key_bits"):
        HashIndex.build(make_docs_df(spark, {}), str(tmp_path / "index"), key_bits=0)
