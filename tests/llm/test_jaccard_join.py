import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_noisy_docs_df,
    generate_words,
    split_words,
)
from tests.support import collect_by_key


def brute_force_jaccard_join(texts, n_words=5, threshold=0.8):
    """Compare all document pairs and return the expected group rows and all near-duplicate links."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, bool(words)))
        }
    links = {
        frozenset(pair)
        for pair in combinations(shingles, 2)
        for a, b in [map(shingles.get, pair)]
        if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }
    component = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in links:
        if component[a] is not component[b]:
            component |= dict.fromkeys(merged := component[a] | component[b], merged)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min(component[doc_id]))
        for doc_id in shingles
    }, links


def apply_random_edits(rng, words, n_edits, vocab_size):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocab_size
        )
    return words


@pytest.mark.parametrize(
    ("n_words", "threshold", "block_size"), [(5, 0.8, 256), (5, 0.8, 1), (1, 0.55, 2)]
)
def test_groups_near_threshold_match_brute_force(spark, n_words, threshold, block_size):
    rng = random.Random(block_size)
    passage, corpus = generate_words(rng, 60), []
    for length, size in [(8, 10), (30, 25), (70, 90), (400, 15)]:
        original = generate_words(rng, length)
        corpus += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 20), 3)
            for _ in range(size)
        ]
    corpus += [passage + generate_words(rng, rng.randrange(40)) for _ in range(60)]
    corpus += [generate_words(rng, 12, 25) for _ in range(100)]
    texts = dict(zip(rng.sample(range(10**6), len(corpus)), map(" ".join, corpus)))

    result = find_near_duplicates(
        make_docs_df(spark, texts).repartition(3), n_words, threshold, block_size
    )
    expected_rows, links = brute_force_jaccard_join(texts, n_words, threshold)
    assert collect_by_key(result.groups, "doc_id") == expected_rows
    assert set(map(frozenset, result.links.collect())) <= links


def test_every_link_option_lists_and_counts_links(spark):
    rng = random.Random(10)
    originals = [generate_words(rng, 60)] * 5 + [generate_words(rng, 90), []]
    texts = {
        n: " ".join(words and apply_random_edits(rng, words, 2, 3))
        for n, words in enumerate(rng.choices(originals, k=80))
    }
    result = find_near_duplicates(
        make_docs_df(spark, texts), block_size=3, every_link=True
    )
    expected_rows, links = brute_force_jaccard_join(texts)
    assert collect_by_key(result.groups, "doc_id") == {
        n: (*row, sum(n in link for link in links)) for n, row in expected_rows.items()
    }
    canonical_ids = {
        min(n for n in texts if texts[n] == text) for text in texts.values()
    }
    assert (
        {link for link in links if link <= canonical_ids}
        <= set(map(frozenset, result.links.collect()))
        <= links
    )


def test_link_count_is_linear_for_large_near_duplicate_group(spark):
    words = generate_words(random.Random(7), 80)
    result = find_near_duplicates(
        make_docs_df(spark, {n: " ".join([*words, f"own{n}"]) for n in range(1500)}),
        block_size=64,
    )
    assert result.groups.groupBy("component_id").count().collect() == [(0, 1500)]
    assert result.links.count() < 2 * 1500


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    words = [f"t{i}" for i in range(14)]
    texts = EDGE_CASE_TEXTS | {
        20: "ONE",
        21: "É",
        22: "é",
        23: EDGE_CASE_TEXTS[2**62] + " more",
    }
    texts |= {30: " ".join(words), 31: " ".join(words[:12]), 32: " ".join(words[3:])}
    expected_rows, _ = brute_force_jaccard_join(texts)
    assert (
        collect_by_key(
            find_near_duplicates(make_noisy_docs_df(spark, texts)).groups, "doc_id"
        )
        == expected_rows
    )
    assert [expected_rows[doc_id][2] for doc_id in (2, 20, 22, 31, 32)] == [
        2,
        4,
        22,
        30,
        32,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_docs_df(spark, {})).groups.collect() == []


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(8).sample(range(60), 60)
    links = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(components_df.collect()) == [
        (n, 0 if n < 60 else 100) for n in (*range(1, 60), *range(101, 400), 500)
    ]
