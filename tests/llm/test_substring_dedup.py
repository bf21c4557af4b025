import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.recompression import find_anchors, recompress
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from riskloom.llm.words import mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_noisy_docs_df,
    generate_words,
    split_words,
)
from tests.support import collect_by_key


def brute_force_substring_dedup(texts, window):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        results[doc_id] = (
            [word for i, word in enumerate(words) if i not in removed_positions],
            len(words),
            sorted(removed_positions),
        )
    return results


def outcome(docs_df, window):
    rows = collect_by_key(remove_duplicate_substrings(docs_df, window), "doc_id")
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text))
        for row in rows.values()
    )
    return {
        doc_id: (
            split_words(row.text),
            row.n_words,
            [position for span in row.removed for position in range(*span)],
        )
        for doc_id, row in rows.items()
    }


@given(st.data(), st.sampled_from([1, 2, 5, 20, 50]), st.sampled_from([1, 2, 3, 1000]))
def test_window_anchor_is_independent_of_context(data, window, n_symbols):
    symbols = st.integers(1, n_symbols)
    window_symbols = data.draw(st.lists(symbols, min_size=window, max_size=window))
    prefix = data.draw(st.lists(symbols))
    suffix = data.draw(st.lists(symbols))
    (anchor,), (position,) = find_anchors(
        mix64(np.array(window_symbols, np.uint64)), window
    )
    anchors, positions = find_anchors(
        mix64(np.array(prefix + window_symbols + suffix, np.uint64)), window
    )
    assert (anchors[len(prefix)], positions[len(prefix)] - len(prefix)) == (
        anchor,
        position,
    )


def test_recompression_shrinks_text_and_anchors_are_sparse():
    word_hashes = mix64(np.arange(1, 20_001, dtype=np.uint64))
    assert [len(level.names) for level in recompress(word_hashes, 3)] == pytest.approx(
        [20_000, 15_000, 11_250, 8_400], 0.03
    )
    assert len(recompress(np.ones(1000, np.uint64), 1)[1].names) == 1
    assert len(set(find_anchors(word_hashes, 20)[0])) < len(word_hashes) / 6


@pytest.mark.parametrize("window", [3, 20])
def test_matches_brute_force_on_periodic_and_frequent_passages(spark, window):
    rng = random.Random(window)
    passages = [
        generate_words(rng, length)
        for length in (window - 1, window, window + 1, 3 * window)
    ]
    passages += [
        ["ha"] * (window + 1),
        ["tick", "tock"] * window,
        generate_words(rng, 4 * window, 2),
    ]
    texts = {
        rng.randrange(-(10**12), 10**12): rng.choice([" ", "\n", " \t "]).join(
            word
            for _ in range(rng.randrange(4))
            for word in generate_words(rng, rng.randrange(30)) + rng.choice(passages)
        )
        for _ in range(400)
    }
    assert outcome(
        make_docs_df(spark, texts).repartition(5), window
    ) == brute_force_substring_dedup(texts, window)


def test_preserves_whitespace_around_remaining_words(spark):
    texts = {1: " a b\n\nc ", 2: "x\ny a b\tz\n", 3: "\ta b q a  b\n", 4: " a b "}
    cleaned = dict(
        remove_duplicate_substrings(make_docs_df(spark, texts), 2)
        .select("doc_id", "text")
        .collect()
    )
    assert cleaned == {1: texts[1], 2: "x\ny z\n", 3: "\tq", 4: ""}


def test_handles_edge_case_rows(spark):
    assert outcome(make_noisy_docs_df(spark), 20) == brute_force_substring_dedup(
        EDGE_CASE_TEXTS, 20
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}])
def test_handles_input_without_words(spark, texts):
    assert outcome(make_docs_df(spark, texts), 20) == brute_force_substring_dedup(
        texts, 20
    )
