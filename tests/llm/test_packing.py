from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.packing import assemble_sequences, pack_documents
from riskloom.llm.patterns import fit_patterns, plan_packing
from riskloom.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_noisy_docs_df,
    read_stored_texts,
)
from tests.support import collect_by_key


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**12) | st.integers(1, 9)))
def test_packing_plan_matches_length_histogram(histogram):
    packed_counts = Counter()
    for pattern, repeats in plan_packing(histogram, 24):
        assert 0 < sum(pattern) <= 24 and repeats > 0
        for length in pattern:
            packed_counts[length] += repeats
    assert packed_counts == histogram


def test_least_squares_finds_perfect_packing_that_greedy_misses():
    histogram = {44: 1000, 32: 1000, 24: 1000}
    patterns, repeats = fit_patterns(
        np.array([histogram.get(length, 0) for length in range(101)], float)
    )
    assert patterns.tolist() == [[24, 32, 44]] and repeats == pytest.approx([1000])
    assert plan_packing(histogram, 100) == [((44, 32, 24), 1000)]


@pytest.mark.parametrize("vocabulary", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_contain_every_token_once_and_are_nearly_full(
    spark, small_tables, tmp_path, vocabulary
):
    texts = EDGE_CASE_TEXTS | {
        100 + doc_id: text for doc_id, text in read_stored_texts(small_tables).items()
    }
    texts |= {
        20: "a " * 511,
        21: "a " * 512,
        22: "It's IT'S x.'s ΟΔΟΣ, İx é. <|ENDOFTEXT|> a.. 1,5. b,́ c'.",
    }
    packed_df = pack_documents(
        make_noisy_docs_df(spark, texts),
        str(tmp_path / "pieces"),
        resolve_tokenizer_path(vocabulary),
        0,
        512,
    )
    pieces = collect_by_key(packed_df, "doc_id", "piece")
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id")

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    n_tokens = 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        n_tokens += len(ids)
        for piece_index, start in enumerate(range(0, len(ids), 512)):
            piece = pieces.pop((doc_id, piece_index))
            packed_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
                piece.offset : piece.offset + piece.length
            ]
            assert (
                piece.start == start and packed_ids.tolist() == ids[start : start + 512]
            )

    lengths = [len(sequence.ids) // 4 for sequence in sequences.values()]
    assert not pieces and sum(lengths) == n_tokens and max(lengths) <= 512
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.02 * n_tokens / 512
    )


def test_handles_empty_input(spark, tmp_path):
    packed_df = pack_documents(
        make_docs_df(spark, {}),
        str(tmp_path / "pieces"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        0,
    )
    assert packed_df.collect() == []
