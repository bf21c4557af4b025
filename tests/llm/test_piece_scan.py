import random
from functools import reduce
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from riskloom.llm.piece_scan import PieceCodec, find_best_states, multiply
from riskloom.llm.queries import SENTENCEPIECE_MODEL, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_noisy_docs_df,
    read_stored_texts,
)
from tests.support import collect_by_key

TOKENIZER_EDGE_CASES = {
    20: "a" * 333,
    21: "-" * 150 + " " * 70 + "x" + " " * 35,
    22: "東京都の天気は晴れです𠜎" * 20,
    23: "".join(random.Random(5).choices("ab the\n\r\t.=🙂", k=900)),
    24: "internationalization" * 12 + " <s> <unk> <0x41>",
}


def with_model_type(output_dir, model_type):
    """Write a copy of the model with the same vocabulary but a different model type, and return its path.

    Appending the field overrides it because protobuf uses the last value of a field.
    """
    path = output_dir / "retyped.model"
    path.write_bytes(
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
        + bytes([0x12, 2, 0x18, model_type])
    )
    return str(path)


def round_trip(spark, model_file, texts, **encode_options):
    codec = PieceCodec(spark, model_file)
    encoded_df = codec.encode(
        make_noisy_docs_df(spark, texts), round_trip=True, **encode_options
    )
    rows = collect_by_key(
        encoded_df.withColumn("decoded_later", codec.decode("ids")), "doc_id"
    )
    assert all(row.decoded == row.decoded_later for row in rows.values())
    assert {doc_id: row.decoded for doc_id, row in rows.items()} == {
        n: text or "" for n, text in texts.items()
    }
    return {doc_id: row.ids for doc_id, row in rows.items()}


def test_max_plus_product_is_associative_and_backtracking_finds_best_path():
    rng = random.Random(6)
    a, b, c = (
        {(i, j): float(rng.randrange(-50, 0)) for i in range(3) for j in range(3)}
        for _ in range(3)
    )
    assert multiply(multiply(a, b), c) == multiply(a, multiply(b, c))
    states = find_best_states([a, b, c], 0, 2)
    assert (
        sum(m[step] for m, step in zip((a, b, c), zip(states, states[1:])))
        == reduce(multiply, (a, b, c))[0, 2]
    )


def test_bpe_ids_match_sentencepiece(spark, small_tables):
    texts = (
        EDGE_CASE_TEXTS
        | TOKENIZER_EDGE_CASES
        | {
            100 + doc_id: text
            for doc_id, text in read_stored_texts(small_tables).items()
        }
    )
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    actual = round_trip(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL), texts)
    assert actual == {
        doc_id: processor.encode(text or "") for doc_id, text in texts.items()
    }


def test_small_chunks_and_deep_tree_preserve_token_ids(spark):
    texts = {
        doc_id: text and text[:900]
        for doc_id, text in (EDGE_CASE_TEXTS | TOKENIZER_EDGE_CASES).items()
    }
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    actual = round_trip(
        spark,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
        texts,
        giant_bytes=-1,
        chunk_chars=17,
        fan_out=4,
    )
    assert actual == {
        doc_id: processor.encode(text or "") for doc_id, text in texts.items()
    }


def test_unigram_paths_score_at_least_as_high_as_sentencepiece(spark, tmp_path):
    model_file = with_model_type(tmp_path, 1)
    texts = {
        doc_id: text and text[:900]
        for doc_id, text in (EDGE_CASE_TEXTS | TOKENIZER_EDGE_CASES).items()
    }
    processor = SentencePieceProcessor(model_file=model_file)
    unchunked = round_trip(spark, model_file, texts)
    chunked = round_trip(spark, model_file, texts, giant_bytes=0, chunk_chars=23)
    for doc_id, text in texts.items():
        unchunked_score, chunked_score, reference_score = (
            sum(map(processor.get_score, ids))
            for ids in (
                unchunked[doc_id],
                chunked[doc_id],
                processor.encode(text or ""),
            )
        )
        assert unchunked_score == chunked_score >= reference_score
    assert unchunked[6] == processor.encode(texts[6])


def test_rejects_word_model(spark, tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceCodec(spark, with_model_type(tmp_path, 3))


def test_decodes_null_and_malformed_ids(spark):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    id_lists = [
        None,
        [],
        [processor.bos_id(), *processor.encode("hi"), None],
        [processor.piece_to_id("<0xFF>")],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = ids_df.select(
        PieceCodec(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL)).decode("ids")
    ).collect()
    assert [text for (text,) in decoded] == ["", "", "hi", "�"]


def test_handles_empty_input(spark):
    assert (
        PieceCodec(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL))
        .encode(make_docs_df(spark, {}))
        .collect()
        == []
    )
