import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_noisy_docs_df,
    generate_words,
)
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a directory of synthetic documents: IDs 0 to 59 are clean, and the rest each target one stage."""
    rng = random.Random(9)
    data_dir = str(tmp_path_factory.mktemp("planted"))
    words = {doc_id: generate_words(rng, 100, 300) for doc_id in range(60)}
    words |= {
        doc_id: [*generate_words(rng, 100, 300), "grublak"] for doc_id in range(60, 90)
    }
    words |= {
        100: words[0],
        101: [*words[1], "more"],
        102: ["own", *words[2][:50], "words"],
        103: words[3][:30],
    }
    docs_df = make_docs_df(
        spark, {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    )
    docs_df.selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{data_dir}/documents.parquet")
    docs_df.selectExpr(
        "doc_id", "int(doc_id BETWEEN 60 AND 89) AS toxic"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


def test_each_stage_removes_expected_documents(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    before = collect_by_key(docs_df, "doc_id")
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(range(60, 90)), {100}, {101}, {103}]
    ):
        docs_df = spark.createDataFrame(stage(spark, docs_df, planted).toArrow())
        after = collect_by_key(docs_df, "doc_id")
        assert before.keys() - after.keys() == removed_ids
        assert all(
            row == before[doc_id] for doc_id, row in after.items() if doc_id != 102
        )
        before = after
    assert after[102] == (102, "own words", "en", 9)


def test_full_pipeline_packs_remaining_documents(spark, planted):
    assert collect_by_key(corpus_pipeline.run(spark, planted), "doc_id").keys() == {
        *range(60),
        102,
    }


@pytest.mark.parametrize(
    ("number", "gone"), [(0, set()), (1, {2, 7}), (2, {7}), (3, set()), (4, set())]
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted, number, gone):
    _, stage = corpus_pipeline.STAGES[number]
    docs_df = make_noisy_docs_df(spark).selectExpr(
        "*", "CAST(NULL AS INT) AS n_chars", "array(1) AS `a.b`"
    )
    result_df = stage(spark, docs_df, planted)
    rows = result_df.collect()
    assert {row.doc_id for row in rows} == EDGE_CASE_TEXTS.keys() - gone
    if stage is not corpus_pipeline.pack_sequences:
        assert result_df.dtypes == docs_df.dtypes and len(rows) == len(
            EDGE_CASE_TEXTS
        ) - len(gone)
        assert all(row[name] == "clash" for row in rows for name in CONFLICTING_COLUMNS)
    assert stage(spark, docs_df.limit(0), planted).collect() == []
