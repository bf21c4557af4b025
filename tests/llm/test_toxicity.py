import math
import random

import pyarrow.parquet as pq
import pytest

from riskloom.llm.queries import toxicity_scores
from riskloom.llm.toxicity import NGRAM_SIZES, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_noisy_docs_df,
    generate_words,
)
from tests.support import collect_by_key

# A made-up insult.
TOXIC_WORD = "grüblak"


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    texts = {
        n: " ".join(generate_words(rng, 30, 10) + [TOXIC_WORD] * (n % 5 == 0))
        for n in range(200)
    }
    labels = [
        *((n, int(n % 5 == 0)) for n in texts),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(make_docs_df(spark, texts), make_labels_df(spark, labels))


def test_toxic_word_ngrams_have_expected_log_count_ratio(model):
    expected_ratio = math.log((40 + 1) / (40 + 2)) - math.log(1 / (160 + 2))
    assert model.ratios == pytest.approx(
        [expected_ratio] * sum(len(TOXIC_WORD) + 3 - size for size in NGRAM_SIZES)
    )


def test_detects_toxic_word_at_end_of_long_text(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    texts = EDGE_CASE_TEXTS | {
        20: "w1 w2 " * 200_000 + TOXIC_WORD.upper(),
        21: f"{TOXIC_WORD}\n{TOXIC_WORD}",
    }
    scores = collect_by_key(
        ToxicityModel.load(spark, str(tmp_path / "model.json")).score(
            make_noisy_docs_df(spark, texts)
        ),
        "doc_id",
    )
    assert scores.keys() == texts.keys() and {
        doc_id for doc_id, row in scores.items() if row.score >= 0.7
    } == {20, 21}
    assert scores[20].score == pytest.approx(scores[21].score)
    assert (
        scores[1].score
        == scores[2].score
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(4, 0), (6, 0)], 1 / 4), ([(1, 0), (3, 1)], 1 / 2)],
)
def test_too_few_labels_yield_constant_score(spark, labels, score):
    scores = (
        ToxicityModel.fit(make_noisy_docs_df(spark), make_labels_df(spark, labels))
        .score(make_noisy_docs_df(spark))
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_toxic_near_duplicates_do_not_displace_toxic_word_features(spark):
    rng = random.Random(5)
    toxic_passage = generate_words(rng, 500, 10**9)
    texts = {
        n: " ".join(
            generate_words(rng, 30, 10)
            + [[], [TOXIC_WORD], toxic_passage][(n >= 200) + (n >= 230)]
        )
        for n in range(330)
    }
    labels_df = make_labels_df(spark, [(n, int(n >= 200)) for n in texts])
    model = ToxicityModel.fit(make_docs_df(spark, texts), labels_df, n_features=256)
    assert model.score(make_docs_df(spark, {1: TOXIC_WORD})).first().score >= 0.7


def test_selects_all_discriminative_ngrams_as_features(spark):
    rng = random.Random(6)
    # Synthetic toxic passage made of random words.
    toxic_passage = [word.replace("w", "x") for word in generate_words(rng, 200, 10**9)]
    texts = {
        n: " ".join(generate_words(rng, 30, 10) + toxic_passage * (n < 40))
        for n in range(200)
    }
    model = ToxicityModel.fit(
        make_docs_df(spark, texts),
        make_labels_df(spark, [(n, int(n < 40)) for n in texts]),
    )
    ngrams = {
        f" {word} "[i : i + n]
        for word in toxic_passage
        for n in NGRAM_SIZES
        for i in range(len(word) + 3 - n)
    }
    expected_ratio = math.log((40 + 1) / (40 + 2)) - math.log(1 / (160 + 2))
    assert len(model.keys) == len(ngrams) > 5000
    assert model.ratios == pytest.approx([expected_ratio] * len(ngrams))


def test_handles_empty_input(spark, model):
    assert model.score(make_docs_df(spark, {})).collect() == []


def test_held_out_accuracy(spark, tables):
    scores = collect_by_key(toxicity_scores(spark, tables), "doc_id")
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    outcomes = [
        (row["toxic"], scores[row["doc_id"]].predicted)
        for row in labels
        if scores[row["doc_id"]].held_out
    ]
    assert sum(label == predicted for label, predicted in outcomes) >= 0.92 * len(
        outcomes
    )
    assert outcomes.count((0, 1)) <= 1
