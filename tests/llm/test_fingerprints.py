import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.fingerprints import (
    IDF_BAND,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_noisy_docs_df,
    generate_words,
)
from tests.support import collect_by_key, physical_plan


def test_first_signature_hashes_sorted_terms_in_idf_band(spark, at_any_size):
    rng = random.Random(1)
    terms = {doc_id: ["the", *generate_words(rng, 40, 1500)] for doc_id in range(100)}
    result_df = fingerprint_documents(
        make_docs_df(
            spark, {n: ", ".join(words).upper() for n, words in terms.items()}
        ),
        (2, 4),
    )
    doc_frequency = Counter(term for words in terms.values() for term in set(words))
    for doc_id, fingerprint in result_df.collect():
        band_terms = sorted(
            {
                term
                for term in terms.pop(doc_id)
                if 2 <= math.log(100 / doc_frequency[term]) <= 4
            }
        )
        assert (
            hashlib.sha1(" ".join(band_terms).encode()).hexdigest()[:24]
            == fingerprint.split(":")[0]
        )
    assert (
        not terms
        and "Python" not in physical_plan(result_df)
        and "Arrow" not in physical_plan(result_df)
    )


def test_similarity_decreases_with_edit_size(spark):
    rng = random.Random(2)
    words = generate_words(rng, 300)
    variants = [
        words,
        ["the", *words[::-1]],
        words[3:],
        words[:225] + generate_words(rng, 75),
        generate_words(rng, 300),
    ]
    corpus = variants + [
        ["the", *generate_words(rng, 50)]
        for _ in range(round(10 * math.exp(IDF_BAND[0])))
    ]
    fingerprints = dict(
        fingerprint_documents(
            make_docs_df(spark, enumerate(map(" ".join, corpus)))
        ).collect()
    )
    pairs_df = spark.createDataFrame(
        [(fingerprints[0], fingerprints[other]) for other in range(1, 5)],
        "a string, b string",
    )
    reordered, trimmed, rewritten, unrelated = (
        value
        for (value,) in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    )
    assert 1 == reordered > trimmed > 0.7 > rewritten > unrelated == 0


def mean_similarity(spark, fingerprints, pairs):
    pairs_df = spark.createDataFrame(
        [(fingerprints[a], fingerprints[b]) for a, b in pairs], "a string, b string"
    )
    return pairs_df.agg(F.avg(fingerprint_similarity("a", "b"))).first()[0]


@pytest.mark.parametrize("n_copies", [100, 270])
def test_near_duplicates_stay_similar_when_at_least_a_third_of_corpus(
    spark, at_any_size, n_copies
):
    rng = random.Random(3)
    words = generate_words(rng, 398)
    near_duplicates = [
        rng.sample(words, 395) + generate_words(rng, 3) for _ in range(n_copies)
    ]
    corpus = (
        near_duplicates
        + [generate_words(rng, 100) for _ in range(299 - n_copies)]
        + [words[:300] + generate_words(rng, 98)]
    )
    fingerprints = dict(
        fingerprint_documents(
            make_docs_df(spark, enumerate(map(" ".join, corpus)))
        ).collect()
    )
    duplicate_similarity = mean_similarity(
        spark, fingerprints, [(n, n + 1) for n in range(n_copies - 1)]
    )
    rewritten_similarity = mean_similarity(
        spark, fingerprints, [(n, 299) for n in range(n_copies)]
    )
    unrelated_similarity = mean_similarity(
        spark, fingerprints, [(0, n) for n in range(n_copies, 299)]
    )
    assert duplicate_similarity > rewritten_similarity > 0.05 > unrelated_similarity
    # With 2,800 rows, every term in the near-duplicates falls within the IDF band.
    padded_corpus = corpus + [["filler"]] * 2500
    padded_fingerprints = dict(
        fingerprint_documents(
            make_docs_df(spark, enumerate(map(" ".join, padded_corpus)))
        ).collect()
    )
    assert all(
        fingerprints[n] == padded_fingerprints[n] for n in [*range(n_copies), 299]
    )


def test_falls_back_to_rare_terms_outside_idf_band(spark):
    rng = random.Random(4)
    words = generate_words(rng, 300, 10**9)
    corpus = [words, words[3:], generate_words(rng, 300, 10**9)] + [[]] * 200
    docs_df = make_docs_df(
        spark, {n: " ".join(["the", *terms]) for n, terms in enumerate(corpus)}
    )
    fingerprints = dict(fingerprint_documents(docs_df, (2, 4)).collect())
    assert (
        mean_similarity(spark, fingerprints, [(0, 1)]) > 0.6
        and mean_similarity(spark, fingerprints, [(0, 2)]) < 0.05
    )


def test_handles_edge_case_rows(spark):
    fingerprints = dict(
        collect_by_key(
            fingerprint_documents(make_noisy_docs_df(spark)), "doc_id"
        ).values()
    )
    assert fingerprints.keys() == EDGE_CASE_TEXTS.keys()
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[6] == fingerprints[7]
    )
    assert len(set(fingerprints.values())) == len(fingerprints) - 3


def test_handles_empty_input(spark):
    assert fingerprint_documents(make_docs_df(spark, {})).collect() == []
