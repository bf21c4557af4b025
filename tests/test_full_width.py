"""Tests for scoring, tree export and Spark code generation using a model with all 453 features."""

import math
import re
from collections import Counter
from dataclasses import replace

import pytest

from riskloom.functions.sqltext import alias_expressions
from riskloom.ml.preparation import Preparation
from riskloom.plans import score
from riskloom.queries.common import (
    load_joined_dataset,
    load_parsed_requests,
    create_registry_with_model,
)
from riskloom.queries.features_sql import BUILD_TRAINING_TABLE
from riskloom.queries.requests_sql import REQUEST_FEATURES
from riskloom.queries.scoring import score_test_set
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.runner import StreamOptions, read_stream
from riskloom.streaming.scoring import score_stream
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    collect_by_key,
    session_settings,
)


@pytest.fixture(scope="module")
def registry(spark, small_tables):
    return create_registry_with_model(spark, small_tables)


@pytest.fixture(scope="module")
def nodes(spark, registry):
    return collect_by_key(
        registry.load().tree_table(spark), "boosting_round", "node_id"
    )


@pytest.fixture(scope="module")
def path_of(registry, nodes):
    """Return a function that yields the nodes on a feature vector's decision path through each exported tree."""
    indices = {
        name: index
        for index, name in enumerate(registry.load().preparation.feature_names)
    }

    def traverse_trees(features):
        for node in (root for (_, node_id), root in nodes.items() if node_id == 1):
            yield node
            while node.feature:
                node = nodes[
                    node.boosting_round,
                    2 * node.node_id
                    + (features[indices[node.feature]] > node.split_value),
                ]
                yield node

    return traverse_trees


def probability(path):
    path = list(path)
    return 1 / (
        1 + math.exp(-path[0].base_margin - sum(node.leaf_value or 0 for node in path))
    )


def test_exported_trees_have_correct_row_counts_and_use_only_sampled_features(
    small_tables, nodes, path_of
):
    training_rows = run_duckdb_query(BUILD_TRAINING_TABLE, small_tables)[
        "features"
    ].to_pylist()
    visit_counts = Counter(
        node[:2] for features in training_rows for node in path_of(features)
    )
    assert {node_key: node.n_rows for node_key, node in nodes.items()} == visit_counts
    for node in nodes.values():
        sampled_features = nodes[node.boosting_round, 1].sampled_features
        assert len(sampled_features) == 362 and node.feature in (
            None,
            *sampled_features,
        )


def test_batch_scores_match_exported_trees(spark, small_tables, registry, path_of):
    df = registry.load().preparation.assemble(
        load_joined_dataset(spark, small_tables, "test"), ["transactionid"]
    )
    ids, expected = zip(
        *sorted(
            (row.transactionid, probability(path_of(row.features)))
            for row in df.collect()
        )
    )
    actual = sorted(score_test_set(spark, small_tables).collect())
    ids_sql = "SELECT transactionid FROM test_transaction LEFT JOIN test_identity USING (transactionid) ORDER BY 1"
    assert (
        [row.transactionid for row in actual]
        == list(ids)
        == run_duckdb_query(ids_sql, small_tables)[0].to_pylist()
    )
    assert [row.fraud_probability for row in actual] == pytest.approx(expected) and len(
        set(expected)
    ) > 1
    assert all(
        row.is_fraud == (row.fraud_probability >= 0.5) and row.model_version == "1"
        for row in actual
    )


def test_request_scoring_runs_without_codegen_fallback(
    spark, small_tables, registry, path_of, tmp_path
):
    features = run_duckdb_query(REQUEST_FEATURES, small_tables)
    preparation = registry.load().preparation
    expected = {
        row["request_id"]: probability(path_of(row["features"]))
        for row in features.to_pylist()
    }
    source_df = read_stream(
        spark, table_path(small_tables, "predict_requests"), "predict_requests"
    )
    with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        flattened_df = preparation.request_rows(
            load_parsed_requests(spark, small_tables), ["request_id"]
        )
        assert_same_table(
            preparation.assemble(flattened_df, ["request_id"]).toArrow(), features
        )
        batch_df = score.score_requests(
            read_table(spark, small_tables, "predict_requests"),
            registry,
            f"{tmp_path}/batch",
        )
        stream_df = score_stream(
            source_df,
            registry,
            f"{tmp_path}/stream",
            StreamOptions(f"{tmp_path}/state"),
        ).finish()
    for responses_df in (batch_df, stream_df):
        accepted_df = responses_df.filter("accepted").select(
            "request_id", "fraud_probability"
        )
        assert dict(accepted_df.collect()) == pytest.approx(expected)


def test_feature_assembly_codegen_stays_within_jit_method_size_limit(
    spark, small_tables, registry, capsys
):
    train_df = load_joined_dataset(spark, small_tables, "train")
    high_cardinality_exprs = {
        "card1": "double(id)",
        "addr1": "double(id)",
        "deviceinfo": "string(id)",
    }
    fitted = Preparation.fit(
        spark.range(300).selectExpr(*alias_expressions(high_cardinality_exprs))
    )
    preparation = replace(
        registry.load().preparation, codes=fitted.codes, frequencies=fitted.frequencies
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        preparation.assemble(train_df, ["transactionid", "isfraud"]).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(method_sizes) <= 8000
