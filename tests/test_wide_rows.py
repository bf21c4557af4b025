"""Tests that optimizations for rows with hundreds of columns reduce cost without changing results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from riskloom.functions.matrices import (
    assemble_packed,
    iter_columns,
    to_list_array,
    to_matrix,
    pack_matrix,
)
from riskloom.ml.binning import Bins
from riskloom.ml.preparation import Preparation, pack_inputs
from riskloom.ml.training import Holdout, train_each_on_full_data, train_on_full_data
from riskloom.operators.columns import input_types
from riskloom.operators.counts import value_counts
from riskloom.operators.identity import join_identity, join_identity_keys
from riskloom.operators.requests import flatten, parse_requests
from riskloom.plans.score import build_log_entries
from riskloom.sources.partitioned import UpdatableTable
from riskloom.sources.tables import write_parquet
from tests.support import FAST_SETTINGS, physical_plan, session_settings

READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
BOUNDARY_VALUES = [
    0.0,
    -0.0,
    1.0,
    253.0,
    254.0,
    255.0,
    256.0,
    -1.0,
    0.5,
    5e-324,
    1e300,
    np.inf,
    -np.inf,
    np.nan,
]


@pytest.fixture(scope="module")
def odd_rows(spark):
    rng = np.random.default_rng(0)
    boundary_columns = {
        name: rng.choice([*BOUNDARY_VALUES, None], 700).tolist()
        for name in ("c1", "addr1", "c2")
    }
    other_columns = {
        "m1": ["T", None] * 350,
        "whole": range(700),
        "empty": pa.nulls(700, pa.float64()),
    }
    return spark.createDataFrame(
        pa.table({"transactionid": range(700), **boundary_columns, **other_columns})
    )


def payments(spark):
    feature_exprs = "id % 97D AS v1", "0D AS v2", "id % 3D AS transactionamt"
    return spark.range(900).selectExpr(
        "id AS transactionid", "int(id % 97 > 80) AS isfraud", *reversed(feature_exprs)
    )


@pytest.mark.parametrize("width", [0, 1, 9])
def test_pack_matrix_round_trip_is_bit_exact(width):
    matrix = np.random.default_rng(1).choice(BOUNDARY_VALUES, (50, width))
    assert to_matrix(pack_matrix(matrix)).tobytes() == matrix.tobytes()
    assert (
        to_matrix(pack_matrix(np.asfortranarray(matrix)).slice(7, 20)).tobytes()
        == matrix[7:27].tobytes()
    )


@pytest.mark.parametrize("usable_only", [False, True])
def test_packing_preserves_value_counts(odd_rows, usable_only):
    wide_counts, packed_counts = (
        value_counts(
            df, input_types(df), weight="1 + transactionid % 3", usable_only=usable_only
        ).collect()
        for df in (odd_rows, pack_inputs(odd_rows, FAST_SETTINGS.cleaning))
    )
    assert sorted(map(repr, packed_counts)) == sorted(map(repr, wide_counts))


@pytest.mark.parametrize(
    "dropped", [["c2"], ["c1", "c2", "whole", "empty"], ["addr1", "m1"]]
)
def test_packing_preserves_assembled_features(odd_rows, dropped):
    cleaning = FAST_SETTINGS.override(cleaning={"drop_columns": dropped}).cleaning
    wide_table, packed_table = (
        Preparation.fit(df, cleaning)
        .assemble(df, ["transactionid"])
        .toArrow()
        .sort_by("transactionid")
        for df in (odd_rows, pack_inputs(odd_rows, cleaning))
    )
    assert (
        to_matrix(packed_table["features"]).tobytes()
        == to_matrix(wide_table["features"]).tobytes()
    )


def test_training_reads_each_field_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    df = payments(spark).withColumn(
        "v1", F.udf(lambda value: read_count.add(1) or value, "double")("v1")
    )
    Holdout.of(df, FAST_SETTINGS)
    assert read_count.value == 900
    train_on_full_data(df, df.selectExpr("transactionid", "1D AS id_01"), FAST_SETTINGS)
    assert read_count.value == 2 * 900


@pytest.fixture(scope="module")
def model(spark):
    df = payments(spark)
    return train_on_full_data(
        df, df.selectExpr("transactionid", "1D AS id_01"), FAST_SETTINGS
    )


def test_scoring_prunes_columns_unused_by_tree_splits(spark, model):
    df = payments(spark)
    scores_df = model.probabilities(df, ["transactionid"])
    features_df = model.preparation.assemble(df, ["transactionid"])
    assert (
        scores_df.collect()
        == features_df.select("transactionid", model.trees.probability()).collect()
    )
    fail_on_read_df = df.withColumn(
        "v2", F.expr("CAST(raise_error('unused') AS DOUBLE)")
    )
    assert "raise_error" not in physical_plan(
        model.probabilities(fail_on_read_df, ["transactionid"])
    )


def test_model_without_splits_predicts_base_probability(spark):
    df = payments(spark).select("transactionid", "isfraud", "v2")
    constant_model = train_on_full_data(
        df, df.selectExpr("transactionid", "1D AS id_01"), FAST_SETTINGS
    )
    scores = [
        row.fraud_probability
        for row in constant_model.probabilities(df, ["transactionid"]).collect()
    ]
    assert scores == pytest.approx(
        [1 / (1 + np.exp(-constant_model.trees.base_margin))] * 900
    )


def test_request_scoring_extracts_only_numeric_fields_used_by_tree_splits(
    spark, model, monkeypatch
):
    # Build synthetic requests with the same values as the training rows.
    body_expr = "to_json(map('transaction', map('V1', id % 97, 'V2', 0, 'TransactionAmt', id % 3))) AS body"
    requests_df = spark.range(900).selectExpr(
        "id AS request_id", "TIMESTAMP_NTZ '2020-01-01' AS received_at", body_expr
    )
    extracted = []
    monkeypatch.setattr(
        "riskloom.ml.preparation.flatten",
        lambda *args: extracted.extend(args[-1]) or flatten(*args),
    )
    log_df = build_log_entries(parse_requests(requests_df), model).select(
        "request_id", "fraud_probability"
    )
    assert dict(log_df.collect()) == dict(
        model.probabilities(payments(spark), ["transactionid"]).collect()
    )
    assert "v1" in extracted and "v2" not in extracted


def make_row_with_batch_size(spark, width):
    batch_size_udf = F.udf(
        lambda _: TaskContext.get().getLocalProperty(READER_BATCH_SIZE_KEY)
    )
    df = spark.range(1).selectExpr(*(f"id AS c{index}" for index in range(width - 1)))
    return df.withColumn("batch_rows", batch_size_udf("c0"))


def test_wide_table_writes_reduce_reader_batch_size_unless_configured(spark, tmp_path):
    def write_and_get_batch_size(width):
        return (
            write_parquet(make_row_with_batch_size(spark, width), f"{tmp_path}/table")
            .first()
            .batch_rows
        )

    assert [
        write_and_get_batch_size(400),
        write_and_get_batch_size(5),
        spark.conf.get(READER_BATCH_SIZE_KEY, None),
    ] == ["250", None, None]
    with session_settings(spark, {READER_BATCH_SIZE_KEY: "77"}):
        assert (
            write_and_get_batch_size(400)
            == spark.conf.get(READER_BATCH_SIZE_KEY)
            == "77"
        )


def test_wide_partition_writes_reduce_reader_batch_size(spark, tmp_path):
    table = UpdatableTable(spark, f"{tmp_path}/table", "c0")
    df = make_row_with_batch_size(spark, 200)
    for write in (table.create, table.replace_partitions):
        write(df)
        assert table.read().select("batch_rows").collect() == [("500",)]


@pytest.mark.parametrize("n_rows, wanted", [(600, [299, 0, 7]), (600, []), (0, [3])])
def test_iter_columns_is_bit_exact(n_rows, wanted):
    matrix = np.random.default_rng(2).choice(BOUNDARY_VALUES, (n_rows + 5, 300))
    for rows in (pack_matrix(matrix), to_list_array(matrix)):
        actual = [column.tobytes() for column in iter_columns(rows.slice(5), wanted)]
        assert actual == [matrix[5:, index].tobytes() for index in wanted]


def test_binning_packed_rows_does_not_materialize_full_matrix():
    matrix = np.eye(2000, 400)
    packed_rows = pack_matrix(matrix)
    bins = Bins([np.array([0.5])] * 400, [0] * 400)
    tracemalloc.start()
    try:
        members, _ = bins.members(packed_rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert members.tolist() == list(range(400)) and peak_bytes < matrix.nbytes / 2


def test_assemble_packed_matches_numpy_imputation_and_column_reordering():
    rng = np.random.default_rng(3)
    left = rng.choice(BOUNDARY_VALUES, (200, 14))
    right = rng.choice(BOUNDARY_VALUES, (200, 3))
    column_order = np.arange(16, 0, -1)
    expected = np.hstack([np.where(np.isnan(left), BOUNDARY_VALUES, left), right])[
        :, column_order
    ]
    actual = assemble_packed(
        [pack_matrix(left), to_list_array(right)],
        column_order,
        np.array(BOUNDARY_VALUES),
    )
    assert to_matrix(actual).tobytes() == expected.tobytes()


def test_features_are_not_computed_inside_interpreted_transform(spark, model):
    plan = physical_plan(model.preparation.assemble(payments(spark), ["transactionid"]))
    assert plan.count("transform(") == plan.count("transform([],") > 0


def test_join_identity_keys_matches_join_identity_without_reading_identity_fields(
    spark, at_any_size
):
    transactions_df = spark.createDataFrame(
        [(1, 0), (2, 1), (2, 0), (3, 0), (None, 1)], "transactionid long, isfraud int"
    )
    identity_rows = [
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (2, None),
        (9, "c"),
        (None, "d"),
        (None, "e"),
    ]
    identity_df = spark.createDataFrame(
        identity_rows, "transactionid long, deviceinfo string"
    )
    fail_on_read_df = identity_df.withColumn(
        "deviceinfo", F.expr("CAST(raise_error('unused') AS STRING)")
    )
    expected = (
        join_identity(transactions_df, identity_df, number_copies=True)
        .drop("deviceinfo")
        .collect()
    )
    assert sorted(
        map(repr, join_identity_keys(transactions_df, fail_on_read_df).collect())
    ) == sorted(map(repr, expected))


def test_training_multiple_models_scans_input_once(spark, model):
    read_count = spark.sparkContext.accumulator(0)
    df = payments(spark).withColumn(
        "v1", F.udf(lambda value: read_count.add(1) or value, "double")("v1")
    )
    identity_df = df.selectExpr("transactionid", "1D AS id_01")
    stump_settings = FAST_SETTINGS.override(
        boosting={"n_estimators": 2, "max_depth": 1, "fraud_weight": 2.0}
    )
    stump_model, baseline_model = train_each_on_full_data(
        df, identity_df, [stump_settings, FAST_SETTINGS]
    )
    assert read_count.value == 900
    assert (baseline_model.trees, baseline_model.settings, baseline_model.results) == (
        model.trees,
        model.settings,
        model.results,
    )
    assert stump_model.settings == stump_settings and [
        len(tree.feature) for tree in stump_model.trees.trees
    ] == [3, 3]
    with pytest.raises(ValueError, match="must agree"):
        train_each_on_full_data(
            df,
            identity_df,
            [FAST_SETTINGS, FAST_SETTINGS.override(boosting={"max_bins": 8})],
        )
