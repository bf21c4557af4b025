import math

import pytest

from riskloom.ml.preparation import Preparation
from riskloom.operators import columns, encode, impute
from riskloom.operators.counts import value_counts
from riskloom.operators.identity import join_identity, joined_value_counts
from riskloom.queries import cleaning, features
from riskloom.queries.common_sql import JOINED_TRAIN
from riskloom.schema import FIELDS, TEXT_FIELDS
from riskloom.settings import CleaningSettings, FeatureSettings
from tests.support import column, run_duckdb_query, collect_by_key, physical_plan

NAN, INF = math.nan, math.inf


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        (1, 0, 10.0, "W", 40.0, None, None),
        (2, 1, NAN, "H", 10.0, None, None),
        (3, 0, 70.0, None, 20.0, None, None),
        (4, 0, 20.0, "C", None, None, None),
        (5, 1, None, "H", 90.0, None, None),
    ]
    fields = (
        "transactionamt double, productcd string, card1 double, dist1 double, m1 string"
    )
    return spark.createDataFrame(
        rows, f"transactionid long, isfraud int, {fields}"
    ).checkpoint()


@pytest.fixture(scope="module")
def devices(spark):
    rows = [
        (1, -1.0, "mobile"),
        (9, 0.0, "orphan"),
        *[(3, 2.0, "desktop")] * 20,
        *((3, float(n), None) for n in range(5)),
    ]
    return spark.createDataFrame(
        rows, "transactionid long, id_01 double, devicetype string"
    ).checkpoint()


def test_join_keeps_all_transactions_and_fans_out_on_duplicate_keys(
    payments, devices, at_any_size
):
    expected_df = payments.join(devices, "transactionid", "left")
    joined_df = join_identity(payments, devices)
    assert joined_df.columns == expected_df.columns
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_identity_copy_numbers_are_unique_and_independent_of_row_order(
    payments, devices, at_any_size
):
    def collect_numbered_rows(identity_df):
        joined_df = join_identity(payments, identity_df, number_copies=True)
        return collect_by_key(
            joined_df.select("transactionid", "identity_copy", "id_01", "devicetype"),
            "transactionid",
            "identity_copy",
        )

    rows = collect_numbered_rows(devices)
    assert set(rows) == {
        (1, 0),
        (2, 0),
        (4, 0),
        (5, 0),
        *((3, copy_index) for copy_index in range(25)),
    }
    assert rows == collect_numbered_rows(
        devices.orderBy(devices.id_01.desc()).repartition(3)
    )


def test_join_adds_suffixes_to_overlapping_columns(payments, devices):
    joined_df = join_identity(payments, devices.withColumnRenamed("id_01", "card1"))
    assert {"card1_x", "card1_y"} <= set(joined_df.columns)


def test_joined_value_counts_match_counts_after_wide_join(payments, devices):
    column_names = ["transactionamt", "productcd", "id_01", "devicetype"]
    expected_df = value_counts(join_identity(payments, devices), column_names)
    assert set(joined_value_counts(payments, devices, column_names).collect()) == set(
        expected_df.collect()
    )


@pytest.mark.parametrize(
    "settings, expected",
    [
        (CleaningSettings(), (20.0, "unknown", 30.0, None, "unknown")),
        (
            CleaningSettings("mean", "mode"),
            (pytest.approx(100 / 3), "H", 40.0, None, "unknown"),
        ),
        (
            CleaningSettings("zero", fill_text="it's ${x}\\"),
            (0.0, "it's ${x}\\", 0.0, 0.0, "it's ${x}\\"),
        ),
    ],
)
def test_fill_strategies(payments, settings, expected):
    column_types = columns.input_types(payments)
    fill_values = impute.fit_fill_values(
        value_counts(payments, column_types), column_types, settings
    )
    assert tuple(fill_values.values()) == expected
    rows = collect_by_key(impute.fill_missing(payments, fill_values), "transactionid")
    assert (
        rows[2].transactionamt,
        rows[3].productcd,
        rows[4].card1,
        rows[1].dist1,
        rows[1].m1,
    ) == expected
    assert (rows[1].transactionamt, rows[1].productcd) == (10.0, "W")


def test_mode_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame([("a",), ("B",), ("é",), (None,), (None,)], "m1 string")
    assert impute.compute_modes(value_counts(df, ["m1"])).first().mode_value == "B"


def test_medians_include_infinite_values(spark):
    df = spark.createDataFrame(
        [(1.0, INF), (2.0, INF), (INF, -INF)], "a double, b double"
    )
    medians = collect_by_key(
        impute.medians(value_counts(df, ["a", "b"])), "column_name"
    )
    assert (medians["a"].median_value, medians["b"].median_value) == (2.0, INF)


@pytest.mark.parametrize(
    "wrong", [{"numeric_strategy": "mode"}, {"text_strategy": "median"}]
)
def test_rejects_unknown_fill_strategy(wrong):
    with pytest.raises(ValueError, match="unknown fill strategy"):
        CleaningSettings(**wrong)


def test_new_rows_are_cleaned_with_fitted_state(spark, payments):
    preparation = Preparation.fit(payments)
    assert column(preparation.clean(payments), "productcd") == [2, 1, 3, 0, 1]
    new_df = spark.createDataFrame(
        [(7, "H"), (8, "never seen")], "transactionid long, productcd string"
    )
    cleaned_df = preparation.clean(new_df)
    assert column(cleaned_df, "productcd") == [1, 4]
    assert column(cleaned_df, "card1") == [30.0, 30.0]


def test_preparation_produces_same_features_after_save_and_load(
    spark, payments, tmp_path
):
    fitted = Preparation.fit(
        payments,
        CleaningSettings(drop_columns=("M1", "absent")),
        FeatureSettings(card=False),
    )
    fitted.save(str(tmp_path))
    loaded = Preparation.load(spark, str(tmp_path))
    inputs = "transactionamt productcd card1 dist1"
    engineered = "tx_amt_log tx_amt_cents tx_amt_is_round card1_freq"
    assert loaded.feature_names == [*inputs.split(), *engineered.split()]
    features = column(loaded.assemble(payments, ["transactionid"]), "features")
    assert features == column(fitted.assemble(payments, ["transactionid"]), "features")
    assert features[3] == pytest.approx([20, 0, 30, 0, math.log(21), 0, 1, 1])


def test_label_encoder_joins_only_large_dictionaries_and_respects_broadcast_limit(
    spark, request
):
    df = spark.range(1000).selectExpr(
        "id", "format_string('%04d', id) AS many", "string(id % 3) AS few"
    )
    encoder = encode.LabelEncoder(
        encode.build_label_dictionary(value_counts(df, ["many", "few"])).checkpoint()
    )
    assert (
        physical_plan(encoder.transform(df, ["many", "few"])).count("BroadcastHashJoin")
        == 1
    )
    request.getfixturevalue("as_if_huge")
    encoded_df = encoder.transform(df, ["many", "few"])
    assert "Broadcast" not in physical_plan(encoded_df)
    assert encoded_df.where("many = id AND few = id % 3").count() == 1000


def test_hash_buckets_depend_only_on_value_and_are_evenly_distributed(spark):
    df = spark.range(10_000).selectExpr(
        "string(id) AS a", "string(id) AS b", "CAST(NULL AS STRING) AS c"
    )
    buckets = encode.hash_encode(df, "abc").toPandas()
    assert (buckets.a == buckets.b).all() and buckets.c.isna().all()
    assert buckets.a.between(0, 99_999).all() and buckets.a.nunique() > 9_000


def test_drop_columns_ignores_unknown_columns(payments):
    assert (
        columns.drop_columns(payments, ["m1", "absent"]).columns
        == payments.columns[:-1]
    )


def test_features_and_target_are_split(payments):
    features_df, feature_names = columns.split_features_target(payments)
    assert feature_names == ["transactionamt", "card1", "dist1"]
    assert tuple(collect_by_key(features_df, "transactionid")[2]) == (
        2,
        1,
        [0.0, 10.0, 0.0],
    )
    with pytest.raises(ValueError, match="isfraud"):
        columns.split_features_target(payments.drop("isfraud"))


def test_unfitted_model_input_includes_all_fields_and_joined_rows(
    spark, awkward_tables
):
    features_df = features.split_features_target(spark, awkward_tables)
    assert features_df.schema["features"].metadata["feature_names"] == list(FIELDS)

    joined = run_duckdb_query(f"FROM {JOINED_TRAIN}", awkward_tables).to_pylist()
    categories = {row[name] for row in joined for name in TEXT_FIELDS}
    categories_df = spark.createDataFrame(
        [(text, text) for text in categories], "text string, code string"
    )
    buckets = dict(encode.hash_encode(categories_df, ["code"]).collect())

    def to_numeric(value):
        return (
            buckets[value]
            if isinstance(value, str)
            else 0 if value is None or math.isnan(value) else value
        )

    expected = (
        (
            row["transactionid"],
            row["isfraud"],
            [to_numeric(row[name]) for name in FIELDS],
        )
        for row in joined
    )
    assert sorted(features_df.collect()) == sorted(expected)


def test_hash_encode_preserves_all_string_values(spark, awkward_tables):
    hashed_rows = cleaning.hash_encode(spark, awkward_tables).collect()
    rows = run_duckdb_query("FROM test_identity", awkward_tables).to_pylist()
    expected = [
        (row["transactionid"], *cell)
        for row in rows
        for cell in row.items()
        if isinstance(cell[1], str)
    ]
    assert sorted(row[:3] for row in hashed_rows) == sorted(expected)
    assert len({row[2:] for row in hashed_rows}) == len(
        {row.category for row in hashed_rows}
    )


def test_align_features_defaults_to_zero_without_exact_numeric_feature_match(payments):
    aligned_df = columns.align_features(
        payments, ["card1", "Card1", "productcd", "transactionid", "absent", "card1"]
    )
    assert column(aligned_df, "features")[0] == [40.0, 0.0, 0.0, 0.0, 0.0, 40.0]
    assert column(columns.align_features(payments, []), "features")[0] == []


def test_coerce_numeric_replaces_invalid_and_missing_values_with_zero(spark):
    rows = [(1, " 1.5e1 ", True, NAN), (2, "1f", None, 2.0), (3, "NaN", False, None)]
    mixed_df = spark.createDataFrame(
        rows, "transactionid long, a string, b boolean, c double"
    )
    assert sorted(map(tuple, columns.coerce_numeric(mixed_df, "abc").collect())) == [
        (1, 15, 1, 0),
        (2, 0, 0, 2),
        (3, 0, 0, 0),
    ]
