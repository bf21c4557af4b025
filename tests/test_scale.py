"""Tests for scalability properties of query plans that results on small datasets cannot reveal."""

from types import SimpleNamespace

import pytest

from riskloom import runtime
from riskloom.ml.binning import Bins
from riskloom.ml.boosting import boost
from riskloom.ml.preparation import Preparation
from riskloom.ml.training import train_on_full_data
from riskloom.operators import association
from riskloom.operators.counts import value_counts
from riskloom.operators.features import fit_frequency_encoder
from riskloom.operators.identity import join_identity
from riskloom.operators.ordered import running_totals
from riskloom.operators.sampling import StratifiedSplit
from riskloom.schema import TRANSACTION_FIELDS
from riskloom.sources.tables import read_csv, read_raw, read_table
from tests.support import (
    MANY_PARTITIONS_CONFIG,
    FAST_SETTINGS,
    assert_same_table,
    largest_task_share,
    physical_plan,
    session_settings,
)


def test_skewed_identity_join_key_is_distributed_across_partitions(spark, as_if_huge):
    transactions_df = spark.range(1000).selectExpr("id AS transactionid")
    identity_df = spark.range(9000).selectExpr("7L AS transactionid", "1D AS id_01")
    with session_settings(spark, {runtime.MAX_GROUP_ROWS: "2000"}):
        joined_df = join_identity(transactions_df, identity_df)
        assert joined_df.count() == 9999 and largest_task_share(joined_df) < 0.4


def test_card_keys_skewed_only_at_scoring_are_distributed_across_partitions(
    spark, as_if_huge
):
    encoder = fit_frequency_encoder(
        spark.range(2000).selectExpr("double(id) AS card1"), ["card1"]
    )
    skewed_card_expr = (
        "double(CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN 1999 ELSE id END) AS card1"
    )
    with session_settings(spark, MANY_PARTITIONS_CONFIG):
        encoded_df = encoder.transform(
            spark.range(9000, numPartitions=32).selectExpr(skewed_card_expr), ["card1"]
        )
        assert largest_task_share(encoded_df) < 0.15
        assert (
            encoded_df.where("card1_freq = int(card1 BETWEEN 0 AND 1999)").count()
            == 9000
        )


def test_large_csv_is_split_unless_it_has_multiline_values(spark, tmp_path):
    csv_text = "TransactionID,DeviceInfo\n" + "".join(
        f'{transaction_id},"a ""b"", c"\n' for transaction_id in range(5000)
    )
    (tmp_path / "plain.csv").write_text(csv_text)
    (tmp_path / "broken.csv").write_text(csv_text + '5000,"two\nlines"\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        single_line_df = read_raw(spark, str(tmp_path / "plain.csv"), "train_identity")
        assert (
            largest_task_share(single_line_df) < 0.3
            and single_line_df.where("""deviceinfo = 'a "b", c'""").count() == 5000
        )
        assert read_csv(spark, str(tmp_path / "broken.csv")).tail(1) == [
            (5000, "two\nlines")
        ]


def test_broadcast_join_requires_measured_size_within_threshold(spark, small_tables):
    tables = [
        read_table(spark, small_tables, name)
        for name in ("train_transaction", "train_identity")
    ]
    assert "BroadcastHashJoin" in physical_plan(join_identity(*tables))
    with session_settings(spark, {runtime.MAX_BROADCAST_BYTES: "10000"}):
        assert "Broadcast" not in physical_plan(join_identity(*tables))


def test_stratified_split_avoids_shuffle(spark, small_tables):
    transactions_df = read_table(spark, small_tables, "train_transaction")
    assert "Exchange" not in physical_plan(
        StratifiedSplit.fit(transactions_df).transform(transactions_df)
    )


def test_value_counts_uses_vectorised_scans_on_wide_tables(spark, small_tables):
    plan = physical_plan(
        value_counts(
            read_table(spark, small_tables, "train_transaction"), TRANSACTION_FIELDS
        )
    )
    assert "Batched: true" in plan and "Batched: false" not in plan


def test_fit_job_count_does_not_scale_with_column_count(spark):
    def count_fit_jobs(n_columns):
        numeric_exprs = (
            f"double(id % {n + 2}) AS number_{n}" for n in range(n_columns)
        )
        string_exprs = (f"string(id % {n + 2}) AS text_{n}" for n in range(n_columns))
        spark.sparkContext.setJobGroup(f"fit-{n_columns}", "fitting")
        Preparation.fit(spark.range(100).selectExpr(*numeric_exprs, *string_exprs))
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{n_columns}")
        )

    assert 0 < count_fit_jobs(100) <= count_fit_jobs(2) + 2


def test_checkpoint_dir_comes_from_session_config(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert runtime.get_checkpoint_dir(session) == f"file:{tmp_path}"
    assert spark.sparkContext.getCheckpointDir().startswith(f"file:{tmp_path}/")
    assert runtime.get_checkpoint_dir(spark).endswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(session)


def test_join_with_large_identity_table_avoids_sort(spark):
    transactions_df = spark.range(4).selectExpr("nullif(id, 3) AS transactionid")
    identity_df = spark.createDataFrame(
        [(1, 1.0), (1, 2.0), (7, 3.0), (None, 4.0)], "transactionid long, id_01 double"
    )
    with session_settings(spark, {runtime.MAX_BROADCAST_BYTES: "0"}):
        joined_df = join_identity(transactions_df, identity_df)
        assert "Sort" not in physical_plan(joined_df)
        assert sorted(map(tuple, joined_df.collect()), key=str) == [
            (0, None),
            (1, 1.0),
            (1, 2.0),
            (2, None),
            (None, None),
        ]


def test_bin_fitting_joins_only_sampled_transactions(spark, monkeypatch):
    transactions_df = spark.range(900).selectExpr(
        "id AS transactionid", "int(id % 97 > 80) AS isfraud", "id % 97D AS c1"
    )
    identity_df = spark.range(400).selectExpr(
        "id DIV 2 AS transactionid", "double(id) AS id_01"
    )
    original_fit = Bins.fit
    plans = []
    settings = FAST_SETTINGS.override(boosting={"n_estimators": 2, "colsample": 1})
    monkeypatch.setattr("riskloom.ml.boosting._ROWS_FOR_BINS", 60)
    monkeypatch.setattr(
        Bins,
        "fit",
        staticmethod(
            lambda df, n: plans.append(physical_plan(df)) or original_fit(df, n)
        ),
    )
    model = train_on_full_data(transactions_df, identity_df, settings)
    assert plans[0].index("LeftOuter") < plans[0].index("LeftSemi")
    joined_df = join_identity(transactions_df, identity_df, number_copies=True)
    features_df = model.preparation.assemble(
        joined_df, ["transactionid", "identity_copy", "isfraud"]
    )
    assert model.trees == boost(features_df, 1100, settings.boosting)


def test_scores_are_ranked_once_for_all_columns(spark, monkeypatch, at_any_size):
    def running_totals_spy(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return running_totals(df, *args, **kwargs)

    column_exprs = {
        f"c{n}": f"if(id % {n + 3} = 0, NULL, double(id % {n})) AS c{n}"
        for n in range(2, 8)
    }
    input_row_counts = []
    scored_df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0.5D, id / 601) AS fraud_probability", *column_exprs.values()
    )
    monkeypatch.setattr(association, "running_totals", running_totals_spy)
    actual_pdf = (
        association.score_correlations(scored_df, list(column_exprs))
        .toPandas()
        .set_index("column_name")
    )
    assert max(input_row_counts) == 401
    for method in ("pearson", "spearman"):
        expected = (
            scored_df.toPandas().corr(method).fraud_probability[list(column_exprs)]
        )
        assert actual_pdf[method].to_dict() == pytest.approx(expected.to_dict())


def test_identity_string_columns_are_encoded_before_wide_join(spark):
    transactions_df = spark.range(900).selectExpr(
        "id AS transactionid", "nullif(string(id % 3), '0') AS card4"
    )
    identity_exprs = (
        "nullif(string(id), '7') AS deviceinfo",
        "nullif(double(id), 8) AS id_01",
    )
    identity_df = spark.range(600).selectExpr(
        "id DIV 2 AS transactionid", *identity_exprs
    )
    preparation = Preparation.fit_joined(transactions_df, identity_df)
    cleaned_df = preparation.clean_joined(transactions_df, identity_df)
    joins = [line for line in physical_plan(cleaned_df).splitlines() if "Join" in line]
    assert len(joins) == 2 and "transactionid" in joins[0]
    assert_same_table(
        cleaned_df.toArrow(),
        preparation.clean(join_identity(transactions_df, identity_df)).toArrow(),
    )
