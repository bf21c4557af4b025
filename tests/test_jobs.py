"""End-to-end tests for the batch jobs and their CLI, run on a narrow copy of the tables."""

import csv
import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from riskloom.cli import main
from riskloom.operators.metrics import METRICS, measure
from riskloom.operators.sampling import split_by_time
from riskloom.plans import score
from riskloom.plans.monitor import monitor, monitor_target, write_reports
from riskloom.plans.shadow import shadow_score
from riskloom.queries.scoring_sql import MERGE_LATE_LABELS
from riskloom.settings import Settings
from riskloom.sources.tables import read_table, write_csv
from tests.support import FAST_SETTINGS, run_duckdb_query, collect_by_key

FAST_SETTINGS_ARGS = [
    f"--set=boosting.{name}={getattr(FAST_SETTINGS.boosting, name)}"
    for name in ("n_estimators", "max_depth", "learning_rate")
]


def test_split_by_time_sorts_missing_times_first_and_breaks_ties_by_id(spark):
    times = [5.0, float("nan"), 5.0, None, float("-inf"), 1.0]
    df = spark.createDataFrame(
        list(enumerate(times)), "transactionid long, transactiondt double"
    )
    for fraction, expected_later_ids in (
        (0.1, {2}),
        (0.6, {0, 2, 4, 5}),
        (0.8, {0, 2, 3, 4, 5}),
    ):
        earlier_ids, later_ids = (
            collect_by_key(split_df, "transactionid").keys()
            for split_df in split_by_time(df, fraction)
        )
        assert (
            later_ids == expected_later_ids
            and earlier_ids == set(range(6)) - expected_later_ids
        )


def test_monitoring_supports_custom_column_names_and_warns_on_missing_label(
    spark, tmp_path, caplog
):
    column_settings = (
        Settings().override(columns={"label": "chargeback", "score": "risk"}).columns
    )
    baseline_df = spark.range(100).selectExpr("int(id < 10) AS chargeback")
    current_df = spark.range(100).selectExpr(
        "int(id < 50) AS chargeback", "1 - id / 100 AS risk", "0 AS isfraud"
    )
    reports = write_reports(
        baseline_df, current_df, str(tmp_path), names=column_settings
    )
    assert reports["target/drift"].select(
        "column_name", "current_rate", "drifted"
    ).first() == ("chargeback", 0.5, True)
    assert reports["target/performance"].first().roc_auc == 1
    assert (
        monitor_target(
            current_df.drop("chargeback"),
            current_df,
            str(tmp_path),
            names=column_settings,
        ).count()
        == 0
    )
    assert "label column chargeback" in caplog.text


def test_monitoring_writes_target_report_only_with_labels(
    spark, small_tables, tmp_path
):
    log_df = read_table(spark, small_tables, "prediction_log").select(
        "request_id", "isfraud", "transactionamt", "productcd", "card1"
    )
    write_csv(log_df.drop("isfraud"), f"{tmp_path}/log.csv")
    paths = (
        f"{small_tables}/train_transaction.parquet",
        f"{tmp_path}/log.csv",
        f"{tmp_path}/report",
    )
    drift = collect_by_key(
        monitor(spark, *paths, max_columns=2, baseline_rows=100), "column_name"
    )
    assert (
        set(drift) == {"transactionamt", "productcd"}
        and 90 < drift["productcd"].n_baseline <= 100
    )
    assert (
        drift["productcd"].n_current
        == run_duckdb_query(
            "SELECT count(productcd) FROM prediction_log", small_tables
        )[0][0].as_py()
    )
    assert {path.name for path in (tmp_path / "report").iterdir()} == {
        "drift",
        "quality",
    }
    assert spark.read.parquet(f"{tmp_path}/report/quality/scope").first()[2:] == (
        2,
        100,
    )

    baseline_df = read_table(spark, small_tables, "train_transaction")
    report_row_counts = [
        monitor_target(baseline_df, current_df, f"{tmp_path}/report").count()
        for current_df in (log_df.drop("isfraud"), log_df, log_df)
    ]
    assert (
        report_row_counts == [0, 1, 1]
        and len(list((tmp_path / "report" / "target").iterdir())) == 2
    )


def test_cli_runs_builtin_report_by_name(spark, small_tables, tmp_path):
    assert (
        main(
            ["report", "class_balance", small_tables, "--output", f"{tmp_path}/report"],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 8


@pytest.mark.parametrize(
    "wrong", [{"boosting": {"depth": 3}}, {"model": {}}, {"boosting": {"subsample": 0}}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings().override(**wrong)
