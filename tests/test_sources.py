import datetime as dt
from pathlib import Path

import pytest

from riskloom.plans.ingest import ingest_files
from riskloom.plans.labels import LabelledLog
from riskloom.sources import files, partitioned, tables
from riskloom.sources.partitioned import UpdatableTable
from tests.support import collect_by_key


def test_ingest_casts_valid_rows_and_reports_rejection_reasons(spark, tmp_path):
    # Synthetic identity rows, most of them intentionally malformed.
    lines = [
        "TransactionID,id_01",
        "",
        "1,NA, 2.5 " + "," * 38 + '"a, ""b"""',
        "2,1",
        "x" + "," * 40,
        "3,one" + "," * 39,
        '4,"open',
    ]
    (tmp_path / "delivery.csv").write_text("\r\n".join(lines))
    valid_df, rejected_df = ingest_files(
        spark, str(tmp_path / "delivery.csv"), str(tmp_path / "out"), "train_identity"
    )
    assert valid_df.select(
        "transactionid", "id_01", "id_02", "deviceinfo"
    ).collect() == [(1, None, 2.5, 'a, "b"')]
    reasons = ["wrong_field_count", "bad_id", "not_a_number:id_01", "unclosed_quote"]
    assert set(rejected_df.collect()) == {
        ("delivery.csv", line, reason) for line, reason in zip(lines[3:], reasons)
    }


def test_infers_types_of_undeclared_csv_columns(spark, tmp_path):
    (tmp_path / "log.csv").write_text("isFraud,Whole,gappy,word\n1.0,1,N/A,x\n,2,3,7\n")
    actual_df = tables.read_by_extension(
        spark, str(tmp_path / "log.csv"), {"isfraud": "int"}
    )
    assert actual_df.dtypes == [
        ("isfraud", "int"),
        ("whole", "bigint"),
        ("gappy", "double"),
        ("word", "string"),
    ]
    assert actual_df.collect() == [(1, 1, None, "x"), (None, 2, 3.0, "7")]


@pytest.mark.parametrize(
    "name, error", [("log.json", ValueError), ("absent.csv", FileNotFoundError)]
)
def test_unsupported_extensions_and_missing_paths_are_rejected(
    spark, tmp_path, name, error
):
    (tmp_path / "log.json").write_text("{}")
    with pytest.raises(error):
        tables.read_by_extension(spark, str(tmp_path / name))


def test_atomic_create_does_not_overwrite_existing_record(spark, tmp_path):
    path = str(tmp_path / "folder" / "record.json")
    files.create_record_atomically(spark, path, {"text": "café"})
    with pytest.raises(FileExistsError):
        files.create_record_atomically(spark, path, {})
    assert files.read_json_record(spark, path) == {"text": "café"}


def test_next_writer_completes_interrupted_update(spark, tmp_path, monkeypatch):
    table = UpdatableTable(spark, str(tmp_path / "table"), "part")
    table.create(spark.range(4).selectExpr("id", "int(id % 2) AS part"))
    original_overwrite = partitioned.overwrite_partitions

    def fail_after_partial_write(df, *args):
        original_overwrite(df.filter("id = 10"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned, "overwrite_partitions", fail_after_partial_write)
        table.replace_partitions(table.read().selectExpr("id + 10 AS id", "part"))
    assert set(collect_by_key(table.read_for_update(), "id")) == {10, 11, 12, 13}

    table.replace_partitions(
        table.read().filter("part = 1").selectExpr("id + 10 AS id", "part")
    )
    assert set(collect_by_key(table.read(), "id")) == {10, 21, 12, 23}


def test_late_labels_merge_in_any_order_and_rewrite_only_changed_partitions(
    spark, tmp_path
):
    def day(day_of_month):
        return dt.datetime(2019, 1, day_of_month)

    log_schema = "request_id long, logged_at timestamp_ntz, isfraud int, note string"
    log_df = spark.createDataFrame(
        [
            (1, day(1), 1, "a"),
            (2, day(2), None, "b"),
            (2, day(2), None, "b"),
            (3, day(9), 0, "c"),
        ],
        log_schema,
    )
    report_schema = "request_id long, reported_at timestamp_ntz, isfraud int"
    later_reports_df = spark.createDataFrame(
        [(1, day(20), 0), (2, day(15), 0), (3, day(21), None), (99, day(20), 1)],
        report_schema,
    )
    earlier_reports_df = spark.createDataFrame(
        [(1, day(10), 1), (2, day(15), 1)], report_schema
    )

    labelled_log = LabelledLog(spark, str(tmp_path))
    labelled_log.add(log_df)
    unchanged_partition_files = set(Path(tmp_path, "log_week=2019-01-07").iterdir())
    for reports_df in (later_reports_df, earlier_reports_df, later_reports_df):
        labelled_log.merge_reports(reports_df)
    labelled_log.add(
        log_df.union(spark.createDataFrame([(4, day(3), None, "d")], log_schema))
    )

    assert sorted(
        labelled_log.read()
        .select("request_id", "isfraud", "label_source", "reported_at", "note")
        .collect()
    ) == [
        (1, 0, "report", day(20), "a"),
        (2, 1, "report", day(15), "b"),
        (3, 0, "log", None, "c"),
        (4, None, "none", None, "d"),
    ]
    assert (
        set(Path(tmp_path, "log_week=2019-01-07").iterdir())
        == unchanged_partition_files
    )
