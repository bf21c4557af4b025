"""Ingestion queries for incoming CSV files and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import aggregate, union_with_source
from riskloom.plans.ingest import ingest_lines
from riskloom.queries.common import pack_column_groups
from riskloom.runtime import run_concurrently, new_scratch_path, spread
from riskloom.schema import PROCESSOR_FIELDS, TABLES
from riskloom.sources import csv_lines, tables
from riskloom.sources.tables import read_table


def ingest_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid CSV records into a typed table and read them back. Invalid records are quarantined."""
    valid_df, _ = ingest_lines(
        read_table(spark, data_dir, "transaction_csv"),
        new_scratch_path(spark, "ingest"),
    )
    return pack_column_groups(valid_df, v_values=PROCESSOR_FIELDS)


def csv_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per file and validation outcome so the data provider knows what to fix."""
    validated_df = csv_lines.check_lines(
        spread(read_table(spark, data_dir, "transaction_csv")),
        TABLES["train_transaction"],
    )
    outcomes_df = validated_df.selectExpr(
        "file_name", "coalesce(reason, 'good') AS outcome"
    )
    return aggregate(outcomes_df, outcomes_df.columns, n_lines="count(*)")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column and count its missing, numeric and non-numeric values."""
    lines_df = spread(read_table(spark, data_dir, "transaction_csv").select("line"))
    return csv_lines.infer_types(
        csv_lines.split_cells(lines_df), list(TABLES["train_transaction"])
    )


def read_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the prediction log through Parquet and CSV, selecting the reader by file extension."""
    log_df = read_table(spark, data_dir, "prediction_log")
    base_path = f"{new_scratch_path(spark, 'formats')}/prediction_log"
    run_concurrently(
        spark,
        lambda: tables.write_parquet(log_df, f"{base_path}.parquet"),
        lambda: tables.write_csv(spread(log_df), f"{base_path}.csv"),
    )
    column_types = dict(log_df.dtypes)
    dfs_by_format = {
        suffix: tables.read_by_extension(spark, f"{base_path}.{suffix}", column_types)
        for suffix in ("parquet", "csv")
    }
    return union_with_source("file_format", dfs_by_format)
