"""Ingestion job: parse raw CSV lines into a typed Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import run_concurrently, spread
from riskloom.schema import TABLES
from riskloom.sources.csv_lines import (
    bad_lines,
    check_lines,
    doubtful_lines,
    read_lines,
    typed_rows,
)
from riskloom.sources.tables import table_path, write_parquet


def ingest_lines(
    lines: DataFrame, output: str, table: str = "train_transaction"
) -> tuple[DataFrame, DataFrame]:
    """Parse the ``line`` column with the schema of ``table``, then write and return the valid rows and bad lines.

    Overwrites ``<table>.parquet`` and ``<table>_bad_lines.parquet`` in ``output``.
    """
    lines, column_types = spread(lines), TABLES[table]
    # Parsed lines are too large to cache across both writes, so the bad-lines write reparses only suspect lines.
    valid_df = typed_rows(check_lines(lines, column_types), column_types)
    invalid_df = bad_lines(
        check_lines(doubtful_lines(lines, column_types), column_types)
    )
    valid_table, invalid_table = run_concurrently(
        lines.sparkSession,
        lambda: write_parquet(valid_df, table_path(output, table)),
        lambda: write_parquet(invalid_df, table_path(output, f"{table}_bad_lines")),
    )
    return valid_table, invalid_table


def ingest_files(
    spark: SparkSession, path: str, output: str, table: str = "train_transaction"
) -> tuple[DataFrame, DataFrame]:
    """Run ``ingest_lines`` on the CSV files at ``path``."""
    return ingest_lines(read_lines(spark, path), output, table)
