"""Partitioned Parquet tables updated with dynamic partition overwrite."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.runtime import scanning_whole_rows
from riskloom.sources import files


def overwrite_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite the partitions present in ``rows``. Existing data stays readable until the job commits."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with scanning_whole_rows(rows):
        writer.partitionBy(*partition_columns).parquet(path)


@dataclass(frozen=True)
class UpdatableTable:
    """A single-writer Parquet table that supports read-modify-write updates of its partitions.

    Spark replaces partitions one at a time, so a crash during the commit could lose one. New
    partitions are therefore fully staged first, and the next writer completes any interrupted update.
    """

    spark: SparkSession
    path: str
    partition_column: str

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_schema.json"

    def exists(self) -> bool:
        return files.exists(self.spark, self._schema_file)

    def create(self, rows: DataFrame) -> None:
        overwrite_partitions(
            rows.hint("rebalance", self.partition_column),
            self.path,
            self.partition_column,
        )
        files.create_record_atomically(
            self.spark, self._schema_file, {"ddl": rows.schema.toNullable().toDDL()}
        )

    def read(self) -> DataFrame:
        return self._scan(self.path)

    def read_for_update(self) -> DataFrame:
        """Complete any interrupted update from a previous writer, then read the table."""
        for name in files.list_names(self.spark, self._staging):
            staging_path = f"{self._staging}/{name}"
            if files.is_complete(self.spark, staging_path) and not files.exists(
                self.spark, f"{staging_path}/_APPLIED"
            ):
                self._apply(staging_path)
                files.write_text(self.spark, f"{staging_path}/_APPLIED", "")
        return self.read()

    def partitions_to_update(self, rows: DataFrame) -> DataFrame:
        """Return the existing data for the partitions present in ``rows``. Only partition values are collected."""
        partition_values = [
            value
            for (value,) in rows.select(self.partition_column).distinct().collect()
        ]
        return self.read_for_update().filter(
            F.col(self.partition_column).isin(partition_values)
        )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows``, which may be derived from this table."""
        staging_folder = files.UniqueFolder(self.spark, self._staging)
        with scanning_whole_rows(rows):
            rows.hint("rebalance", self.partition_column).write.parquet(
                staging_folder.path
            )
        self._apply(staging_folder.path)
        staging_folder.discard()

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(
            files.read_json_record(self.spark, self._schema_file)["ddl"]
        ).parquet(path)

    def _apply(self, staging_path: str) -> None:
        overwrite_partitions(self._scan(staging_path), self.path, self.partition_column)
