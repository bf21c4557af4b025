"""Intermediate tables on shared storage that survive executor loss but do not outlive their job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import get_checkpoint_dir
from riskloom.sources.files import UniqueFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups keep a writer's buffer small and let many tasks read one file.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
}


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each action in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    with dropping_shuffle_files(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """A temporary directory for one operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = UniqueFolder(spark, get_checkpoint_dir(spark))
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def new_path(self) -> str:
        return f"{self._folder.path}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.new_path())
