"""Utilities for small metadata files (markers, manifests, run records) on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raise ``FileExistsError`` if the target exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already")
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(read_text(spark, path))


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    write_text(spark, path, json.dumps(record))


def create_record_atomically(
    spark: SparkSession, path: str, record: dict[str, Any]
) -> None:
    """Create a JSON file atomically by renaming a temporary file. Fail if ``path`` exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_json_record(spark, temp_path, record)
    move(spark, temp_path, path)


def get_or_create_record(
    spark: SparkSession, path: str, factory: Callable[[], dict[str, Any]]
) -> dict[str, Any]:
    """Return the record at ``path``, calling ``factory`` only if it is missing so it is stable across restarts."""
    if not exists(spark, path):
        create_record_atomically(spark, path, factory())
    return read_json_record(spark, path)


class UniqueFolder:
    """A temporary folder whose unique name makes it safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def discard(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        # Delete the _SUCCESS marker first so a partially deleted folder never looks complete.
        fs.delete(
            _get_filesystem_and_path(self._spark, f"{self.path}/_SUCCESS")[1], False
        )
        fs.delete(hadoop_path, True)
