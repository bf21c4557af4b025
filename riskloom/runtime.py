"""Cluster-safe utilities for the shared checkpoint directory, reliable checkpoints and size checks.

Two session settings limit how much data is sent to a single task or executor:

``spark.riskloom.maxGroupRows``
    Maximum number of rows per group that a single task sorts. Larger groups are split.
``spark.riskloom.maxBroadcastBytes``
    Maximum measured size of a broadcast table. Larger tables use a shuffle join.
"""

import atexit
import gc
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial, reduce
from itertools import batched
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.sources import files

MAX_GROUP_ROWS = "spark.riskloom.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.riskloom.maxBroadcastBytes"

# Approximate cost of processing a row with all its fields, relative to a narrow row.
WIDE_ROW_COST = 20

_CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"
_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
_CELLS_IN_CACHE = 100_000
_MAX_NARROW_COLUMNS = 100
_MAX_CONCURRENT_ACTIONS = 6
_CHECKPOINT_DIR_LOCK = threading.Lock()


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions for a shuffle that must not be coalesced."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset. It then gets a temporary folder, which is
    removed when Python exits.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        active_dir = sc.getCheckpointDir()
        if configured_dir:
            checkpoint_dir = files.qualify_path(spark, configured_dir)
            if not (
                active_dir
                and files.qualify_path(spark, active_dir).startswith(
                    f"{checkpoint_dir}/"
                )
            ):
                sc.setCheckpointDir(checkpoint_dir)
            return checkpoint_dir
        if not active_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            temp_dir = tempfile.mkdtemp(prefix="riskloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    Spark deletes the files once no plan references them.
    """
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = df.checkpoint()
    # The cleanup setting is fixed at session startup. If it is off, register this checkpoint with the cleaner directly.
    if (
        spark.conf.get(_CLEAN_CHECKPOINTS_KEY, "false") != "true"
        and (cleaner := spark._jsc.sc().cleaner()).isDefined()
    ):
        jrdd = checkpointed_df._jdf.queryExecution().logical().rdd()
        cleaner.get().registerRDDCheckpointDataForCleanup(jrdd, jrdd.id())
    return checkpointed_df


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and return it with the SQL aggregates observed during the write."""
    observation = Observation()
    checkpointed_df = checkpoint_df(
        df.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
    return checkpointed_df, metrics["n_rows"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def scanning_whole_rows(df: DataFrame) -> Iterator[None]:
    """Temporarily lower the Parquet reader batch size so that batches of a wide ``df`` fit in the CPU cache.

    An explicitly configured batch size is left unchanged. The batch size never affects results.
    """
    conf = df.sparkSession.conf
    n_columns = len(df.columns)
    if (
        n_columns <= _MAX_NARROW_COLUMNS
        or conf.get(_READER_BATCH_SIZE_KEY, None) is not None
    ):
        yield
        return
    conf.set(_READER_BATCH_SIZE_KEY, str(max(1, _CELLS_IN_CACHE // n_columns)))
    try:
        yield
    finally:
        conf.unset(_READER_BATCH_SIZE_KEY)


@cache
def _freeze_gc_once(n_modules: int) -> None:
    gc.collect()
    gc.freeze()


def freeze_worker_gc() -> None:
    """Exclude imported modules from the garbage collection that follows every Python task. Call from short tasks.

    Scanning NumPy, pandas and Spark objects takes longer than such a task. Repeat calls act only after new imports.
    """
    _freeze_gc_once(len(sys.modules))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a join side that grows with the data.

    Spark estimates sizes from compressed files and assumes one element per array. On these tables
    it would broadcast join sides that are a hundred times larger than estimated.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Broadcast a join side if its measured size is within the limit; otherwise hint a shuffle join."""
    return (
        F.broadcast(df)
        if n_bytes <= max_broadcast_bytes(df.sparkSession)
        else hint_shuffle_join(df)
    )


def underutilizes_cores(scan_df: DataFrame) -> bool:
    """Return whether a scan has so few input splits that it uses at most half of the cores."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    partition_ids = scan_df.select(F.spark_partition_id())
    n_splits = partition_ids.rdd.getNumPartitions()
    if cores / 2 < n_splits <= cores:
        # Parquet is read in whole row groups, so some splits may be empty. This count reads no columns.
        n_splits = partition_ids.distinct().count()
    return n_splits <= cores / 2


def spread(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores, *keys) if underutilizes_cores(scan_df) else scan_df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, pairwise. Each union reanalyses its whole plan, so a long chain would be slow."""
    dfs = list(dfs)
    while len(dfs) > 1:
        dfs = [reduce(DataFrame.unionByName, pair) for pair in batched(dfs, 2)]
    return dfs[0]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    return run_concurrently(spark, *(partial(action, item) for item in items))
