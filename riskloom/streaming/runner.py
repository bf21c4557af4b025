"""Shared streaming utilities: the file source, request deduplication and fault-tolerant sinks."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.operators.columns import with_standard_names
from riskloom.operators.frames import with_columns, from_records
from riskloom.runtime import hint_shuffle_join, cached, num_shuffle_partitions
from riskloom.schema import REQUEST_KEY, TABLES, ddl
from riskloom.settings import ColumnSettings
from riskloom.sources import files
from riskloom.sources.partitioned import UpdatableTable, overwrite_partitions

# State has one entry per request, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()
_FILES_PER_TASK = 4


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and watermark settings for a streaming query.

    Restarting with the same ``checkpoint`` resumes without data loss or duplicates. A new checkpoint
    requires new output folders. With a trigger ``interval`` such as ``"1 minute"`` the query keeps
    running; without one it processes the available data and stops.

    By default, requests are deduplicated however late they arrive, which keeps every id in state.
    ``lateness``, such as ``"7 days"``, sets a watermark that bounds the state; later rows may be dropped.
    """

    checkpoint: str
    interval: str | None = None
    lateness: str | None = None


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a callable that reads its output table."""

    query: StreamingQuery
    table: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Block until all currently available data is processed. The query keeps running."""
        # Wait twice: the first wait can be ended by a trigger that listed the files just before this call.
        self.query.processAllAvailable()
        self.query.processAllAvailable()

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.table()


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int | None = None,
    names: ColumnSettings = ColumnSettings(),
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with the declared schema of ``table_name``.

    A backlog is processed in micro-batches of a few files per task, so a failure retries only one batch.
    ``names`` specifies the source label and score columns, which are renamed to the standard names.
    """
    batch_size = files_per_batch or _FILES_PER_TASK * num_shuffle_partitions(spark)
    source_types = {
        names.renamed.get(name, name): dtype
        for name, dtype in TABLES[table_name].items()
    }
    reader = spark.readStream.schema(ddl(source_types)).options(
        recursiveFileLookup=True, maxFilesPerTrigger=batch_size
    )
    return with_standard_names(reader.parquet(path), names)


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(ids), bool)
    is_first[pc.index_in(pc.unique(ids), ids).to_numpy()] = True
    return pa.array(is_first)


def deduplicate_requests(
    stream_df: DataFrame, time_column: str, options: StreamOptions
) -> DataFrame:
    """Drop duplicate requests. Select only the required columns first, since all columns are shuffled.

    Spark's streaming deduplication has no map-side step, so a client that keeps resending one request
    would create a hot key and overload one task. Duplicates are therefore dropped within each Arrow
    batch before the shuffle, passing only the ids through Python.
    """
    stream_df = stream_df.filter(
        F.arrow_udf(_is_first_in_batch, "boolean")(REQUEST_KEY)
    )
    if options.lateness is None:
        return stream_df.dropDuplicates([REQUEST_KEY])
    watermarked_df = with_columns(
        stream_df, _event_time=f"CAST({time_column} AS TIMESTAMP_LTZ)"
    ).withWatermark("_event_time", options.lateness)
    return watermarked_df.dropDuplicates([REQUEST_KEY, "_event_time"]).drop(
        "_event_time"
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, options: StreamOptions
) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless the session configures another."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    # A query copies the session config at startup, so the defaults are set only while it starts.
    with _QUERY_START_LOCK:
        defaults = {
            name: value
            for name, value in _STATE_STORE_CONFIG.items()
            if spark.conf.get(name, None) is None
        }
        for name, value in defaults.items():
            spark.conf.set(name, value)
        try:
            return (
                writer.option("checkpointLocation", options.checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            for name in defaults:
                spark.conf.unset(name)


def append_to_table(
    stream_df: DataFrame, path: str, partition_column: str, options: StreamOptions
) -> StreamJob:
    """Append a stream to a partitioned Parquet table with exactly-once semantics."""
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(partition_column)
        .option("path", path)
    )
    return StreamJob(
        start(spark, writer, options),
        lambda: spark.read.schema(stream_df.schema).parquet(path),
    )


def upsert_aggregates(
    totals_df: DataFrame,
    keys: Sequence[str],
    partition_expr: str,
    path: str,
    options: StreamOptions,
    build_report: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """Upsert a streaming aggregate by ``keys``, writing it or the result of ``build_report`` to ``path``.

    The table is partitioned by ``partition_expr``, and ``build_report`` must process each partition
    independently. Each micro-batch emits only its changed totals and rewrites only their partitions.
    These are running totals rather than increments, so batch retries are idempotent.
    """
    spark = totals_df.sparkSession
    schema = (
        build_report(from_records(spark, [], totals_df.schema.toDDL())).schema
        if build_report
        else totals_df.schema
    )
    totals_table = UpdatableTable(
        spark, f"{options.checkpoint}/totals" if build_report else path, "part"
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(with_columns(batch_df, part=partition_expr)) as updates_df:
            if totals_table.exists():
                unchanged_df = totals_table.partitions_to_update(updates_df).join(
                    hint_shuffle_join(updates_df), list(keys), "left_anti"
                )
                totals_table.replace_partitions(updates_df.unionByName(unchanged_df))
            else:
                totals_table.create(updates_df)
            if build_report:
                report_df = build_report(
                    totals_table.partitions_to_update(updates_df).drop("part")
                )
                overwrite_partitions(
                    with_columns(report_df, part=partition_expr).repartition("part"),
                    path,
                    "part",
                )

    files.make_folder(spark, path)
    query = start(
        spark,
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        options,
    )
    return StreamJob(
        query, lambda: spark.read.schema(schema).parquet(path).drop("part")
    )
