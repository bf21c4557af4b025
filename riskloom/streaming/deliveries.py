"""Streaming upserts of incoming CSV records into the labelled transaction table."""

import math

from pyspark.sql import DataFrame

from riskloom.operators.frames import with_columns
from riskloom.runtime import cached, run_concurrently
from riskloom.schema import ID_BLOCK, KEY, LINE, TABLES
from riskloom.sources import files
from riskloom.sources.csv_lines import bad_lines, check_lines, typed_rows
from riskloom.sources.partitioned import UpdatableTable, overwrite_partitions
from riskloom.sources.tables import table_path
from riskloom.streaming.runner import StreamJob, StreamOptions, start

_TABLE = "train_transaction"
_IDS_PER_BLOCK = 2**18
_MIN_BLOCKS = 16


def merge_deliveries(
    lines: DataFrame, labelled_df: DataFrame, output_dir: str, options: StreamOptions
) -> StreamJob:
    """Store ``labelled`` once as ``train_transaction.parquet`` in ``output``, and upsert arriving records into it.

    Of the good, labelled lines of a transaction, that with the highest ``line_id`` replaces its whole
    row, so neither the order of arrival nor repeats matter. Other lines are filed with their reason in
    ``train_transaction_bad_lines.parquet``. The table is divided by blocks of consecutive ids, and a
    batch rewrites only the blocks that it has records for.
    """
    spark, types = lines.sparkSession, TABLES[_TABLE]
    table = UpdatableTable(spark, table_path(output_dir, _TABLE), ID_BLOCK)
    layout = files.get_or_create_record(
        spark,
        f"{table.path}/_layout.json",
        lambda: {
            "n_blocks": max(
                _MIN_BLOCKS, math.ceil(2 * labelled_df.count() / _IDS_PER_BLOCK)
            )
        },
    )
    partition_exprs = {
        ID_BLOCK: f"pmod({KEY} DIV {_IDS_PER_BLOCK}, {layout['n_blocks']})"
    }
    if not table.exists():
        table.create(
            with_columns(
                labelled_df.select(*types),
                **{LINE: "CAST(NULL AS BIGINT)"},
                **partition_exprs,
            )
        )

    def upsert(validated_df: DataFrame) -> None:
        updates_df = with_columns(
            typed_rows(validated_df, types, keep=[LINE]), **partition_exprs
        )
        combined_df = table.partitions_to_update(updates_df).unionByName(updates_df)
        ranked_df = with_columns(
            combined_df,
            _place=f"row_number() OVER (PARTITION BY {KEY} ORDER BY {LINE} DESC NULLS LAST)",
        )
        table.replace_partitions(ranked_df.filter("_place = 1").drop("_place"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(check_lines(batch_df, types, require_label=True)) as validated_df:
            rejected_df = with_columns(bad_lines(validated_df), batch=str(batch_id))
            run_concurrently(
                spark,
                lambda: upsert(validated_df),
                lambda: overwrite_partitions(
                    rejected_df, table_path(output_dir, f"{_TABLE}_bad_lines"), "batch"
                ),
            )

    return StreamJob(
        start(spark, lines.writeStream.foreachBatch(merge_batch), options),
        lambda: table.read().drop(ID_BLOCK),
    )
