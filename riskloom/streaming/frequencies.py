"""Incremental updates to the card and address counts used by the frequency features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sqltext import array, quote
from riskloom.operators.counts import column_name_at_position
from riskloom.operators.features import FREQUENCY_COLUMNS
from riskloom.operators.frames import aggregate, with_columns
from riskloom.sources import files
from riskloom.sources.partitioned import UpdatableTable, overwrite_partitions
from riskloom.streaming.runner import StreamJob, StreamOptions, start

_KEY_COLUMNS = ["column_name", "field_value"]
_BASE = -1


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-column value counts for a batch or streaming DataFrame in a single aggregation."""
    values_expr = array(f"CAST({quote(name)} AS DOUBLE)" for name in columns)
    unpivoted_df = df.selectExpr(
        f"posexplode({values_expr}) AS (position, value)"
    ).filter("value IS NOT NULL AND NOT isnan(value)")
    # Add zero to normalize -0.0 to 0.0, because the state store compares keys bytewise.
    return aggregate(
        with_columns(unpivoted_df, value="value + 0D"),
        ["position", "value"],
        n="count(*)",
    ).selectExpr(
        f"{column_name_at_position(columns)} AS column_name",
        "value AS field_value",
        "n",
    )


def _get_latest_totals(totals_df: DataFrame) -> DataFrame:
    """Return the latest totals for each key. Totals never decrease, so the maximum is the latest."""
    return aggregate(
        totals_df, _KEY_COLUMNS, n_initial="max(n_initial)", n_added="max(n_added)"
    )


def track_frequencies(
    transactions: DataFrame,
    training: DataFrame,
    path: str,
    options: StreamOptions,
    columns: Sequence[str] = FREQUENCY_COLUMNS,
    n_slots: int = 64,
) -> StreamJob:
    """Seed the table at ``path`` with the training counts once, then upsert counts as transactions arrive.

    Each micro-batch writes only its changed totals, round-robin, to one of ``n_slots`` partitions.
    These are compacted into a separate base partition before they are reused. The stream emits running
    totals rather than increments, so batch retries are idempotent.
    """
    spark = transactions.sparkSession
    table = UpdatableTable(spark, path, "slot")
    n_slots = files.get_or_create_record(
        spark, f"{path}/_layout.json", lambda: {"n_slots": n_slots}
    )["n_slots"]
    if not table.exists():
        initial_df = _count_values(training, columns).selectExpr(
            *_KEY_COLUMNS, "n AS n_initial", "0L AS n_added"
        )
        table.create(with_columns(initial_df, slot=str(_BASE)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = batch_id % n_slots
        if batch_id and not slot:
            table.replace_partitions(
                with_columns(
                    _get_latest_totals(table.read_for_update()), slot=str(_BASE)
                )
            )
        totals_df = batch_df.selectExpr(
            *_KEY_COLUMNS, "0L AS n_initial", "n AS n_added", f"{slot} AS slot"
        )
        overwrite_partitions(totals_df.hint("rebalance"), path, "slot")

    query = start(
        spark,
        _count_values(transactions, columns)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch),
        options,
    )
    return StreamJob(
        query,
        lambda: with_columns(
            _get_latest_totals(table.read()), n_total="n_initial + n_added"
        ),
    )
