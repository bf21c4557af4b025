"""Merge late-arriving labels into the stored prediction log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import week_of
from riskloom.operators.frames import with_columns, deduplicate_by_key
from riskloom.operators.labels import (
    apply_reports,
    find_outdated_rows,
    get_latest_reports,
    with_label_source,
)
from riskloom.runtime import (
    broadcast_if_small,
    hint_shuffle_join,
    checkpoint_with_count,
    checkpoint_df,
)
from riskloom.schema import REQUEST_KEY
from riskloom.sources.partitioned import UpdatableTable

_BYTES_PER_REPORT = 96


class LabelledLog:
    """Prediction log with one row per request, partitioned by week. Updates rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpdatableTable(spark, path, "log_week")

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, log: DataFrame) -> None:
        """Insert requests that are not yet in the table. Existing rows keep their labels."""
        incoming = with_columns(
            with_label_source(deduplicate_by_key(log, REQUEST_KEY)),
            log_week=week_of("logged_at"),
        )
        if not self._table.exists():
            self._table.create(incoming)
            return
        new_rows = checkpoint_df(
            incoming.join(
                hint_shuffle_join(self._table.partitions_to_update(incoming)),
                REQUEST_KEY,
                "left_anti",
            )
        )
        self._table.replace_partitions(
            self._table.partitions_to_update(new_rows).unionByName(new_rows)
        )

    def merge_reports(self, reports: DataFrame) -> None:
        """Upsert reported labels. The merge is idempotent, and batches may arrive in any order."""
        latest_reports, n_reports = checkpoint_with_count(get_latest_reports(reports))
        latest_reports = broadcast_if_small(
            latest_reports, n_reports * _BYTES_PER_REPORT
        )
        affected_partitions = self._table.partitions_to_update(
            find_outdated_rows(self._table.read_for_update(), latest_reports)
        )
        self._table.replace_partitions(
            apply_reports(affected_partitions, latest_reports)
        )
