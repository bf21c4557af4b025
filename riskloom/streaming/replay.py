"""Replay a stored table as a stream, for backfills and for testing restarts and rollouts."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from riskloom.functions.calendar import microseconds
from riskloom.functions.sqltext import literal
from riskloom.operators.columns import numeric_columns
from riskloom.operators.frames import with_columns
from riskloom.sources import files


class TableReplay:
    """Split a table into consecutive periods and move them to ``inbox`` one at a time, with all rows unchanged.

    ``order_column`` is a timestamp or a sequence number.
    """

    def __init__(
        self, table: DataFrame, order_column: str, folder: str, n_periods: int = 2
    ):
        self._spark = table.sparkSession
        self._waiting = f"{folder}/waiting"
        self._n_periods = n_periods
        self.inbox = f"{folder}/inbox"

        order_expr = (
            order_column
            if order_column in numeric_columns(table)
            else microseconds(order_column)
        )
        probabilities = [period / n_periods for period in range(1, n_periods)]
        upper_bounds = table.selectExpr(f"{order_expr} AS time").approxQuantile(
            "time", probabilities, 0.01
        )
        period_expr = " + ".join(
            [
                "0",
                *(
                    f"if({order_expr} > {literal(bound)}, 1, 0)"
                    for bound in upper_bounds
                ),
            ]
        )
        with_columns(table, period=period_expr).write.partitionBy("period").parquet(
            self._waiting
        )
        files.make_folder(self._spark, self.inbox)

    def __iter__(self) -> Iterator[int]:
        """Move each period's files to ``inbox``, then yield its index."""
        for period in range(self._n_periods):
            source = f"{self._waiting}/period={period}"
            if files.exists(self._spark, source):
                files.move(self._spark, source, f"{self.inbox}/{period}")
            yield period
