"""Apply fitted lookup tables of any size, such as dictionary and frequency encodings, to many columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import literal, literals, quote
from riskloom.operators.frames import aggregate, with_columns
from riskloom.runtime import (
    hint_shuffle_join,
    max_broadcast_bytes,
    num_shuffle_partitions,
)

_INLINE_ENTRIES = 256
_INLINE_KEY_BYTES = 4096
_BYTES_PER_ENTRY = 64


@dataclass
class _ColumnEntries:
    """Size statistics and the most frequent lookup entries for one column."""

    count: int = 0
    n_bytes: int = 0
    frequent: dict[str | float, int] = field(default_factory=dict)

    def inline(self, key: str) -> str:
        if not self.frequent:
            return "NULL"
        map_expr = f"map_from_arrays(array({literals(self.frequent)}), array({literals(self.frequent.values())}))"
        return f"try_element_at({map_expr}, {key})"


def _get_hot_key_hashes(df: DataFrame, key: str) -> str:
    """Return the hot key hashes of a table or micro-batch as a SQL list. Streaming DataFrames cannot be counted."""
    counts_df = df.selectExpr(f"xxhash64({key}) AS hashed").groupBy("hashed").count()
    hot_keys = (
        []
        if df.isStreaming
        else counts_df.orderBy(F.desc("count"), "hashed").take(_INLINE_ENTRIES)
    )
    return literals([0, *(row.hashed for row in hot_keys)])


class LookupTable:
    """A stored lookup table ``(column_name, key, value, n_rows)`` with integer values.

    Each column uses the cheapest safe strategy. A column with few entries becomes a map literal and needs
    no join. A larger one is broadcast if its measured size allows. Otherwise it uses a shuffle join with skew
    handling: hot keys from training are resolved from the map literal, and hot keys in the input are salted.
    """

    def __init__(self, table: DataFrame, key: str, value: str):
        self.table = table
        self._entries = table.selectExpr(
            "column_name", f"{key} AS _key", f"{value} AS _value", "n_rows"
        )
        self._key_type, self._value_type = (
            dict(table.dtypes)[name] for name in (key, value)
        )
        self._columns = self._measure_columns()

    def _measure_columns(self) -> dict[str, _ColumnEntries]:
        key_string = "CAST(_key AS STRING)"
        sizes_df = aggregate(
            self._entries,
            ["column_name"],
            size="count(*)",
            n_bytes=f"sum(octet_length({key_string}) + {_BYTES_PER_ENTRY})",
        )
        inlinable_df = self._entries.filter(
            f"octet_length({key_string}) <= {_INLINE_KEY_BYTES} AND is_valid_utf8({key_string})"
        )
        ranked_df = with_columns(
            inlinable_df,
            place="row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, _key)",
        )
        rows = sizes_df.unionByName(
            ranked_df.filter(f"place <= {_INLINE_ENTRIES}"), allowMissingColumns=True
        ).collect()

        columns = {
            row.column_name: _ColumnEntries(row.size, row.n_bytes)
            for row in rows
            if row.place is None
        }
        for row in sorted(
            (row for row in rows if row.place), key=lambda row: row.place
        ):
            columns[row.column_name].frequent[row["_key"]] = row["_value"]
        return columns

    def size(self, column: str) -> int:
        return self._columns.get(column, _ColumnEntries()).count

    def default(self, column: str) -> int:
        """Return the default value for keys missing from the table."""
        return 0

    def expression(self, column: str, key: str) -> str | None:
        """Return SQL that looks up the expression ``key``, or None if the column's entries require a join."""
        entries = self._columns.get(column, _ColumnEntries())
        if len(entries.frequent) < entries.count:
            return None
        return self._or_default(
            entries.inline(f"CAST({key} AS {self._key_type})"), column
        )

    def apply(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """For each ``output: column`` pair, look up the values of ``column`` and write them to ``output``."""
        output_exprs, temp_columns, source_df = {}, [], df
        for output, column in outputs.items():
            output_exprs[output] = self.expression(column, quote(column))
            if output_exprs[output] is None:
                temp_columns.append(f"_found_{len(temp_columns)}")
                df = self._join(df, source_df, column, temp_columns[-1])
                output_exprs[output] = self._or_default(temp_columns[-1], column)
        return (
            with_columns(df, **output_exprs).drop(*temp_columns) if output_exprs else df
        )

    def _or_default(self, lookup_expr: str, column: str) -> str:
        return f"CAST(coalesce({lookup_expr}, {literal(self.default(column))}) AS {self._value_type})"

    def _join(
        self, df: DataFrame, source_df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Join the lookup values to ``df`` as ``output_column``. ``source_df`` is ``df`` before any lookup joins."""
        entries = self._columns[column]
        key = f"CAST({quote(column)} AS {self._key_type})"
        lookup_df = self._entries.filter(f"column_name = {literal(column)}").selectExpr(
            "_key", f"_value AS {output_column}"
        )
        if entries.n_bytes <= max_broadcast_bytes(df.sparkSession):
            return df.join(
                F.broadcast(lookup_df), F.expr(f"{key} = _key"), "left"
            ).drop("_key")

        # Rows with an inlined or null key are salted by partition ID to preserve their input distribution.
        # Keys that are hot only in the input get one salt per task, with the lookup entry replicated for each.
        hot_key_hashes = _get_hot_key_hashes(source_df, key)
        n_salts = num_shuffle_partitions(df.sparkSession)
        salt = f"if(xxhash64({key}) IN ({hot_key_hashes}), spark_partition_id() % {n_salts}, 0)"
        needs_join = f"_inline IS NULL AND {key} IS NOT NULL"
        salted_df = with_columns(df, _inline=entries.inline(key))
        salted_df = with_columns(
            salted_df,
            _route=f"if({needs_join}, xxhash64({key}) ^ {salt}, spark_partition_id())",
        )
        lookup_df = with_columns(
            lookup_df,
            _salt=f"explode(sequence(0, if(xxhash64(_key) IN ({hot_key_hashes}), {n_salts - 1}, 0)))",
        )
        lookup_df = with_columns(lookup_df, _home="xxhash64(_key) ^ _salt")
        joined_df = salted_df.join(
            hint_shuffle_join(lookup_df),
            F.expr(f"{key} = _key AND _route = _home"),
            "left",
        )
        return joined_df.selectExpr(
            *map(quote, df.columns),
            f"coalesce(_inline, {output_column}) AS {output_column}",
        )
