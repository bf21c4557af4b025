"""Running totals and exact quantiles over groups of any size.

A window function sorts each group in one task. Groups too large for that are range-partitioned;
each partition is summed independently and then offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import literal, names, quote
from riskloom.operators.frames import aggregate, with_columns
from riskloom.runtime import (
    checkpoint_with_count,
    max_group_rows,
    num_shuffle_partitions,
    checkpoint_df,
)


def _build_window_clauses(
    keys: Sequence[str], order: Sequence[str]
) -> tuple[str, str, str]:
    """Build window clauses with an unbounded frame, no explicit frame, and a cumulative frame."""
    # With the same order in all three, Spark evaluates them in one pass.
    window_spec = (
        f"PARTITION BY {names(keys)} ORDER BY {names(order)}"
        if keys
        else f"ORDER BY {names(order)}"
    )
    frames = (
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        "",
        "ROWS UNBOUNDED PRECEDING",
    )
    return tuple(f"OVER ({window_spec} {frame})" for frame in frames)


def _with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_exprs: dict[str, str],
    with_next: bool,
) -> DataFrame:
    full_window, ordered_window, running_window = _build_window_clauses(keys, order)
    columns = {
        f"{name}_running": f"sum({sql}) {running_window}"
        for name, sql in value_exprs.items()
    }
    if with_next:
        columns["next_value"] = f"lead({quote(order[0])}) {ordered_window}"
    return with_columns(
        df,
        **columns,
        **{
            f"{name}_total": f"sum({sql}) {full_window}"
            for name, sql in value_exprs.items()
        },
    )


def _compute_range_offsets(
    ranges_df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    value_exprs: dict[str, str],
) -> DataFrame:
    """Compute each range partition's offsets, its group totals and the first value of the next partition.

    Only groups that cross a partition boundary appear, so there are at most two rows per partition.
    """
    full_window, ordered_window, running_window = _build_window_clauses(
        keys, ["_range"]
    )
    sum_exprs = {
        f"_{name}": f"coalesce(sum({sql}), 0)" for name, sql in value_exprs.items()
    }
    range_totals_df = aggregate(
        ranges_df, [*keys, "_range"], _first=f"min({quote(order_column)})", **sum_exprs
    )
    offsets_df = range_totals_df.selectExpr(
        f"struct({names([*keys, '_range'])}) AS _place",
        f"count(*) {full_window} AS _n_ranges",
        f"lead(_first) {ordered_window} AS _next_first",
        *(
            f"sum(_{name}) {running_window} - _{name} AS _{name}_before"
            for name in value_exprs
        ),
        *(f"sum(_{name}) {full_window} AS _{name}_group" for name in value_exprs),
    )
    return offsets_df.filter("_n_ranges > 1")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_exprs: dict[str, str],
    with_next: bool = False,
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``<name>_running`` and ``<name>_total`` for each of ``value_exprs``, per group, in ascending order.

    ``with_next`` adds ``next_value``, the first order column of the following row. Pass
    ``largest_group`` if an upper bound on the group size is known; otherwise ``df`` is checkpointed
    and counted. Rows that tie in ``order`` stay in one partition, so pre-aggregate heavily tied values.
    """
    spark = df.sparkSession
    if largest_group is None:
        df, largest_group = checkpoint_with_count(df)
    if largest_group <= max_group_rows(spark):
        return _with_running_totals(df, keys, order, value_exprs, with_next)

    # Range boundaries are sampled. Checkpointing keeps them stable for both consumers and for retried tasks.
    n_ranges = num_shuffle_partitions(spark)
    partitioned_df = df.repartitionByRange(n_ranges, *map(quote, [*keys, *order]))
    ranges_df = checkpoint_df(
        with_columns(partitioned_df, _range="spark_partition_id()")
    )
    offsets_df = _compute_range_offsets(ranges_df, keys, order[0], value_exprs)
    local_totals_df = _with_running_totals(
        ranges_df.repartitionById(n_ranges, "_range"),
        [*keys, "_range"],
        order,
        value_exprs,
        with_next,
    )
    joined_df = with_columns(
        local_totals_df, _place=f"struct({names([*keys, '_range'])})"
    ).join(F.broadcast(offsets_df), "_place", "left")
    adjusted_exprs = {
        f"{name}_running": f"{name}_running + coalesce(_{name}_before, 0)"
        for name in value_exprs
    }
    adjusted_exprs |= {
        f"{name}_total": f"coalesce(_{name}_group, {name}_total)"
        for name in value_exprs
    }
    if with_next:
        adjusted_exprs["next_value"] = "coalesce(next_value, _next_first)"
    return with_columns(joined_df, **adjusted_exprs).drop("_range", *offsets_df.columns)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 0, in ascending ``order``."""
    numbered_df = running_totals(
        df, keys, order, {"_row": "1L"}, largest_group=largest_group
    )
    return numbered_df.selectExpr(
        "* EXCEPT (_row_running, _row_total)",
        f"_row_running - 1 AS {quote(output_column)}",
    )


def rank_numeric_values(
    counts_df: DataFrame,
    keys: Sequence[str],
    condition: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Add cumulative counts of the values matching ``condition``, for ``value_at``, ``median`` and ``quantile``."""
    return running_totals(
        counts_df,
        keys,
        ["number"],
        {"n": f"if({condition}, n, 0)"},
        largest_group=largest_group,
    )


def value_at(position: str) -> str:
    """Build a SQL aggregate over ranked counts for the value at a 0-based position in sorted order."""
    return f"min(number) FILTER (WHERE n_running > {position})"


def median() -> str:
    """Build a SQL aggregate over ranked counts for the median, averaging the middle two values for even counts."""
    return f"({value_at('(n_total - 1) DIV 2')} / 2 + {value_at('n_total DIV 2')} / 2)"


def quantile(probability: float) -> str:
    """Build a SQL aggregate over ranked counts of finite values for a linearly interpolated quantile."""
    lower = value_at(f"floor({literal(probability)} * (n_total - 1))")
    upper = value_at(f"ceil({literal(probability)} * (n_total - 1))")
    return f"({lower} + ({upper} - {lower}) * (({literal(probability)} * (max(n_total) - 1)) % 1))"
