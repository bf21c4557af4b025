"""Data quality: column profiles, missing values, redundancy, outliers and schema changes."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.numbers import NAN, is_finite, nan_to_null
from riskloom.functions.sqltext import array, literal, quote
from riskloom.operators.columns import floating_columns, numeric_columns, text_columns
from riskloom.operators.counts import (
    IS_PRESENT,
    most_frequent,
    column_name_at_position,
    value_counts,
)
from riskloom.operators.frames import (
    aggregate,
    add_missing_column_rows,
    with_columns,
    with_pushdown_barrier,
    from_records,
    union_with_source,
)
from riskloom.operators.ordered import quantile, rank_numeric_values, running_totals

ALMOST_CONSTANT_PERCENT = 95
IQR_MULTIPLIER = 1.5

_IS_FINITE = is_finite("number")


def numeric_profile(
    counts: DataFrame, columns: Sequence[str], largest_group: int | None = None
) -> DataFrame:
    """Compute exact statistics over the finite values of numeric ``columns`` from their value counts."""
    sum_exprs = {
        "n": f"if({_IS_FINITE}, n, 0)",
        "x": f"if({_IS_FINITE}, number * n, 0)",
    }
    ranked = running_totals(
        counts.filter("text IS NULL"),
        ["column_name"],
        ["number"],
        sum_exprs,
        largest_group=largest_group,
    )
    sum_of_squares = f"sum(n * pow(number - try_divide(x_total, n_total), 2)) FILTER (WHERE {_IS_FINITE})"
    profile = aggregate(
        ranked,
        ["column_name"],
        n_values="max(n_total)",
        n_missing="sum(n) FILTER (WHERE number IS NULL)",
        n_infinite=f"sum(n) FILTER (WHERE NOT {_IS_FINITE})",
        mean_value="try_divide(max(x_total), max(n_total))",
        stddev_value=f"sqrt(try_divide({sum_of_squares}, max(n_total) - 1))",
        min_value=f"min(number) FILTER (WHERE {_IS_FINITE})",
        p25=quantile(0.25),
        p50=quantile(0.5),
        p75=quantile(0.75),
        max_value=f"max(number) FILTER (WHERE {_IS_FINITE})",
        n_distinct=f"count_if({_IS_FINITE})",
        top_value=most_frequent("number", _IS_FINITE),
        top_count=f"max(n) FILTER (WHERE {_IS_FINITE})",
    )
    return add_missing_column_rows(
        profile,
        columns,
        zeros=["n_values", "n_missing", "n_infinite", "n_distinct", "top_count"],
    )


def categorical_profile(joined_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile baseline and current text columns: counts, mode and number of values absent from the other side."""

    def profile_side(count_column: str, other_count_column: str) -> DataFrame:
        non_null_filter = "FILTER (WHERE text IS NOT NULL)"
        column_stats = aggregate(
            joined_counts.filter(
                f"number IS NULL AND {count_column} > 0"
            ).withColumnRenamed(count_column, "n"),
            ["column_name"],
            n_values=f"sum(n) {non_null_filter}",
            n_missing="sum(n) FILTER (WHERE text IS NULL)",
            n_distinct="count(text)",
            top_value=most_frequent("text"),
            top_share=f"max(n) {non_null_filter} / sum(n) {non_null_filter}",
            n_only_here=f"count_if(text IS NOT NULL AND {other_count_column} = 0)",
        )
        return add_missing_column_rows(
            column_stats,
            columns,
            zeros=["n_values", "n_missing", "n_distinct", "n_only_here"],
        )

    profiles = {
        "baseline": profile_side("in_baseline", "in_current"),
        "current": profile_side("in_current", "in_baseline"),
    }
    return union_with_source("side", profiles)


def _missing_flags(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL array with one flag per column, true if the value is null or NaN."""
    float_columns = set(floating_columns(df))
    return array(
        f"{nan_to_null(quote(name)) if name in float_columns else quote(name)} IS NULL"
        for name in columns
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Count missing values per column, and the rows and columns that contain any, in a single pass."""
    columns = df.columns
    # Append two flags so that the same aggregation also counts total rows and incomplete rows.
    all_rows_index = len(columns)
    incomplete_rows_index = len(columns) + 1
    flags = df.selectExpr(f"{_missing_flags(df, columns)} AS flags").selectExpr(
        "posexplode(concat(flags, array(TRUE, array_contains(flags, TRUE)))) AS (position, flag)"
    )
    totals = aggregate(flags.filter("flag"), ["position"], n="count(*)")
    totals_map = aggregate(
        totals, [], n="map_from_entries(collect_list(struct(position, n)))"
    )

    def count_expr(position: str | int) -> str:
        return f"coalesce(try_element_at(n, {position}), 0)"

    return totals_map.selectExpr(
        "n", f"explode(sequence(0, {len(columns) - 1})) AS position"
    ).selectExpr(
        f"{column_name_at_position(columns)} AS column_name",
        f"{count_expr('position')} AS n_missing",
        f"try_divide({count_expr('position')}, {count_expr(all_rows_index)}) AS missing_share",
        f"{count_expr(all_rows_index)} AS n_rows",
        f"{count_expr(incomplete_rows_index)} AS n_rows_with_missing",
        f"CAST(size(map_filter(n, (place, _) -> place < {all_rows_index})) AS BIGINT) AS n_columns_with_missing",
    )


def _null_safe_hash_inputs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build hash inputs that distinguish missing values from all others, since Spark's hash functions skip nulls."""
    float_columns = set(floating_columns(df))
    return {
        c: (
            f"coalesce({quote(c)}, {NAN})"
            if c in float_columns
            else f"{quote(c)} IS NULL, {quote(c)}"
        )
        for c in columns
    }


def _count_duplicated_columns(df: DataFrame, stats_by_column: dict[str, Row]) -> int:
    """Count duplicate columns by row-wise hash. Only columns with equal value counts can match, so only those are hashed."""
    signatures = {
        name: (
            dtype,
            stats_by_column[name].histogram if name in stats_by_column else None,
        )
        for name, dtype in df.dtypes
    }
    signature_counts = Counter(signatures.values())
    if candidates := [
        name for name in stats_by_column if signature_counts[signatures[name]] > 1
    ]:
        hashes = {
            name: f"bit_xor(xxhash64(_row, {expr}))"
            for name, expr in _null_safe_hash_inputs(df, candidates).items()
        }
        with_row_ids = df.selectExpr(
            *map(quote, candidates), "monotonically_increasing_id() AS _row"
        )
        for name, content_hash in (
            aggregate(with_row_ids, [], **hashes).collect()[0].asDict().items()
        ):
            signatures[name] += (content_hash,)
    return len(signatures) - len(set(signatures.values()))


def _hash_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a 128-bit hash of ``columns`` for each row, and flag rows where all of them are missing."""
    float_columns = set(floating_columns(df))
    float_array = f"CAST({array(quote(name) for name in columns if name in float_columns)} AS ARRAY<DOUBLE>)"
    string_array = array(
        f"CAST({quote(name)} AS STRING)"
        for name in columns
        if name not in float_columns
    )
    packed = df.selectExpr(
        f"{float_array} AS numbers", f"CAST({string_array} AS ARRAY<STRING>) AS others"
    )
    filled = with_pushdown_barrier(
        packed,
        cells=f"transform(numbers, x -> coalesce(x, {NAN}))",
        texts="to_json(others)",
    )
    return filled.selectExpr(
        "xxhash64(1, cells, texts) AS high",
        "xxhash64(2, cells, texts) AS low",
        f"{nan_to_null('array_min(cells)')} IS NULL AND array_min(others) IS NULL AS is_empty",
    )


def summarize_table(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return one row with counts of empty, constant and duplicate columns, and of empty and duplicate rows.

    Rows are compared by a 128-bit hash, so 16 bytes per row are shuffled instead of the whole table.
    Pass precomputed value ``counts`` for all columns to avoid recomputing them.
    """
    column_stats = aggregate(
        (value_counts(df, df.columns) if counts is None else counts).filter(IS_PRESENT),
        ["column_name"],
        is_constant="count(*) = 1",
        is_almost_constant=f"100 * max(n) >= {ALMOST_CONSTANT_PERCENT} * sum(n)",
        histogram="bit_xor(xxhash64(number, text, n))",
    )
    stats_by_column = {row.column_name: row for row in column_stats.collect()}

    row_hashes = _hash_rows(df, list(stats_by_column))
    return aggregate(
        aggregate(row_hashes, row_hashes.columns, n="count(*)"),
        [],
        n_rows="coalesce(sum(n), 0)",
        n_columns=literal(len(df.columns)),
        n_empty_columns=literal(len(df.columns) - len(stats_by_column)),
        n_constant_columns=literal(
            sum(stats.is_constant for stats in stats_by_column.values())
        ),
        n_almost_constant_columns=literal(
            sum(stats.is_almost_constant for stats in stats_by_column.values())
        ),
        n_duplicated_columns=literal(_count_duplicated_columns(df, stats_by_column)),
        n_empty_rows="coalesce(sum(n) FILTER (WHERE is_empty), 0)",
        n_duplicated_rows="coalesce(sum(n - 1), 0)",
    )


def count_outliers(
    baseline_counts: DataFrame,
    current_counts: DataFrame,
    columns: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Count current values outside the baseline's Tukey fences, 1.5 interquartile ranges beyond its quartiles."""
    ranked = rank_numeric_values(
        baseline_counts.filter(_IS_FINITE), ["column_name"], "TRUE", largest_group
    )
    # One row per column regardless of data size, so this is safe to broadcast.
    fences = aggregate(
        ranked, ["column_name"], q1=quantile(0.25), q3=quantile(0.75)
    ).selectExpr(
        "column_name",
        f"round(q1 - {literal(IQR_MULTIPLIER)} * (q3 - q1), 6) AS lower_fence",
        f"round(q3 + {literal(IQR_MULTIPLIER)} * (q3 - q1), 6) AS upper_fence",
    )
    numeric_counts = current_counts.filter("number IS NOT NULL").select(
        "column_name", "number", "n"
    )
    # Add zero-count rows so that columns with no current values still report their fences.
    placeholders = from_records(
        fences.sparkSession,
        ({"column_name": c, "n": 0} for c in columns),
        "column_name string, n bigint",
    )
    numeric_counts = numeric_counts.unionByName(placeholders, allowMissingColumns=True)
    counts_with_fences = numeric_counts.join(F.broadcast(fences), "column_name", "left")
    outlier_counts = aggregate(
        counts_with_fences,
        ["column_name", "lower_fence", "upper_fence"],
        n_current="sum(n)",
        n_below="if(lower_fence IS NULL, NULL, sum(if(number < lower_fence, n, 0)))",
        n_above="if(upper_fence IS NULL, NULL, sum(if(number > upper_fence, n, 0)))",
    )
    return with_columns(
        outlier_counts, outlier_share="try_divide(n_below + n_above, n_current)"
    )


def schema_changes(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Report columns that were added, removed or changed type, and whether they are still comparable."""
    baseline_types = dict(baseline.dtypes)
    current_types = dict(current.dtypes)
    comparable = set(numeric_columns(baseline)) & set(numeric_columns(current))
    comparable |= set(text_columns(baseline)) & set(text_columns(current))
    records = (
        {
            "column_name": name,
            "baseline_type": baseline_types.get(name),
            "current_type": current_types.get(name),
            "comparable": name in comparable,
        }
        for name in baseline_types | current_types
        if baseline_types.get(name) != current_types.get(name)
    )
    schema = "column_name string, baseline_type string, current_type string, comparable boolean"
    return from_records(baseline.sparkSession, records, schema)
