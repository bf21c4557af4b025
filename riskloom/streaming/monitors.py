"""Daily monitors for the streaming prediction log. Each maintains one table, including partial days."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.calendar import day_of, month_of
from riskloom.functions.numbers import INFINITY
from riskloom.functions.sqltext import array, literal, literals, quote
from riskloom.operators.columns import numeric_columns
from riskloom.operators.counts import (
    IS_PRESENT,
    IS_VALID,
    unpivot_mixed,
    column_name_at_position,
    value_counts,
)
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.metrics import is_flagged
from riskloom.operators.ordered import rank_numeric_values, value_at
from riskloom.operators.quality import missing_values
from riskloom.runtime import broadcast_if_small
from riskloom.schema import LABEL, LOGGED_FIELDS, REQUEST_KEY, SCORE
from riskloom.settings import DriftSettings
from riskloom.sources import files
from riskloom.sources.tables import write_parquet
from riskloom.streaming.runner import (
    StreamJob,
    StreamOptions,
    upsert_aggregates,
    deduplicate_requests,
)

_MONTH_PARTITION = month_of("log_date")


def _prepare_daily_requests(
    log_df: DataFrame, columns: Iterable[str], options: StreamOptions
) -> DataFrame:
    projected_df = log_df.selectExpr(REQUEST_KEY, "logged_at", *map(quote, columns))
    return with_columns(
        deduplicate_requests(projected_df, "logged_at", options),
        log_date=day_of("logged_at"),
    )


def monitor_fraud_rate(
    log_df: DataFrame,
    baseline_df: DataFrame,
    path: str,
    options: StreamOptions,
    threshold: float = 0.5,
) -> StreamJob:
    """Track daily volume, flagged rate, fraud rate among labelled requests, and its shift from the baseline."""
    baseline_rate = aggregate(baseline_df, [], rate=f"avg({LABEL})").collect()[0].rate
    counts_df = aggregate(
        _prepare_daily_requests(log_df, [SCORE, LABEL], options),
        ["log_date"],
        n_requests="count(*)",
        n_flagged=f"count_if({is_flagged(threshold)})",
        n_labelled=f"count({LABEL})",
        n_fraud=f"count_if({LABEL} = 1)",
    )
    rates_df = with_columns(
        counts_df,
        flagged_rate="n_flagged / n_requests",
        fraud_rate="try_divide(n_fraud, n_labelled)",
        baseline_rate=f"CAST({literal(baseline_rate)} AS DOUBLE)",
    )
    return upsert_aggregates(
        with_columns(rates_df, rate_shift="fraud_rate - baseline_rate"),
        ["log_date"],
        _MONTH_PARTITION,
        path,
        options,
    )


def monitor_missing_values(
    log_df: DataFrame,
    baseline_df: DataFrame,
    path: str,
    options: StreamOptions,
    columns: Sequence[str] = LOGGED_FIELDS,
) -> StreamJob:
    """Track daily missing and infinite value counts per column, alongside the baseline's missing share."""
    baseline_shares = dict(
        missing_values(baseline_df.select(*map(quote, columns)))
        .select("column_name", "missing_share")
        .collect()
    )
    counts_df = aggregate(
        unpivot_mixed(
            _prepare_daily_requests(log_df, columns, options), columns, ["log_date"]
        ),
        ["log_date", "position"],
        n_requests="count(*)",
        n_missing=f"count_if(NOT {IS_PRESENT})",
        n_infinite=f"count_if(abs(number) = {INFINITY})",
    )
    report_df = counts_df.selectExpr(
        "log_date",
        f"{column_name_at_position(columns)} AS column_name",
        "* EXCEPT (log_date, position)",
        "n_missing / n_requests AS missing_share",
        f"CAST(get(array({literals(baseline_shares[name] for name in columns)}), position) AS DOUBLE) AS baseline_share",
    )
    return upsert_aggregates(
        report_df, ["log_date", "column_name"], _MONTH_PARTITION, path, options
    )


def _count_by_bin(
    df: DataFrame, bin_edges: dict[str, list[float] | None], *group_columns: str
) -> DataFrame:
    """Count rows per column ``position`` and ``bin``. Strings bin by value, numbers by the count of edges below them."""
    n_edges = max(len(edges or ()) for edges in bin_edges.values())
    padded_edges = (
        [*(edges or ()), *[math.inf] * n_edges][:n_edges]
        for edges in bin_edges.values()
    )
    bin_expr = " + ".join(
        [
            "0",
            *(
                f"if(number > get(array({literals(nth_edges)}), position), 1, 0)"
                for nth_edges in zip(*padded_edges)
            ),
        ]
    )
    valid_df = unpivot_mixed(df, list(bin_edges), group_columns).filter(IS_VALID)
    return aggregate(
        with_columns(valid_df, bin=f"coalesce(text, CAST({bin_expr} AS STRING))"),
        [*group_columns, "position", "bin"],
        n="count(*)",
    )


@dataclass(frozen=True)
class FrozenBins:
    """Baseline histograms: quantile bin edges (``None`` for strings), bin counts and totals for each column."""

    cuts: dict[str, list[float] | None]
    counts: DataFrame
    totals: list[int]
    n_bytes: int

    @classmethod
    def load_or_freeze(
        cls,
        baseline_df: DataFrame,
        folder: str,
        columns: Sequence[str] = LOGGED_FIELDS,
        n_bins: int = 10,
    ) -> "FrozenBins":
        """Load the bins from ``folder``, computing them only on the first call so they are stable across restarts."""
        spark = baseline_df.sparkSession
        counts_path = f"{folder}/counts"

        def fit_bins() -> dict:
            bin_edges = cls._quantile_cuts(baseline_df, columns, n_bins)
            counts_df = write_parquet(
                _count_by_bin(baseline_df, bin_edges), counts_path
            )
            column_stats = aggregate(
                counts_df,
                ["position"],
                n="sum(n)",
                n_bytes="sum(octet_length(bin) + 64)",
            ).collect()
            totals = {row.position: row.n for row in column_stats}
            return {
                "cuts": bin_edges,
                "totals": [
                    totals.get(position, 0) for position in range(len(bin_edges))
                ],
                "n_bytes": sum(row.n_bytes for row in column_stats),
            }

        metadata = files.get_or_create_record(spark, f"{folder}/bins.json", fit_bins)
        return cls(
            counts=spark.read.schema("position int, bin string, n bigint").parquet(
                counts_path
            ),
            **metadata,
        )

    @staticmethod
    def _quantile_cuts(
        baseline_df: DataFrame, columns: Sequence[str], n_bins: int
    ) -> dict[str, list[float] | None]:
        numeric_names = [
            name for name in numeric_columns(baseline_df) if name in columns
        ]
        ranked_df = rank_numeric_values(
            value_counts(baseline_df, numeric_names, usable_only=True),
            ["column_name"],
            "TRUE",
        )
        quantiles_expr = array(
            value_at(f"({step} * n_total - 1) DIV {n_bins}")
            for step in range(1, n_bins)
        )
        bin_edges = dict(
            aggregate(
                ranked_df, ["column_name"], cuts=f"array_distinct({quantiles_expr})"
            ).collect()
        )
        return {
            name: bin_edges.get(name, []) if name in numeric_names else None
            for name in columns
        }

    def distances(
        self, daily_counts_df: DataFrame, settings: DriftSettings
    ) -> DataFrame:
        """Compute the Jensen-Shannon distance between the daily and baseline histograms of each column."""
        keys = ["log_date", "position"]
        baseline_df = broadcast_if_small(
            self.counts.withColumnRenamed("n", "in_baseline"), self.n_bytes
        )
        # Safe to broadcast: one row per column and day in the batch, regardless of data volume.
        daily_totals_df = F.broadcast(
            aggregate(daily_counts_df, keys, n_current="sum(n)")
        )
        joined_df = with_columns(
            daily_counts_df.join(baseline_df, ["position", "bin"], "left").join(
                daily_totals_df, keys
            ),
            in_baseline="coalesce(in_baseline, 0)",
            n_baseline=f"get(array({literals(self.totals)}), position)",
        )
        shares_df = with_columns(
            joined_df.filter("n_baseline > 0"),
            p="in_baseline / n_baseline",
            q="n / n_current",
        )
        observed_term = (
            "sum(q * ln(2 * q / (p + q)) + if(p = 0, 0, p * ln(2 * p / (p + q))))"
        )
        # Each baseline bin with no rows that day contributes p * ln(2), so those bins need not be enumerated.
        unobserved_term = (
            f"{literal(math.log(2))} * (1 - sum(in_baseline) / max(n_baseline))"
        )
        distances_df = aggregate(
            shares_df,
            [*keys, "n_current"],
            distance=f"sqrt(abs({observed_term} + {unobserved_term}) / 2)",
        )
        return distances_df.selectExpr(
            "log_date",
            f"{column_name_at_position(list(self.cuts))} AS column_name",
            "n_current",
            "distance",
            f"distance >= {literal(settings.min_distance)} AS drifted",
        )


def monitor_drift(
    log_df: DataFrame,
    bins: FrozenBins,
    path: str,
    options: StreamOptions,
    settings: DriftSettings = DriftSettings(),
) -> StreamJob:
    """Track daily distribution drift per column using the fixed baseline bins."""
    counts_df = _count_by_bin(
        _prepare_daily_requests(log_df, bins.cuts, options), bins.cuts, "log_date"
    )
    keys = ["log_date", "position", "bin"]
    return upsert_aggregates(
        counts_df,
        keys,
        "log_date",
        path,
        options,
        lambda df: bins.distances(df, settings),
    )
