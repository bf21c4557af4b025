"""Monitoring job: write drift, data quality and target reports as Parquet tables."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sqltext import quote
from riskloom.operators import association, drift, quality
from riskloom.operators.columns import (
    numeric_columns,
    row_keys,
    text_columns,
    with_standard_names,
)
from riskloom.operators.counts import IS_VALID, VALUE_COLUMNS, value_counts
from riskloom.operators.frames import (
    aggregate,
    add_missing_column_rows,
    with_columns,
    from_records,
    union_with_source,
)
from riskloom.operators.metrics import measure
from riskloom.operators.sampling import sample_exactly
from riskloom.runtime import checkpoint_with_count, map_concurrently
from riskloom.schema import LABEL, SCORE, TABLES
from riskloom.settings import ColumnSettings, DriftSettings
from riskloom.sources.tables import read_by_extension, write_parquet

_log = logging.getLogger(__name__)

SIDES = ("baseline", "current")

# Maps each output name to the function that builds its table.
ReportBuilders = dict[str, Callable[[], DataFrame]]

_SCOPE_SCHEMA = "label string, score string, max_columns int, baseline_rows bigint"
_KNOWN_TYPES = {
    name: data_type for table in TABLES.values() for name, data_type in table.items()
}


def _union_side_reports(build_report: Callable[[str], DataFrame]) -> DataFrame:
    return union_with_source("side", {side: build_report(side) for side in SIDES})


@dataclass(frozen=True)
class Comparison:
    """Baseline and current tables projected to their common columns, with checkpointed value counts for reporting.

    ``counts`` has one row per value, with its total, legitimate and fraud row counts on each side.
    """

    tables: dict[str, DataFrame]
    counts: DataFrame
    n_counts: int
    settings: DriftSettings

    @classmethod
    def of(
        cls,
        baseline: DataFrame,
        current: DataFrame,
        settings: DriftSettings = DriftSettings(),
        max_columns: int | None = None,
    ) -> "Comparison":
        columns = drift.get_common_columns(baseline, current, max_columns)
        if (
            LABEL in drift.get_common_columns(baseline, current)
            and LABEL not in columns
        ):
            columns.append(LABEL)
        if not columns:
            raise ValueError(
                "the baseline and the current data have no column to compare"
            )
        tables = {
            side: table.selectExpr(*map(quote, columns))
            for side, table in zip(SIDES, (baseline, current))
        }
        label_expr = f"CAST({LABEL if LABEL in columns else 'NULL'} AS DOUBLE)"
        counts = _union_side_reports(
            lambda side: value_counts(
                with_columns(tables[side], _label=label_expr), columns, ["_label"]
            )
        )
        sum_exprs = {
            f"{prefix}_{side}": f"sum(if(side = '{side}' AND {condition}, n, 0))"
            for side in SIDES
            for prefix, condition in (
                ("in", "TRUE"),
                ("legit", "_label = 0"),
                ("fraud", "_label = 1"),
            )
        }
        return cls(
            tables,
            *checkpoint_with_count(aggregate(counts, VALUE_COLUMNS, **sum_exprs)),
            settings,
        )

    @property
    def columns(self) -> list[str]:
        return self.tables["baseline"].columns

    def _value_counts(self, side: str) -> DataFrame:
        return self.counts.selectExpr(*VALUE_COLUMNS, f"in_{side} AS n").filter("n > 0")

    def _label_counts(self, side: str) -> DataFrame:
        label_counts = self.counts.selectExpr(
            *VALUE_COLUMNS, f"legit_{side} AS n_legit", f"fraud_{side} AS n_fraud"
        )
        return label_counts.filter(
            f"column_name != '{LABEL}' AND n_legit + n_fraud > 0 AND {IS_VALID}"
        )

    def drift(self) -> DataFrame:
        statistics = drift.compare_counts(self.counts, self.columns, self.n_counts)
        return drift.with_dataset_drift(
            drift.summarize_column_drift(statistics, self.settings), self.settings
        )

    def numeric_profile(self) -> DataFrame:
        columns = numeric_columns(self.tables["baseline"])
        return _union_side_reports(
            lambda side: quality.numeric_profile(
                self._value_counts(side), columns, self.n_counts
            )
        )

    def categorical_profile(self) -> DataFrame:
        return quality.categorical_profile(
            self.counts, text_columns(self.tables["baseline"])
        )

    def missing_values(self) -> DataFrame:
        return _union_side_reports(
            lambda side: quality.missing_values(self.tables[side])
        )

    def summary(self) -> DataFrame:
        return _union_side_reports(
            lambda side: quality.summarize_table(
                self.tables[side], self._value_counts(side)
            )
        )

    def outliers(self) -> DataFrame:
        input_columns = [
            name for name in numeric_columns(self.tables["baseline"]) if name != LABEL
        ]
        return quality.count_outliers(
            *map(self._value_counts, SIDES), input_columns, self.n_counts
        )

    def target_drift(self) -> DataFrame:
        return drift.target_drift(self.counts, self.settings)

    def label_correlations(self) -> DataFrame:
        input_columns = [name for name in self.columns if name != LABEL]

        def compute_correlations(side: str) -> DataFrame:
            return add_missing_column_rows(
                association.label_correlations(self._label_counts(side), self.n_counts),
                input_columns,
                ["n_pairs"],
            )

        return _union_side_reports(compute_correlations)

    def fraud_rate_by_bin(self) -> DataFrame:
        return association.fraud_rate_by_bin(
            _union_side_reports(self._label_counts), ["side"]
        )


def _write_all(
    spark: SparkSession, builders: ReportBuilders, output: str, names: ColumnSettings
) -> dict[str, DataFrame]:
    """Write all reports concurrently. Target reports go to a new directory on each run to preserve history."""
    run_dir = f"target/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}/"

    def write_report(name: str) -> DataFrame:
        report = builders[name]()
        if names.renamed and "column_name" in report.columns:
            report = report.replace(names.renamed, subset="column_name")
        return write_parquet(report, f"{output}/{name.replace('target/', run_dir)}")

    return dict(zip(builders, map_concurrently(spark, write_report, builders)))


def _build_target_reports(
    comparison: Comparison, current: DataFrame, names: ColumnSettings
) -> ReportBuilders:
    if LABEL not in comparison.columns:
        _log.warning(
            "skipping the target report, as the label column %s is not on both sides",
            names.label,
        )
        return {}
    builders = {
        "target/drift": comparison.target_drift,
        "target/correlations": comparison.label_correlations,
        "target/fraud_rate_by_bin": comparison.fraud_rate_by_bin,
    }
    if SCORE in current.columns:
        builders["target/performance"] = partial(measure, current.dropna(subset=SCORE))
    return builders


def monitor_target(
    baseline: DataFrame,
    current: DataFrame,
    output: str,
    settings: DriftSettings = DriftSettings(),
    names: ColumnSettings = ColumnSettings(),
) -> DataFrame:
    """Write the target report and return its drift row. Without a label column, write nothing and return no rows."""
    baseline, current = (with_standard_names(df, names) for df in (baseline, current))
    comparison = Comparison.of(baseline, current, settings)
    written = _write_all(
        baseline.sparkSession,
        _build_target_reports(comparison, current, names),
        output,
        names,
    )
    return written["target/drift"] if written else comparison.target_drift()


def write_reports(
    baseline: DataFrame,
    current: DataFrame,
    output: str,
    settings: DriftSettings = DriftSettings(),
    max_columns: int | None = None,
    baseline_rows: int | None = None,
    names: ColumnSettings = ColumnSettings(),
) -> dict[str, DataFrame]:
    """Compare current data with a baseline, write all reports under ``output``, and return them by name.

    All rows and common columns are used unless limited by ``baseline_rows`` or ``max_columns``. These
    limits are recorded in ``quality/scope``. The target report is included if both sides have the label.
    """
    spark = baseline.sparkSession
    baseline, current = (with_standard_names(df, names) for df in (baseline, current))
    if baseline_rows:
        baseline, _ = sample_exactly(baseline, baseline_rows, keys=row_keys(baseline))
    comparison = Comparison.of(baseline, current, settings, max_columns)
    scope = {
        "label": names.label,
        "score": names.score,
        "max_columns": max_columns,
        "baseline_rows": baseline_rows,
    }
    builders = {
        "drift": comparison.drift,
        "quality/numeric_profile": comparison.numeric_profile,
        "quality/categorical_profile": comparison.categorical_profile,
        "quality/missing_values": comparison.missing_values,
        "quality/summary": comparison.summary,
        "quality/outliers": comparison.outliers,
        "quality/schema_changes": partial(quality.schema_changes, baseline, current),
        "quality/scope": partial(from_records, spark, [scope], _SCOPE_SCHEMA),
    }
    return _write_all(
        spark,
        builders | _build_target_reports(comparison, current, names),
        output,
        names,
    )


def monitor(
    spark: SparkSession,
    baseline_path: str,
    current_path: str,
    output: str,
    **options: Any,
) -> DataFrame:
    """Run ``write_reports`` on two Parquet or CSV tables (detected by extension) and return the drift table."""
    baseline, current = (
        read_by_extension(spark, path, _KNOWN_TYPES)
        for path in (baseline_path, current_path)
    )
    return write_reports(baseline, current, output, **options)["drift"]
