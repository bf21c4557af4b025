"""Late-arriving labels, reported after a request was scored.

The latest report with a non-null label takes precedence, and timestamp ties resolve to fraud. Because this
is a max aggregation, applying reports is idempotent and independent of order and batching.
"""

from pyspark.sql import DataFrame

from riskloom.operators.frames import aggregate, with_columns
from riskloom.schema import LABEL, REQUEST_KEY

_REPORT_STRUCT = f"struct(reported_at, {LABEL})"
_IS_NEWER_REPORT = (
    f"_report IS NOT NULL AND (reported_at IS NULL OR _report > {_REPORT_STRUCT})"
)


def with_label_source(log_df: DataFrame) -> DataFrame:
    """Initialize the label provenance columns for a log that has had no reports applied."""
    if LABEL not in log_df.columns:
        log_df = with_columns(log_df, **{LABEL: "CAST(NULL AS INT)"})
    return with_columns(
        log_df,
        label_source=f"if({LABEL} IS NULL, 'none', 'log')",
        reported_at="CAST(NULL AS TIMESTAMP_NTZ)",
    )


def get_latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest report for each request, ignoring reports with a null label."""
    return aggregate(
        reports_df.filter(f"{LABEL} IS NOT NULL"),
        [REQUEST_KEY],
        _report=f"max({_REPORT_STRUCT})",
    )


def find_outdated_rows(log_df: DataFrame, latest_reports_df: DataFrame) -> DataFrame:
    """Return the log rows that ``apply_reports`` would update."""
    return (
        log_df.join(latest_reports_df, REQUEST_KEY)
        .filter(_IS_NEWER_REPORT)
        .drop("_report")
    )


def apply_reports(log_df: DataFrame, latest_reports_df: DataFrame) -> DataFrame:
    """Update the log's labels from newer reports. Reports for unknown requests are ignored."""
    updates = {
        LABEL: f"_report.{LABEL}",
        "label_source": "'report'",
        "reported_at": "_report.reported_at",
    }
    merge_exprs = {
        name: f"if({_IS_NEWER_REPORT}, {new_value}, {name})"
        for name, new_value in updates.items()
    }
    return with_columns(
        log_df.join(latest_reports_df, REQUEST_KEY, "left"), **merge_exprs
    ).drop("_report")
