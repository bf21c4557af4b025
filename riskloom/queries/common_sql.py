"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from riskloom.schema import (
    IDENTITY_FIELDS,
    PROCESSOR_FIELDS,
    TEXT_FIELDS,
    TRANSACTION_FIELDS,
    numeric_fields,
    text_fields,
)

JOINED_TRAIN = (
    "(SELECT * FROM train_transaction LEFT JOIN train_identity USING (transactionid))"
)
JOINED_TEST = (
    "(SELECT * FROM test_transaction LEFT JOIN test_identity USING (transactionid))"
)
DISTINCT_LOG = "(SELECT DISTINCT * FROM prediction_log)"

# Avoid nullif: DuckDB optimizes away a comparison with NaN when the Parquet statistics do not include it.
NAN_TO_NULL = "if(isnan({0}), NULL, {0})"

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

# Precision, recall and F1 from the columns tp, fp and fn.
THRESHOLD_METRICS_SQL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

# The latest non-null reported label for each request.
REPORTED_LABELS = """(
    SELECT request_id, reported_at, isfraud AS reported FROM label_reports WHERE isfraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, isfraud DESC) = 1)"""


def format_columns(template: str, columns: Iterable[str]) -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results with commas."""
    return ", ".join(template.format(name) for name in columns)


def cells(source: str, columns: Iterable[str], passthrough: str = "") -> str:
    """Unpivot to rows of ``passthrough``, ``column_name``, and numeric ``x`` or text ``t``. NaN becomes null."""
    columns = list(columns)
    numeric_values = ", ".join(
        "NULL" if name in TEXT_FIELDS else name for name in columns
    )
    text_values = ", ".join(name if name in TEXT_FIELDS else "NULL" for name in columns)
    return f"""(
        SELECT * REPLACE ({NAN_TO_NULL.format("x")} AS x) FROM (
            SELECT {passthrough and passthrough + ","} unnest([{format_columns("'{0}'", columns)}]) AS column_name,
                   unnest([{numeric_values}]::DOUBLE[]) AS x, unnest([{text_values}]::VARCHAR[]) AS t
            FROM {source}))"""


def union_sides_sql(baseline: str, current: str) -> str:
    return f"(SELECT 'baseline' AS side, * FROM {baseline} UNION ALL SELECT 'current', * FROM {current})"


def unpivot_sides_sql(columns: Iterable[str], passthrough: str = "") -> str:
    """Build SQL that unpivots and unions the training table and the prediction log, tagged by ``side``."""
    return union_sides_sql(
        cells("train_transaction", columns, passthrough),
        cells("prediction_log", columns, passthrough),
    )


PACKED_TRANSACTION = f"""
    {format_columns("{0}", (name for name in TRANSACTION_FIELDS if name not in PROCESSOR_FIELDS))},
    [{format_columns("{0}", PROCESSOR_FIELDS)}] AS v_values"""
IDENTITY_NUMBERS = f"[{format_columns('{0}', numeric_fields(IDENTITY_FIELDS))}]"
IDENTITY_TEXTS = f"[{format_columns('{0}', text_fields(IDENTITY_FIELDS))}]"
