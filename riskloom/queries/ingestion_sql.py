"""DuckDB SQL equivalents of the ingestion queries."""

from riskloom.queries.common_sql import (
    DECIMAL_PATTERN,
    PACKED_TRANSACTION,
    NAN_TO_NULL,
    format_columns,
)
from riskloom.schema import TABLES, TEXT_FIELDS
from riskloom.sources.csv_lines import NULL_TOKENS

_COLUMN_TYPES = TABLES["train_transaction"]
_COLUMN_NAMES_SQL = "[" + format_columns("'{0}'", _COLUMN_TYPES) + "]"
_NULL_TOKENS_SQL = format_columns("'{0}'", NULL_TOKENS)
_IS_INTEGER = "coalesce(regexp_full_match({0}, ' *[+-]?[0-9]+ *') AND try_cast({0} AS BIGINT) IS NOT NULL, false)"

_PARSED_RECORDS = f"""(
    SELECT line_id, file_name, is_closed, list_transform(fields, lambda f: if(f IN ({_NULL_TOKENS_SQL}), NULL, f)) AS fields
    FROM (
        SELECT line_id, file_name,
               regexp_full_match(line || ',', '(("([^"]|"")*")?([^",][^,]*)?,)*') AS is_closed,
               list_transform(
                   regexp_extract_all(line || ',', '(("([^"]|"")*")?([^",][^,]*)?),', 1),
                   lambda f: replace(regexp_extract(f, '^"(([^"]|"")*)"', 1), '""', '"')
                             || regexp_replace(f, '^"([^"]|"")*"', '')) AS fields
        FROM transaction_csv WHERE line <> '')
    WHERE fields[1] <> 'TransactionID')"""

_NUMERIC_POSITIONS = [
    position
    for position, name in enumerate(_COLUMN_TYPES, 1)
    if name not in TEXT_FIELDS
]

_VALIDATED_RECORDS = f"""(
    SELECT *,
           list_filter({_NUMERIC_POSITIONS}, lambda i: NOT regexp_full_match(fields[i], {DECIMAL_PATTERN}))[1] AS word,
           CASE WHEN NOT is_closed THEN 'unclosed_quote'
                WHEN len(fields) <> {len(_COLUMN_TYPES)} THEN 'wrong_field_count'
                WHEN NOT {_IS_INTEGER.format("fields[1]")} THEN 'bad_id'
                WHEN word = 2 OR try_cast(fields[2] AS DOUBLE) NOT IN (0, 1) THEN 'bad_label'
                ELSE coalesce('not_a_number:' || {_COLUMN_NAMES_SQL}[word], 'good') END AS outcome
    FROM {_PARSED_RECORDS})"""

_TYPED_COLUMNS = ", ".join(
    f"try_cast(fields[{position}] AS {_COLUMN_TYPES[name]}) AS {name}"
    for position, name in enumerate(_COLUMN_TYPES, 1)
)

VALID_RECORDS = f"(SELECT line_id, {_TYPED_COLUMNS} FROM {_VALIDATED_RECORDS} WHERE outcome = 'good')"

INGEST_TRANSACTION_CSV = (
    f"SELECT transactionid, isfraud, {PACKED_TRANSACTION} FROM {VALID_RECORDS}"
)

CSV_DELIVERY_REPORT = f"SELECT file_name, outcome, count(*) AS n_lines FROM {_VALIDATED_RECORDS} GROUP BY ALL"

INFER_CSV_TYPES = f"""
    WITH cells AS (
        SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS cell
        FROM {_PARSED_RECORDS} WHERE is_closed AND len(fields) = {len(_COLUMN_TYPES)}),
    counts AS (
        SELECT ordinal, count(place) AS n_cells, count(cell) AS n_present,
               count(*) FILTER (regexp_full_match(cell, {DECIMAL_PATTERN})) AS n_numeric,
               count(*) FILTER ({_IS_INTEGER.format("cell")}) AS n_integer
        FROM range(1, {len(_COLUMN_TYPES) + 1}) AS positions(ordinal) LEFT JOIN cells ON place = ordinal GROUP BY ordinal)
    SELECT ordinal::INT AS ordinal, {_COLUMN_NAMES_SQL}[ordinal] AS column_name,
           CASE WHEN n_numeric < n_present THEN 'string'
                WHEN n_integer = nullif(n_cells, 0) THEN 'bigint' ELSE 'double' END AS inferred_type,
           n_cells - n_present AS n_missing, n_numeric, n_present - n_numeric AS n_text
    FROM counts"""

_LOG_DOUBLE_COLUMNS = [
    name for name, dtype in TABLES["prediction_log"].items() if dtype == "double"
]
_LOG_STRING_COLUMNS = [
    name for name, dtype in TABLES["prediction_log"].items() if dtype == "string"
]
_NAN_TO_NULL_COLUMNS = format_columns(NAN_TO_NULL + " AS {0}", _LOG_DOUBLE_COLUMNS)
_TOKENS_TO_NULL_COLUMNS = format_columns(
    f"if({{0}} IN ({_NULL_TOKENS_SQL}), NULL, {{0}}) AS {{0}}", _LOG_STRING_COLUMNS
)

READ_BY_EXTENSION = f"""
    WITH stored AS (SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM prediction_log)
    SELECT 'parquet' AS file_format, * FROM stored
    UNION ALL
    SELECT 'csv', * REPLACE ({_TOKENS_TO_NULL_COLUMNS}) FROM stored"""
