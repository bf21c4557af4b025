"""DuckDB SQL equivalents of the request queries.

DuckDB's JSON parser accepts NaN and trailing commas, which this library rejects. The request
operator tests cover those cases.
"""

from riskloom.operators.requests import RECORD_FIELDS
from riskloom.queries.common_sql import (
    DECIMAL_PATTERN,
    IDENTITY_NUMBERS,
    IDENTITY_TEXTS,
    PACKED_TRANSACTION,
)
from riskloom.queries.features_sql import model_input_sql
from riskloom.schema import SOURCE_COLUMN_NAMES, TEXT_FIELDS, field_types

_DECLARED_FIELDS = ", ".join(
    f"('{record}', '{SOURCE_COLUMN_NAMES[name]}', '{name}', '{sql_type}')"
    for record, fields in RECORD_FIELDS.items()
    for name, sql_type in field_types(fields).items()
)

_PARSED_REQUEST_CTES = f"""
    WITH declared(record, key, column_name, declared_type) AS (VALUES {_DECLARED_FIELDS}),
    requests AS (
        SELECT DISTINCT request_id, received_at, if(try(json_type(body)) = 'OBJECT', body, NULL) AS envelope
        FROM predict_requests),
    members AS (
        SELECT request_id, m.key AS record, m.type, m.value FROM requests, json_each(envelope) AS m
        QUALIFY row_number() OVER (PARTITION BY request_id, m.key ORDER BY m.id DESC) = 1),
    last_values AS (
        SELECT request_id, record, v.key, v.type, v.value ->> '$' AS written
        FROM (FROM members WHERE type = 'OBJECT' AND record IN ('transaction', 'identity')) AS r,
            json_each(r.value) AS v
        QUALIFY row_number() OVER (PARTITION BY request_id, record, v.key ORDER BY v.id DESC) = 1),
    sent AS (
        SELECT *, if(type = 'VARCHAR', written, NULL) AS t,
               if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(t, {DECIMAL_PATTERN}),
                  try_cast(written AS DOUBLE), NULL) AS x,
               type <> 'NULL' AND CASE declared_type WHEN 'string' THEN t IS NULL WHEN 'double' THEN x IS NULL END
                   AS misfit
        FROM last_values LEFT JOIN declared USING (record, key)),
    faults AS (
        SELECT request_id, 'malformed' AS reason FROM requests WHERE envelope IS NULL
        UNION SELECT request_id, 'missing_transaction' FROM requests
              ANTI JOIN (FROM members WHERE record = 'transaction' AND type <> 'NULL') USING (request_id)
              WHERE envelope IS NOT NULL
        UNION SELECT request_id, 'negative_amount' FROM sent WHERE column_name = 'transactionamt' AND x < 0
        UNION SELECT request_id, 'unknown_key' FROM members WHERE record NOT IN ('transaction', 'identity')
        UNION SELECT request_id, 'wrong_type' FROM members
              WHERE record IN ('transaction', 'identity') AND type NOT IN ('OBJECT', 'NULL')
        UNION SELECT request_id, 'wrong_type' FROM sent WHERE misfit),
    verdicts AS (
        SELECT request_id, received_at, count(reason) = 0 AS accepted,
               coalesce(string_agg(reason, ',' ORDER BY reason), '') AS reasons
        FROM requests LEFT JOIN faults USING (request_id) GROUP BY request_id, received_at)"""

_FIELD_VALUES = ", ".join(
    f"{'texts' if name in TEXT_FIELDS else 'numbers'}['{source_name}'] AS {name}"
    for name, source_name in SOURCE_COLUMN_NAMES.items()
)

VALIDATION_RESULTS = f"({_PARSED_REQUEST_CTES} FROM verdicts)"

FLAT_REQUESTS = f"""({_PARSED_REQUEST_CTES},
    merged AS (FROM sent QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY record <> 'identity') = 1)
    SELECT request_id, {_FIELD_VALUES}
    FROM verdicts
    LEFT JOIN (SELECT request_id, map(list(key), list(x)) AS numbers, map(list(key), list(t)) AS texts
               FROM merged GROUP BY 1) USING (request_id)
    WHERE accepted)"""

VALIDATE_REQUESTS = f"SELECT request_id, accepted, reasons FROM {VALIDATION_RESULTS}"

FLATTEN_REQUESTS = f"""
    SELECT request_id, {PACKED_TRANSACTION}, {IDENTITY_NUMBERS} AS identity_numbers, {IDENTITY_TEXTS} AS identity_texts
    FROM {FLAT_REQUESTS}"""

COERCE_NUMERIC = f"""{_PARSED_REQUEST_CTES}
    SELECT request_id, key AS field_name, coalesce(x, if(type = 'BOOLEAN' AND written = 'true', 1, 0)) AS numeric_value,
           x IS NULL AND type <> 'BOOLEAN' AS defaulted
    FROM sent WHERE record = 'transaction'"""

TYPE_MISMATCHES = f"""{_PARSED_REQUEST_CTES}
    SELECT column_name, declared_type, count(request_id) AS n_sent, count(*) FILTER (type = 'NULL') AS n_null,
           count(x) FILTER (declared_type = 'double' AND t IS NOT NULL) AS n_coerced,
           count(*) FILTER (misfit) AS n_mismatch
    FROM declared LEFT JOIN sent USING (column_name, declared_type) GROUP BY 1, 2"""

UNDECLARED_REQUEST_KEYS = f"""{_PARSED_REQUEST_CTES}
    SELECT sent.record, sent.key AS field_name, count(*) AS n_requests, declared.column_name AS resembles
    FROM sent LEFT JOIN declared ON declared.column_name = replace(lower(trim(sent.key, ' ')), '-', '_')
    WHERE sent.column_name IS NULL GROUP BY ALL"""

REQUEST_FEATURES = model_input_sql(FLAT_REQUESTS, "request_id")
