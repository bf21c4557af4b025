"""DuckDB SQL reference implementations of the cleaning queries."""

from collections.abc import Sequence

from riskloom.queries.common_sql import (
    IDENTITY_NUMBERS,
    IDENTITY_TEXTS,
    JOINED_TEST,
    JOINED_TRAIN,
    PACKED_TRANSACTION,
    NAN_TO_NULL,
    cells,
    format_columns,
)
from riskloom.schema import (
    FIELDS,
    IDENTITY_FIELDS,
    PROCESSOR_FIELDS,
    TEXT_FIELDS,
    TRANSACTION_FIELDS,
    numeric_fields,
    text_fields,
)

_OR_UNKNOWN = "coalesce({0}, 'unknown') AS {0}"


def _category_counts_sql(source: str) -> str:
    return f"""(
        SELECT column_name, coalesce(t, 'unknown') AS category, count(*) AS n_rows
        FROM {cells(source, text_fields(FIELDS))} GROUP BY ALL)"""


LABEL_DICTIONARY = f"""
    SELECT column_name, category, (rank() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code, n_rows
    FROM {_category_counts_sql(JOINED_TRAIN)}"""


def impute_and_encode_sql(
    source: str,
    passthrough: str,
    fields: Sequence[str],
    statistic: str = "median",
    train_source: str = JOINED_TRAIN,
) -> str:
    """Build SQL for each row's ``passthrough`` columns and its imputed, encoded ``fields`` as the list ``cleaned``."""
    numbered_source = f"(SELECT row_number() OVER () AS row_place, * FROM {source})"
    id_columns = (
        f"row_place, {passthrough}, unnest(range({len(fields)})) AS field_place"
    )
    return f"""(
        WITH fill_values AS (
            SELECT column_name, {NAN_TO_NULL.format(statistic + "(x)")} AS fill_value
            FROM {cells(train_source, fields)} GROUP BY 1),
        codes AS ({LABEL_DICTIONARY})
        SELECT {passthrough}, list(coalesce(code, n_codes, x, fill_value) ORDER BY field_place) AS cleaned
        FROM (SELECT *, coalesce(t, 'unknown') AS category FROM {cells(numbered_source, fields, id_columns)})
        LEFT JOIN fill_values USING (column_name)
        LEFT JOIN codes USING (column_name, category)
        LEFT JOIN (SELECT column_name, count(*) AS n_codes FROM codes GROUP BY 1) USING (column_name)
        GROUP BY row_place, {passthrough})"""


def _unpack_cleaned_sql(fields: Sequence[str]) -> str:
    """Build a select list that unpacks the ``cleaned`` list column into one column per field."""
    sql_types = {name: "INT" if name in TEXT_FIELDS else "DOUBLE" for name in fields}
    return ", ".join(
        f"cleaned[{index}]::{sql_types[name]} AS {name}"
        for index, name in enumerate(fields, 1)
    )


def _join_audit_sql(dataset: str) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, count(*) AS n_transactions,
               (SELECT count(*) FROM {dataset}_identity) AS n_identity_rows,
               count(matches) AS n_matched, count(*) FILTER (matches > 1) AS n_multiple,
               (SELECT count(*) FROM {dataset}_identity ANTI JOIN {dataset}_transaction USING (transactionid))
                   AS n_orphan_rows,
               (SELECT count(*) FROM {dataset}_transaction LEFT JOIN {dataset}_identity USING (transactionid))
                   AS n_joined_rows,
               count(matches) / nullif(count(*), 0) AS coverage
        FROM {dataset}_transaction
        LEFT JOIN (SELECT transactionid, count(*) AS matches FROM {dataset}_identity GROUP BY 1)
            USING (transactionid)"""


def _impute_sql(statistic: str) -> str:
    numeric_columns = numeric_fields(TRANSACTION_FIELDS)
    return f"""
        SELECT * EXCLUDE ({format_columns("{0}", PROCESSOR_FIELDS)}), [{format_columns("{0}", PROCESSOR_FIELDS)}] AS v_values
        FROM (SELECT transactionid, {_unpack_cleaned_sql(numeric_columns)}
              FROM {impute_and_encode_sql("test_transaction", "transactionid", numeric_columns, statistic, "train_transaction")})"""


JOIN_IDENTITY = f"""
    SELECT transactionid, isfraud, {PACKED_TRANSACTION},
           {IDENTITY_NUMBERS} AS identity_numbers, {IDENTITY_TEXTS} AS identity_texts
    FROM {JOINED_TRAIN}"""

IDENTITY_JOIN_AUDIT = f"{_join_audit_sql('train')} UNION ALL {_join_audit_sql('test')}"

_BOTH_DATASETS = f"""(
    SELECT 'train' AS dataset, * FROM {JOINED_TRAIN}
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM {JOINED_TEST})"""

PREPROCESS = f"""
    SELECT dataset, transactionid, isfraud, {PACKED_TRANSACTION},
           {IDENTITY_NUMBERS} AS identity_numbers, {IDENTITY_TEXTS} AS identity_codes
    FROM (SELECT *, {_unpack_cleaned_sql(FIELDS)} FROM {impute_and_encode_sql(_BOTH_DATASETS, "dataset, transactionid, isfraud", FIELDS)})"""

FIT_MEDIANS = f"""
    SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, median(x) AS median_value
    FROM {cells(JOINED_TRAIN, numeric_fields(FIELDS))} GROUP BY ALL"""

IMPUTE_MEDIAN = _impute_sql("median")

IMPUTE_MEAN = _impute_sql("avg")

IMPUTE_CONSTANTS = f"""
    SELECT * REPLACE ({format_columns(f"coalesce({NAN_TO_NULL}, 0) AS {{0}}", numeric_fields(IDENTITY_FIELDS))},
                      {format_columns(_OR_UNKNOWN, text_fields(IDENTITY_FIELDS))})
    FROM test_identity"""

_OR_MODE = """
    coalesce({0}, (SELECT {0} FROM train_identity WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
             'unknown') AS {0}"""

IMPUTE_MODE = f"SELECT transactionid, {format_columns(_OR_MODE, text_fields(IDENTITY_FIELDS))} FROM train_identity"

LABEL_ENCODE = f"""
    SELECT transactionid, {_unpack_cleaned_sql(text_fields(FIELDS))}
    FROM {impute_and_encode_sql(JOINED_TEST, "transactionid", text_fields(FIELDS))}"""

UNSEEN_CATEGORIES = f"""
    SELECT column_name, category, n_rows, n_rows / (SELECT count(*) FROM {JOINED_TEST}) AS row_share
    FROM {_category_counts_sql(JOINED_TEST)} ANTI JOIN {_category_counts_sql(JOINED_TRAIN)} USING (column_name, category)"""
