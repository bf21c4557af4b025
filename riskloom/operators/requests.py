"""Raw JSON scoring requests: validation, flattening and type reports.

A request body is ``{"transaction": {...}, "identity": {...}}``. It is parsed once into two maps that
contain only the keys that were sent, so validation cost scales with request size rather than with
the 432 declared fields. These operators support both streaming and batch DataFrames.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import parse_decimal
from riskloom.functions.sqltext import array, literal, literals, quote
from riskloom.operators.counts import IS_PRESENT
from riskloom.operators.frames import (
    aggregate,
    add_missing_column_rows,
    with_columns,
    with_pushdown_barrier,
)
from riskloom.operators.plain_json import read_plain_envelope
from riskloom.operators.strict_json import parse_envelope
from riskloom.schema import (
    FIELDS,
    IDENTITY_FIELDS,
    NUMBERS,
    REQUEST_KEY,
    SOURCE_COLUMN_NAMES,
    TEXT_FIELDS,
    TRANSACTION_FIELDS,
    numeric_fields,
    text_fields,
)

RECORD_FIELDS = {"transaction": TRANSACTION_FIELDS, "identity": IDENTITY_FIELDS}
REJECTION_REASONS = (
    "malformed",
    "missing_transaction",
    "negative_amount",
    "unknown_key",
    "wrong_type",
)

# Merge both records into one map. The identity value takes precedence for keys present in both.
_MERGED_RECORDS = """if(`identity` IS NULL, `transaction`,
    map_zip_with(`transaction`, `identity`, (_, own, device) -> coalesce(device, own)))"""


def _json_key_literals(fields: Iterable[str]) -> str:
    return literals(SOURCE_COLUMN_NAMES[name] for name in fields)


def _as_object(variant: str) -> str:
    return f"try_cast({variant} AS MAP<STRING, VARIANT>)"


def _with_envelope(requests: DataFrame) -> DataFrame:
    """Add the body's top-level object as ``_envelope``; null if it is not an object or was already parsed as ``_plain``.

    Spark's parser ignores trailing content after the first JSON value. To verify that the whole body
    was consumed, wrap it in an array with its own hash as a trailing sentinel.
    """
    wrapped_expr = "try_cast(try_parse_json(concat('[', body, ',', xxhash64(body), ']')) AS ARRAY<VARIANT>)"
    is_fully_parsed = "try_cast(get(_wrapped, 1) AS BIGINT) = xxhash64(body)"
    return with_columns(
        requests, _wrapped=f"if(_plain IS NULL, {wrapped_expr}, NULL)"
    ).selectExpr(
        "* EXCEPT (_wrapped)",
        f"if({is_fully_parsed}, {_as_object('get(_wrapped, 0)')}, NULL) AS _envelope",
    )


def _read_record(record: str) -> str:
    """Build SQL that maps a record's keys to ``(kind, number, text)``. Numeric strings set both ``number`` and ``text``."""
    members = _as_object(f"try_element_at(_envelope, {literal(record)})")
    typed_members = f"transform_values({members}, (_, v) -> struct(v AS json, schema_of_variant(v) AS type))"
    text = "CAST(v.json AS STRING)"

    def value_expr(kind: str, number: str = "NULL", text: str = "NULL") -> str:
        return f"struct('{kind}' AS kind, CAST({number} AS DOUBLE) AS number, CAST({text} AS STRING) AS text)"

    return f"""transform_values({typed_members}, (_, v) ->
        CASE WHEN v.type IN ('BIGINT', 'DOUBLE') OR startswith(v.type, 'DECIMAL') THEN {value_expr("number", "v.json")}
             WHEN v.type = 'STRING' THEN {value_expr("text", parse_decimal(text), text)}
             WHEN v.type = 'VOID' THEN {value_expr("null")}
             WHEN v.type = 'BOOLEAN' THEN if(CAST(v.json AS BOOLEAN), {value_expr("true")}, {value_expr("false")})
             ELSE {value_expr("nested")} END)"""


def _is_type_mismatch(key: str, value: str, fields: Sequence[str]) -> str:
    """Build a SQL predicate matching non-null values that cannot be read as their key's declared type."""
    invalid_text = (
        f"{value}.text IS NULL AND {key} IN ({_json_key_literals(text_fields(fields))})"
    )
    invalid_number = f"{value}.number IS NULL AND {key} IN ({_json_key_literals(numeric_fields(fields))})"
    return f"({value}.kind != 'null' AND ({invalid_text} OR {invalid_number}))"


def _with_records(requests: DataFrame) -> DataFrame:
    """Add both record maps and ``_members``, which maps each top-level key to whether its value is non-null.

    Plain bodies are parsed with Arrow and all others in the JVM. Only bodies that the JVM rejects but
    that end in a closing brace fall back to row-by-row parsing in Python.
    """
    members_expr = "transform_values(_envelope, (_, v) -> NOT is_variant_null(v))"
    jvm_exprs = {"_members": members_expr} | {
        name: _read_record(name) for name in RECORD_FIELDS
    }
    envelopes = _with_envelope(
        requests.withColumn(
            "_plain", read_plain_envelope(F.col("body"), list(RECORD_FIELDS))
        )
    )
    parsed = with_pushdown_barrier(
        envelopes,
        **{name: f"coalesce(_plain.{name}, {sql})" for name, sql in jvm_exprs.items()},
    )
    fallback_body = F.expr(
        r"if(_members IS NULL AND body RLIKE r'\}\s*\z', body, NULL)"
    )
    reparsed = parsed.drop("_plain", "_envelope").withColumn(
        "_reread", parse_envelope(fallback_body, list(RECORD_FIELDS))
    )
    value_expr = f"struct(v.kind AS kind, coalesce(v.number, {parse_decimal('v.text')}) AS number, v.text AS text)"
    record_exprs = {
        key: f"coalesce({quote(key)}, transform_values(_reread.{key}, (_, v) -> {value_expr}))"
        for key in RECORD_FIELDS
    }
    return with_columns(
        reparsed, _members="coalesce(_members, _reread._members)", **record_exprs
    ).drop("_reread")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate requests, adding the ``transaction`` and ``identity`` maps, ``accepted`` and all rejection ``reasons``.

    Duplicate keys keep their last value. Unknown keys are allowed inside the records but not at the top level.
    """
    parsed = _with_records(requests)
    has_record = {
        record: f"coalesce(try_element_at(_members, {literal(record)}), FALSE)"
        for record in RECORD_FIELDS
    }
    type_mismatches = (
        f"if({quote(record)} IS NULL, {has_record[record]},"
        f" exists(map_entries({quote(record)}), e -> {_is_type_mismatch('e.key', 'e.value', fields)}))"
        for record, fields in RECORD_FIELDS.items()
    )
    rejection_rules = {
        "missing_transaction": f"NOT {has_record['transaction']}",
        "negative_amount": f"try_element_at(`transaction`, {literal(SOURCE_COLUMN_NAMES['transactionamt'])}).number < 0",
        "unknown_key": f"exists(map_keys(_members), k -> k NOT IN ({literals(RECORD_FIELDS)}))",
        "wrong_type": " OR ".join(type_mismatches),
    }
    reason_exprs = ", ".join(
        f"if({condition}, {literal(reason)}, NULL)"
        for reason, condition in rejection_rules.items()
    )
    validated = with_pushdown_barrier(
        parsed,
        reasons=f"if(_members IS NULL, 'malformed', concat_ws(',', {reason_exprs}))",
    )
    return validated.selectExpr("* EXCEPT (_members)", "reasons = '' AS accepted")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected requests with their bodies and rejection reasons."""
    return parsed.filter("NOT accepted").drop(*RECORD_FIELDS, "accepted")


def flatten(
    parsed: DataFrame,
    keep: Sequence[str] = (REQUEST_KEY,),
    fields: Sequence[str] = FIELDS,
    packed: Sequence[str] = (),
) -> DataFrame:
    """Flatten accepted requests into one typed column per field.

    The numeric fields in ``packed`` are returned in a single ``_numbers`` array, with null for undeclared names.
    """
    selected_fields = list(
        dict.fromkeys(
            [*fields, *(name for name in packed if name in SOURCE_COLUMN_NAMES)]
        )
    )
    key_map = f"map_from_arrays(array({_json_key_literals(selected_fields)}), array_repeat(0, {len(selected_fields)}))"
    # map_zip_with puts the selected keys first and in order, which avoids a map lookup per field.
    ordered_values = f"map_values(map_zip_with({key_map}, {_MERGED_RECORDS}, (_, unused, sent) -> sent))"
    aligned = parsed.filter("accepted").selectExpr(
        *map(quote, keep), f"{ordered_values} AS _values"
    )
    typed_arrays = aligned.selectExpr(
        *map(quote, keep),
        "inline(array(struct(_values.number AS _ns, _values.text AS _ts)))",
    )
    columns = [
        f"get({'_ts' if name in TEXT_FIELDS else '_ns'}, {selected_fields.index(name)}) AS {name}"
        for name in fields
    ]
    if packed:
        indices = array(
            str(selected_fields.index(name) if name in SOURCE_COLUMN_NAMES else -1)
            for name in packed
        )
        columns.append(f"transform({indices}, place -> get(_ns, place)) AS {NUMBERS}")
    return typed_arrays.selectExpr(*map(quote, keep), *columns)


def count_field_values(parsed: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Compute value counts for ``flatten``'s columns directly from the sparse request maps."""
    entries = parsed.filter("accepted").selectExpr(
        f"explode({_MERGED_RECORDS}) AS (key, value)"
    )
    is_text = f"key IN ({_json_key_literals(text_fields(FIELDS))})"
    typed_values = entries.filter(f"key IN ({_json_key_literals(fields)})").selectExpr(
        "key",
        f"if({is_text}, NULL, value.number) AS number",
        f"if({is_text}, value.text, NULL) AS text",
    )
    counts = aggregate(
        typed_values.filter(IS_PRESENT), typed_values.columns, n="count(*)"
    )
    return counts.selectExpr("lower(key) AS column_name", "number", "text", "n")


def coerce_values(parsed: DataFrame, keep: Sequence[str] = (REQUEST_KEY,)) -> DataFrame:
    """Coerce every transaction field, declared or not, to a number; ``defaulted`` flags those that fell back to 0."""
    number_expr = (
        "CASE value.kind WHEN 'true' THEN 1D WHEN 'false' THEN 0D ELSE value.number END"
    )
    return parsed.selectExpr(
        *keep, "explode(`transaction`) AS (field_name, value)"
    ).selectExpr(
        *keep,
        "field_name",
        f"coalesce({number_expr}, 0D) AS numeric_value",
        f"({number_expr}) IS NULL AS defaulted",
    )


def _explode_record_values(parsed: DataFrame) -> DataFrame:
    """Explode each record into one row per immediate key, flagging whether the record's schema declares it."""
    records = array(
        f"struct({literal(record)} AS record, {quote(record)} AS members)"
        for record in RECORD_FIELDS
    )
    when_clauses = " ".join(
        f"WHEN {literal(record)} THEN key IN ({_json_key_literals(fields)})"
        for record, fields in RECORD_FIELDS.items()
    )
    entries = parsed.selectExpr(f"inline({records})").selectExpr(
        "record", "explode(members) AS (key, value)"
    )
    return with_columns(entries, is_declared=f"CASE record {when_clauses} END")


def count_type_mismatches(parsed: DataFrame) -> DataFrame:
    """Count how often each declared field was sent, null, coerced from a numeric string, or of the wrong type."""
    counts = aggregate(
        _explode_record_values(parsed).filter("is_declared"),
        ["key"],
        n_sent="count(*)",
        n_null="count_if(value.kind = 'null')",
        n_texts="count(value.text)",
        n_numbers="count(value.number)",
        n_both="count(value.text, value.number)",
    )
    is_text = f"column_name IN ({literals(text_fields(FIELDS))})"
    return add_missing_column_rows(
        with_columns(counts, column_name="lower(key)"), FIELDS, zeros=counts.columns[1:]
    ).selectExpr(
        "column_name",
        f"if({is_text}, 'string', 'double') AS declared_type",
        "n_sent",
        "n_null",
        f"if({is_text}, 0, n_both) AS n_coerced",
        f"n_sent - n_null - if({is_text}, n_texts, n_numbers) AS n_mismatch",
    )


def find_undeclared_keys(parsed: DataFrame) -> DataFrame:
    """Report keys that are not in their record's schema, along with the likely intended field.

    Such keys pass validation, so a request with a misspelled amount key is scored using the median amount.
    """
    counts = aggregate(
        _explode_record_values(parsed).filter("NOT is_declared"),
        ["record", "key"],
        n_requests="count(*)",
    )
    normalized_key = "replace(lower(trim(key)), '-', '_')"
    return counts.selectExpr(
        "record",
        "key AS field_name",
        "n_requests",
        f"if({normalized_key} IN ({literals(FIELDS)}), {normalized_key}, NULL) AS resembles",
    )
