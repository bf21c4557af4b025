"""Tests for request parsing and validation. The request bodies are synthetic, and many are intentionally invalid."""

import json

import pytest
from pyspark.sql import functions as F

from riskloom.operators.plain_json import read_plain_envelope
from riskloom.operators.requests import coerce_values, flatten, parse_requests
from riskloom.schema import (
    FIELDS,
    IDENTITY_FIELDS,
    SOURCE_COLUMN_NAMES,
    TEXT_FIELDS,
    TRANSACTION_FIELDS,
)
from tests.support import collect_by_key, physical_plan, session_settings

VALIDATION_CASES = {
    '{"transaction": {"TransactionAmt": 150.0, "ProductCD": "W"}, "identity": {"id_01": -1}}': "",
    '{"transaction": {"TransactionDT": null, "TransactionAmt": null}, "identity": null}': "",
    '{"transaction": {"TransactionAmt": " -0.0 ", "transactionamt": -1, "id_01": [], "note": {"card1": "x"}}}': "",
    '{"transaction": {"card1": "x", "card1": 1}}': "",
    '{"transaction": {"TransactionAmt": -500}}': "negative_amount",
    '{"transaction": {"TransactionAmt": "-5e-3"}}': "negative_amount",
    '{"transaction": {}, "debug": null}': "unknown_key",
    '{"identity": {}}': "missing_transaction",
    '{"Transaction": {}, "identity": []}': "missing_transaction,unknown_key,wrong_type",
    '{"transaction": {"card1": true}}': "wrong_type",
    '{"transaction": {"card1": "Infinity"}}': "wrong_type",
    '{"transaction": {"card1": "1\\n"}}': "wrong_type",
    '{"transaction": {"card4": 4}}': "wrong_type",
    '{"transaction": {}, "identity": {"DeviceType": {}}}': "wrong_type",
    **dict.fromkeys(
        [
            *(
                "",
                "null",
                "7",
                '"{}"',
                '[{"transaction": {}}]',
                '{"transaction": {}',
                "{'transaction': {}}",
            ),
            *(
                '{"transaction": {},}',
                '{"transaction": {"card1": NaN}}',
                '{"transaction": {"card1": 01}}',
            ),
            *(
                '{"transaction": {}} x',
                '{"transaction": {}}, 1]',
                '{"transaction": {}}{"transaction": {}}',
            ),
        ],
        "malformed",
    ),
}


def parse_request_bodies(spark, *bodies):
    return parse_requests(
        spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return collect_by_key(
        parse_request_bodies(spark, *VALIDATION_CASES).select(
            "body", "accepted", "reasons"
        ),
        "body",
    )


@pytest.mark.parametrize("body", VALIDATION_CASES)
def test_request_validation(verdicts, body):
    assert verdicts[body][1:] == (not VALIDATION_CASES[body], VALIDATION_CASES[body])


def test_parses_valid_bodies_exceeding_jvm_parser_limits(spark):
    long_key = "k" * 60_000
    nested_json = '[{"]": ' * 20_000 + "0" + "}]" * 20_000
    members = [
        f'"{long_key}": "7"',
        f'"note": {nested_json}',
        '"TransactionAmt": 1.' + "5" * 1200,
        '"card1": "x"',
    ]
    bodies = [f'{{"transaction": {{{member}, "card1": "2"}}}}' for member in members]
    invalid_bodies = [
        bodies[1].replace("0}", "0,}"),
        bodies[2].replace(": 1.", ": -1."),
        bodies[0][:-1] + ', "more": null}',
    ]
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        requests_df = parse_request_bodies(spark, *bodies, *invalid_bodies)
        reasons = [row.reasons for row in requests_df.select("reasons").collect()]
        assert reasons == [
            "",
            "",
            "",
            "",
            "malformed",
            "negative_amount",
            "unknown_key",
        ]
        flattened_rows = flatten(
            requests_df, fields=["card1", "transactionamt"]
        ).collect()
        assert flattened_rows == [
            (0, 2, None),
            (1, 2, None),
            (2, 2, 14 / 9),
            (3, 2, None),
        ]
        assert (0, long_key, 7, False) in coerce_values(requests_df).collect()
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_fallback_parser_matches_jvm_parser(spark):
    bodies = [body for body in VALIDATION_CASES if body.startswith('{"transaction"')]
    oversized_bodies = [
        '{"transaction": ' + "1" * 1200 + ", " + body[1:] for body in bodies
    ]
    jvm_rows, fallback_rows = (
        parse_request_bodies(spark, *batch).drop("body").collect()
        for batch in (bodies, oversized_bodies)
    )
    assert jvm_rows == fallback_rows


def test_flatten_maps_fields_to_columns_regardless_of_key_order(spark):
    values = {
        name: f"text {index}" if name in TEXT_FIELDS else index + 0.1
        for index, name in enumerate(FIELDS)
    }
    fields_by_record = {"identity": IDENTITY_FIELDS, "transaction": TRANSACTION_FIELDS}
    body = {
        record: {SOURCE_COLUMN_NAMES[name]: values[name] for name in reversed(fields)}
        | {"AAA": 1}
        for record, fields in fields_by_record.items()
    }
    assert flatten(parse_request_bodies(spark, json.dumps(body))).collect()[
        0
    ].asDict() == {"request_id": 0, **values}


def test_identity_value_overrides_transaction_value_even_when_null(spark):
    body = '{"transaction": {"card1": 1, "card2": 2, "card3": "3"}, "identity": {"card1": 9, "card2": null}}'
    assert flatten(
        parse_request_bodies(spark, body, "{}"), fields=["card1", "card2", "card3"]
    ).collect() == [(0, 9.0, None, 3.0)]


def test_all_values_are_coerced_to_numbers(spark):
    body = '{"transaction": {"a": 1.5, "A": " 2 ", "yes": true, "no": false, "word": "x", "none": null, "list": [1]}}'
    actual = {
        row.field_name: row[2:]
        for row in coerce_values(parse_request_bodies(spark, body)).collect()
    }
    parseable = {
        "a": (1.5, False),
        "A": (2, False),
        "yes": (1, False),
        "no": (0, False),
    }
    assert actual == parseable | dict.fromkeys(["word", "none", "list"], (0, True))


def test_flatten_skips_merge_when_identity_is_missing(spark):
    requests_df = parse_request_bodies(spark, '{"transaction": {"card1": 1}}')
    null_identity_df = requests_df.withColumn(
        "identity", F.lit(None).cast(requests_df.schema["identity"].dataType)
    )
    flattened_df = flatten(null_identity_df, fields=["card1", "card2"])
    assert physical_plan(flattened_df).count(
        "map_zip_with("
    ) == 1 and flattened_df.collect() == [(0, 1.0, None)]


PLAIN_BODIES = [
    '{"transaction":{"card1":-0.0,"card2":0.1,"card3":" -1.5e2 ","card5":"1e999","addr1":999999999999999.9999}}',
    '\n{ "identity" : { "id_34" : "level:2" , "" : "" } ,\t"transaction" : { } }\r',
    '{"transaction": {"a:": "{", "}": ",", "é": "ü €", "yes": true, "no": false, "none": null}, "identity": null}',
    '{"note": "transaction", "more": {"identity": 1}, "transaction": {"note": "null"}, "identity": "{}"}',
]


def test_plain_json_parser_matches_jvm_parser(spark, monkeypatch):
    borderline_bodies = [
        '{"transaction": {"a": 1}, "transaction": {"b": 2}}',
        '{"transaction": {"a": 1e2}}',
        "{}",
        None,
    ]
    bodies = [*PLAIN_BODIES, *borderline_bodies, *VALIDATION_CASES, *PLAIN_BODIES]

    def parse_and_serialize():
        return [
            json.dumps(row.asDict(True), sort_keys=True)
            for row in parse_request_bodies(spark, *bodies).collect()
        ]

    fast_path_results = parse_and_serialize()
    monkeypatch.setattr(
        "riskloom.operators.requests.read_plain_envelope",
        lambda _, records: read_plain_envelope(F.lit(""), records),
    )
    assert fast_path_results == parse_and_serialize()


def test_plain_bodies_skip_variant_parsing(spark, monkeypatch):
    raise_error_expr = "if(_envelope IS NULL, NULL, raise_error('read as a variant'))"
    monkeypatch.setattr(
        "riskloom.operators.requests._read_record", lambda _: raise_error_expr
    )
    assert [
        row.reasons for row in parse_request_bodies(spark, *PLAIN_BODIES).collect()
    ] == ["", "", "", "unknown_key,wrong_type"]
