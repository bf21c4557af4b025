"""Generate a copy of the small tables with the data quality issues that real data may contain.

All corruption here is synthetic test data: hot keys, duplicates, infinities, edge-case text and malformed requests.
"""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    -1.0,
    -1.25,
    0.125,
    19.999,
    1e15,
    5e-9,
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "unknown",
        "N/A",
        " null",
        "Gmail.com",
        "gmail.com ",
        "ANONYMOUS.example",
        "${spark.master}",
    ),
    *(
        "a,b",
        'say "hi"',
        "it's",
        "back\\slash\\",
        "two\nlines",
        "dos\r\nlines",
        "mac\rline",
        "tab\t",
        "#hash",
    ),
    *("café", "café", "～", "\U0001f600", "x" * 5000),
    *("nul\0inside", "\0", "\ufeffmark", '"', '\\"', "\n", "\x1f\x85\u2028"),
]
EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    '{"transaction": null}',
    '{"transaction": []}',
    '{"transaction": "{}", "identity": 3, "extra": null}',
    '{"transaction": {}} trailing',
    '{"transaction": {}}]',
    '{"transaction": {}, "identity": null}',
    '{"transaction": 1, "transaction": {"TransactionAmt": -1, "TransactionAmt": " +1.5e1 "}}',
    '{"transaction": {"TransactionAmt": "-.5", "card1": "NaN", "ProductCD": 7}, "Identity": {}}',
    '{"transaction": {"card1": 5, "card2": 6, "card3": 7, "id_01": "2."}, "identity": {"card1": null, "card2": "x"}}',
    '{"transaction": {"a.b": true, "": false, "deep": {"card1": 1}, "card4": "caf\\u00e9\\n", "card6": "12"}}',
    '\n {"identity" : {"DeviceType":"mobile", "id-02": 1}, "transaction":{"C1":123456789012345678901234567890}}\t',
]


def _corrupt_fields(rows, schema, generator):
    fields = [
        f
        for f in schema
        if f.name not in ("model_version", "fraud_probability")
        and f.type in (pa.float64(), pa.string())
    ]
    for row in rows:
        for field in generator.sample(fields, len(fields) // 12):
            row[field.name] = generator.choice(
                EDGE_CASE_TEXTS if field.type == pa.string() else EDGE_CASE_NUMBERS
            )


def _corrupt_transactions(rows, schema, generator):
    _corrupt_fields(rows, schema, generator)
    for i, row in enumerate(rows):
        row.update(
            dist2=None,
            m9=None,
            v1=row["v2"],
            v3=7.0,
            card1=float(i) if i % 4 else row["card1"],
        )
        row["r_emaildomain"] = f"host{i}.example" if i % 4 else row["r_emaildomain"]
    next_id = max(row["transactionid"] for row in rows) + 1
    template_row = next((row for row in rows if row.get("isfraud")), rows[0])
    rows += [template_row | {"transactionid": next_id + offset} for offset in range(12)]
    rows.append({"transactionid": -5, "isfraud": 0})


def _identity(rows, schema, generator):
    _corrupt_fields(rows, schema, generator)
    rows += [rows[3]] * 30 + [
        row | {"transactionid": rows[3]["transactionid"]} for row in rows[:20]
    ]


def _corrupt_prediction_log(rows, schema, generator):
    rows[:] = {row["request_id"]: row for row in rows}.values()
    _corrupt_fields(rows, schema, generator)
    for row in rows:
        row.update(d3=None, m9=None, m8="T")
    for row in rows[::3]:
        row["fraud_probability"] = generator.choice([0.0, 0.07, 0.5, 1.0])
    # The second timestamp does not exist in New York: it falls in the daylight saving time gap.
    rows[1]["logged_at"], rows[2]["logged_at"] = dt.datetime(
        1969, 12, 31, 23, 59, 59, 999999
    ), dt.datetime(2018, 3, 11, 2, 30)
    rows += [rows[5]] * 150


def _corrupt_requests(rows, schema, generator):
    rows += [
        {"request_id": -i, "received_at": dt.datetime(2018, 3, 11, 2, 30), "body": body}
        for i, body in enumerate(EDGE_CASE_BODIES, 1)
    ]
    rows += [rows[0]] * 60


def _corrupt_label_reports(rows, schema, generator):
    rows += [row | {"isfraud": generator.choice([None, 0, 1])} for row in rows] + [
        rows[0]
    ] * 60


def _scores(rows, schema, generator):
    scores = [0.0, 0.07, 0.29, 0.57, 0.58, 0.5, 0.49999999999999994, 1.0]
    rows += [
        row
        | {
            "fraud_probability": generator.choice(scores),
            "isfraud": generator.randrange(2),
        }
        for row in rows[::4]
    ]
    rows.append(rows[0] | {"model_version": "100", "isfraud": 1})


def _corrupt_csv_lines(rows, schema, generator):
    def make_csv_line(*leading_fields):
        return ",".join(leading_fields + ("",) * (394 - len(leading_fields)))

    lines = [
        make_csv_line("1", "1", " 5 ", "+1.e2", '"a ""quoted"", text"'),
        make_csv_line('"2"', '"NULL"', '""', ".5", 'inch"mark'),
        make_csv_line("3", "0", "inf"),
        make_csv_line("4", "2"),
        make_csv_line("5.5", "0"),
        make_csv_line("9223372036854775808", "0"),
        make_csv_line("6", "0", "1", "1", '"never closed'),
        make_csv_line("7", "0", "1", "1", '"closed"late'),
        make_csv_line('"TransactionID"', "isFraud"),
        " ",
    ]
    rows += [
        {"line_id": -i, "file_name": "odd.csv", "line": line}
        for i, line in enumerate(lines, 1)
    ]


_CORRUPTERS_BY_TABLE = {
    "train_transaction": _corrupt_transactions,
    "test_transaction": _corrupt_transactions,
    "train_identity": _identity,
    "test_identity": _identity,
    "prediction_log": _corrupt_prediction_log,
    "predict_requests": _corrupt_requests,
    "label_reports": _corrupt_label_reports,
    "validation_scores": _scores,
    "transaction_csv": _corrupt_csv_lines,
    "model_versions": lambda *_: None,
}


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    for name, corrupt in _CORRUPTERS_BY_TABLE.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        generator = random.Random(name)
        corrupt(rows, table.schema, generator)
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )
