"""Column names and schemas of the payment tables.

All column names are lowercase. JSON requests and CSV headers use the original names in ``SOURCE_COLUMN_NAMES``.
"""

from collections.abc import Iterable

KEY = "transactionid"
LABEL = "isfraud"
SCORE = "fraud_probability"
VERSION = "model_version"
REQUEST_KEY = "request_id"
FEATURES = "features"

# Array column of numeric model inputs, for rows whose inputs were never expanded into separate columns.
NUMBERS = "_numbers"

# Distinguishes the joined rows of a transaction that matches multiple identity rows.
COPY = "identity_copy"

# The source line ID and the partition column of a stored transaction.
LINE = "line_id"
ID_BLOCK = "id_block"

UNKNOWN = "unknown"


def _numbered_names(pattern: str, numbers: Iterable[int]) -> tuple[str, ...]:
    return tuple(pattern.format(number) for number in numbers)


# Transaction and identity (device) field names as they appear in requests, in column order.
_TRANSACTION_SOURCE_NAMES = (
    ("TransactionDT", "TransactionAmt", "ProductCD")
    + _numbered_names("card{}", range(1, 7))
    + ("addr1", "addr2", "dist1", "dist2", "P_emaildomain", "R_emaildomain")
    + _numbered_names("C{}", range(1, 15))
    + _numbered_names("D{}", range(1, 16))
    + _numbered_names("M{}", range(1, 10))
    + _numbered_names("V{}", range(1, 340))
)
_IDENTITY_SOURCE_NAMES = _numbered_names("id_{:02}", range(1, 39)) + (
    "DeviceType",
    "DeviceInfo",
)

# String fields. All other fields are doubles.
TEXT_FIELDS = frozenset(
    ("productcd", "card4", "card6", "p_emaildomain", "r_emaildomain")
    + _numbered_names("m{}", range(1, 10))
    + _numbered_names(
        "id_{}", (12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38)
    )
    + ("devicetype", "deviceinfo")
)

SOURCE_COLUMN_NAMES = {
    source_name.lower(): source_name
    for source_name in _TRANSACTION_SOURCE_NAMES + _IDENTITY_SOURCE_NAMES
}
TRANSACTION_FIELDS = tuple(
    source_name.lower() for source_name in _TRANSACTION_SOURCE_NAMES
)
IDENTITY_FIELDS = tuple(source_name.lower() for source_name in _IDENTITY_SOURCE_NAMES)
FIELDS = TRANSACTION_FIELDS + IDENTITY_FIELDS
PROCESSOR_FIELDS = _numbered_names("v{}", range(1, 340))

# Transaction fields stored in the prediction log for monitoring.
LOGGED_FIELDS = (
    TRANSACTION_FIELDS[: TRANSACTION_FIELDS.index("c1")]
    + _numbered_names("c{}", (1, 2, 3, 4, 5, 6, 13, 14))
    + _numbered_names("d{}", (1, 2, 3, 4, 10, 15))
    + _numbered_names("m{}", range(1, 10))
    + _numbered_names("v{}", (53, 54, 61, 62, 75, 76, 82, 83, 87, 169, 201, 257, 258))
)
LOGGED_INPUTS = (*LOGGED_FIELDS, "devicetype", "deviceinfo")


def numeric_fields(fields: Iterable[str]) -> list[str]:
    return [name for name in fields if name not in TEXT_FIELDS]


def text_fields(fields: Iterable[str]) -> list[str]:
    return [name for name in fields if name in TEXT_FIELDS]


def field_types(fields: Iterable[str]) -> dict[str, str]:
    return {name: "string" if name in TEXT_FIELDS else "double" for name in fields}


def ddl(column_types: dict[str, str]) -> str:
    """Format a column-to-type mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


TABLES = {
    "train_transaction": {
        KEY: "bigint",
        LABEL: "int",
        **field_types(TRANSACTION_FIELDS),
    },
    "test_transaction": {KEY: "bigint", **field_types(TRANSACTION_FIELDS)},
    "train_identity": {KEY: "bigint", **field_types(IDENTITY_FIELDS)},
    "test_identity": {KEY: "bigint", **field_types(IDENTITY_FIELDS)},
    "transaction_csv": {LINE: "bigint", "file_name": "string", "line": "string"},
    "predict_requests": {
        REQUEST_KEY: "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "prediction_log": {
        REQUEST_KEY: "bigint",
        "logged_at": "timestamp_ntz",
        VERSION: "string",
        SCORE: "double",
        LABEL: "int",
        **field_types(LOGGED_INPUTS),
    },
    "label_reports": {
        REQUEST_KEY: "bigint",
        "reported_at": "timestamp_ntz",
        LABEL: "int",
    },
}
