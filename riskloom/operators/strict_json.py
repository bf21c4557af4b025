"""Fallback parser for request bodies that Spark's JSON parser rejects.

Spark's parser limits nesting depth and the length of keys and numbers, and rejects duplicate keys by default.
This parser accepts exactly the JSON defined by RFC 8259.
"""

import json
import re
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_MAX_DEPTH_PER_PARSE = 100
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)
_VALUE_TYPE = pa.struct(
    {"kind": pa.string(), "number": pa.float64(), "text": pa.string()}
)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _loads(text: str) -> Any:
    return json.loads(text, parse_int=float, parse_constant=_reject_constant)


def _loads_at_any_depth(body: str) -> Any:
    """Parse JSON with bounded recursion. Deeply nested values are validated separately and replaced with ``[]``."""
    fragment_stack, depth, offset = [[]], 0, 0
    for match in _STRING_OR_BRACKET.finditer(body):
        depth += bool(match[1])
        if match.lastindex and depth > 0 and depth % _MAX_DEPTH_PER_PARSE == 0:
            fragment_stack[-1].append(body[offset : match.start()])
            offset = match.end()
            if match[1]:
                fragment_stack.append([match[1]])
            else:
                _loads("".join([*fragment_stack.pop(), match[2]]))
                fragment_stack[-1].append("[]")
        depth -= bool(match[2])
    if depth:
        raise ValueError("the brackets do not match")
    return _loads("".join([*fragment_stack[0], body[offset:]]))


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce, with ``?`` to match the JVM."""
    return text.encode(errors="replace").decode()


def _to_typed_value(value: Any) -> tuple[str, float | None, str | None]:
    if isinstance(value, float):
        return "number", value, None
    if isinstance(value, str):
        return "text", None, _replace_lone_surrogates(value)
    return (
        "nested" if isinstance(value, (list, dict)) else json.dumps(value),
        None,
        None,
    )


def _parse_body(body: str | None, record_names: Sequence[str]) -> dict[str, Any] | None:
    try:
        envelope = body and _loads_at_any_depth(body)
    except ValueError:
        return None
    if not isinstance(envelope, dict):
        return None
    parsed = {
        "_members": {
            _replace_lone_surrogates(key): value is not None
            for key, value in envelope.items()
        }
    }
    for record_name in record_names:
        if isinstance(members := envelope.get(record_name), dict):
            parsed[record_name] = {
                _replace_lone_surrogates(key): _to_typed_value(value)
                for key, value in members.items()
            }
    return parsed


def envelope_type(record_names: Sequence[str]) -> pa.StructType:
    record_types = dict.fromkeys(record_names, pa.map_(pa.string(), _VALUE_TYPE))
    return pa.struct({"_members": pa.map_(pa.string(), pa.bool_()), **record_types})


def parse_envelope(body: Column, record_names: Sequence[str]) -> Column:
    """Parse a JSON object into a struct of ``_members`` (a non-null flag per top-level key) and one map per record.

    Returns null if the body is not a valid JSON object.
    """
    arrow_type = envelope_type(record_names)

    @F.arrow_udf(from_arrow_type(arrow_type))
    def parse_strict_json(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_body(body, record_names) for body in bodies.to_pylist()], arrow_type
        )

    return parse_strict_json(body)
