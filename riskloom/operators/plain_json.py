"""Vectorized fast path for parsing typical request bodies, which is far cheaper than casting variants row by row.

A plain body is an object of scalars and flat objects, without escapes, exponents, very long numbers or duplicate keys.
Every quote in it delimits a string, so splitting on quotes tokenizes all keys and values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.functions.numbers import DECIMAL_PATTERN
from riskloom.operators.strict_json import envelope_type

_WHITESPACE_CHARS = " \t\n\r"
_WHITESPACE_PATTERN = f"[{_WHITESPACE_CHARS}]*"
_STRING_PATTERN = r'"[^"\\\x00-\x1F]*"'
_SCALAR_PATTERN = (
    rf"{_STRING_PATTERN}|-?(?:0|[1-9][0-9]{{0,14}})(?:\.[0-9]{{1,20}})?|null|true|false"
)

# Arrow's regex engine never backtracks and does not support possessive quantifiers.
_NUMERIC_STRING_PATTERN = (
    "^" + DECIMAL_PATTERN.replace("*+", "*").replace("++", "+") + "$"
)


def _build_object_pattern(value_pattern: str) -> str:
    member_pattern = f"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{value_pattern}){_WHITESPACE_PATTERN}"
    return rf"\{{{_WHITESPACE_PATTERN}(?:{member_pattern}(?:,{_WHITESPACE_PATTERN}{member_pattern})*)?\}}"


_PLAIN_BODY_PATTERN = f"^{_WHITESPACE_PATTERN}{_build_object_pattern(f'{_SCALAR_PATTERN}|{_build_object_pattern(_SCALAR_PATTERN)}')}{_WHITESPACE_PATTERN}$"


def _to_numpy_mask(condition: pa.Array) -> np.ndarray:
    return condition.fill_null(False).to_numpy(zero_copy_only=False, writable=True)


def _parse_typed_values(
    value_tokens: pa.Array, next_strings: pa.Array
) -> pa.StructArray:
    """Parse unquoted ``value_tokens`` into ``(kind, number, text)``, using ``next_strings`` where a token is empty."""
    is_text = pc.equal(value_tokens, "")
    is_keyword = pc.ascii_is_alpha(value_tokens)
    texts = pc.if_else(is_text, next_strings, None)
    # Adding 0 normalizes negative zero, matching JVM decimals.
    numbers = pc.add(
        pc.if_else(pc.or_(is_text, is_keyword), None, value_tokens).cast(pa.float64()),
        0.0,
    )
    is_numeric = pc.match_substring_regex(texts, _NUMERIC_STRING_PATTERN).fill_null(
        False
    )
    coerced_numbers = pa.array(
        map(float, texts.filter(is_numeric).to_pylist()), pa.float64()
    )
    kinds = pc.if_else(is_text, "text", pc.if_else(is_keyword, value_tokens, "number"))
    field_arrays = (
        kinds,
        pc.replace_with_mask(numbers, is_numeric, coerced_numbers),
        texts,
    )
    return pa.StructArray.from_arrays(field_arrays, ["kind", "number", "text"])


def _parse_bodies(bodies: pa.Array, record_names: Sequence[str]) -> pa.StructArray:
    is_plain = _to_numpy_mask(
        pc.match_substring_regex(bodies, _PLAIN_BODY_PATTERN)
    ) & _to_numpy_mask(pc.match_substring(bodies, '"'))
    tokens = pc.split_pattern(bodies.filter(is_plain).cast(pa.string()), '"')
    body_idx = np.arange(len(tokens)).repeat(tokens.value_lengths().to_numpy() // 2)
    string_idx = 2 * np.arange(len(body_idx)) + body_idx + 1
    row_idx = np.flatnonzero(is_plain)[body_idx]
    strings = tokens.values.take(string_idx)
    suffixes = tokens.values.take(string_idx + 1)
    value_tokens = pc.ascii_trim(suffixes, f"{_WHITESPACE_CHARS}:,}}")
    is_key = _to_numpy_mask(pc.match_substring(suffixes, ":"))

    opens_object = _to_numpy_mask(pc.equal(value_tokens, "{"))
    depth_delta = opens_object - pc.count_substring(suffixes, "}").to_numpy()
    # The deltas omit each body's opening brace, so add the body index to correct the cumulative depth.
    is_top_level = is_key & (depth_delta.cumsum() - depth_delta + body_idx == 0)
    top_level_idx = np.flatnonzero(is_top_level)
    nested_idx = np.flatnonzero(is_key & ~is_top_level)
    parent_idx = top_level_idx[is_top_level.cumsum()[nested_idx] - 1]

    codes = strings.dictionary_encode().indices.to_numpy()
    for key_idx, object_idx in (
        (top_level_idx, body_idx.searchsorted(body_idx[top_level_idx])),
        (nested_idx, parent_idx),
    ):
        composite_keys = np.sort(object_idx * len(codes) + codes[key_idx])
        is_plain[
            row_idx[
                composite_keys[1:][composite_keys[1:] == composite_keys[:-1]]
                // len(codes)
            ]
        ] = False

    def build_map_array(
        key_idx: np.ndarray, values: pa.Array, non_null_selector: np.ndarray
    ) -> pa.MapArray:
        rows = np.arange(len(bodies) + 1)
        offsets = pa.array(
            row_idx[key_idx].searchsorted(rows),
            pa.int32(),
            mask=~np.isin(rows, [*row_idx[non_null_selector], len(bodies)]),
        )
        return pa.MapArray.from_arrays(offsets, strings.take(key_idx), values)

    maps = [
        build_map_array(
            top_level_idx,
            pc.not_equal(value_tokens.take(top_level_idx), "null"),
            top_level_idx,
        )
    ]
    for record_name in record_names:
        is_record = opens_object & _to_numpy_mask(pc.equal(strings, record_name))
        key_idx = nested_idx[is_record[parent_idx]]
        next_strings = strings.take(np.minimum(key_idx + 1, len(strings) - 1))
        maps.append(
            build_map_array(
                key_idx,
                _parse_typed_values(value_tokens.take(key_idx), next_strings),
                is_record,
            )
        )
    return pa.StructArray.from_arrays(
        maps, ["_members", *record_names], mask=pa.array(~is_plain)
    )


def read_plain_envelope(body: Column, record_names: Sequence[str]) -> Column:
    """Parse plain bodies like ``parse_envelope``, also converting numeric strings. Return null for other bodies."""

    @F.arrow_udf(from_arrow_type(envelope_type(record_names)))
    def parse_plain_json(bodies: pa.Array) -> pa.Array:
        return _parse_bodies(bodies, record_names)

    return parse_plain_json(body)
