"""Helpers for safely quoting SQL identifiers and literals.

A projection of 450 columns takes seconds to build from ``Column`` objects, one JVM call at a time,
but only milliseconds from SQL strings.
"""

import math
import re
from collections.abc import Iterable

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _.,:/#<>()+-]*")


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | bool | None) -> str:
    """Return a SQL literal that round-trips exactly, regardless of the session's escape and substitution settings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def names(columns: Iterable[str]) -> str:
    return ", ".join(map(quote, columns))


def literals(values: Iterable[str | float | int | None]) -> str:
    return ", ".join(map(literal, values))


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {quote(name)}" for name, sql in expressions.items()]
