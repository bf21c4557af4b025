"""SQL expressions for parsing numbers and handling null, NaN and infinite values."""

INFINITY = "CAST('Infinity' AS DOUBLE)"
NAN = "CAST('NaN' AS DOUBLE)"

# Decimal numbers with optional sign, fraction, exponent and surrounding spaces.
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"


def nan_to_null(number: str) -> str:
    return f"nanvl({number}, NULL)"


def is_finite(number: str) -> str:
    """Check that a value is finite, preserving nulls. Spark orders NaN above infinity, so one check excludes both."""
    return f"(abs({number}) < {INFINITY})"


def finite_or_null(number: str) -> str:
    return f"if({is_finite(number)}, {number}, NULL)"


def finite_or_zero(number: str) -> str:
    return f"if({is_finite(number)}, {number}, 0D)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def parse_decimal(text: str) -> str:
    """Parse ``text`` as a double, or null if invalid. A plain cast would also accept ``NaN``, ``inf`` and ``1f``."""
    return (
        rf"if({text} RLIKE r'^{DECIMAL_PATTERN}\z', try_cast({text} AS DOUBLE), NULL)"
    )


def parse_integer(text: str) -> str:
    """Parse ``text`` as a 64-bit integer, or null if invalid. Fractions and exponents are rejected."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def sigmoid(margin: str) -> str:
    return f"(1D / (1D + exp(-({margin}))))"
