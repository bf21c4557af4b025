"""Row-level payment features. Missing, undefined or infinite results default to 0."""

from riskloom.functions.numbers import finite_or_zero
from riskloom.functions.sqltext import literals

# Transaction times are seconds since the start of this day.
TIME_ORIGIN = "2017-12-01"

# The most common email domains. Anonymised data has ".example" in place of ".com".
TOP_EMAIL_DOMAINS = (
    "gmail.com",
    "yahoo.com",
    "hotmail.com",
    "outlook.com",
    "live.com",
    "icloud.com",
    "anonymous.com",
    "protonmail.com",
)

_SECONDS_PER_DAY = 86_400
_MAX_OFFSET_SECONDS = 9e12


def flag(condition: str) -> str:
    return f"if({condition}, 1, 0)"


def _floor_seconds(seconds: str) -> str:
    """Floor the offset to whole seconds, or return null if it is missing or outside the timestamp range."""
    return f"if(abs({seconds}) < {_MAX_OFFSET_SECONDS}D, floor({seconds}), NULL)"


def _date(seconds: str) -> str:
    return f"date_add(DATE '{TIME_ORIGIN}', CAST(floor({_floor_seconds(seconds)} / {_SECONDS_PER_DAY}) AS INT))"


def _hour(seconds: str) -> str:
    return f"CAST(pmod({_floor_seconds(seconds)}, {_SECONDS_PER_DAY}) DIV 3600 AS INT)"


def hour(seconds: str) -> str:
    return f"coalesce({_hour(seconds)}, 0)"


def weekday(seconds: str) -> str:
    """Return the day of the week, where Monday is 0."""
    return f"coalesce(weekday({_date(seconds)}), 0)"


def day_of_month(seconds: str) -> str:
    return f"coalesce(dayofmonth({_date(seconds)}), 0)"


def month(seconds: str) -> str:
    return f"coalesce(month({_date(seconds)}), 0)"


def is_weekend(seconds: str) -> str:
    return flag(f"{weekday(seconds)} >= 5")


def is_night(seconds: str) -> str:
    """Flag times from 22:00 (inclusive) to 06:00 (exclusive)."""
    return flag(f"{_hour(seconds)} >= 22 OR {_hour(seconds)} < 6")


def log_amount(amount: str) -> str:
    return finite_or_zero(f"log1p({amount})")


def cents(amount: str) -> str:
    """Return the fractional part in cents, rounded half to even; 19.999 gives 100."""
    return finite_or_zero(f"abs(rint(pmod({amount}, 1D) * 100))")


def is_whole(amount: str) -> str:
    return flag(f"pmod({amount}, 1D) = 0")


def is_top_domain(domain: str) -> str:
    anonymised = (name.replace(".com", ".example") for name in TOP_EMAIL_DOMAINS)
    return flag(f"lower({domain}) IN ({literals([*TOP_EMAIL_DOMAINS, *anonymised])})")


def is_anonymous_domain(domain: str) -> str:
    return flag(f"contains(lower({domain}), 'anonymous')")


def is_same(left: str, right: str) -> str:
    """Flag exact matches using null-safe equality."""
    return flag(f"{left} <=> {right}")


def ratio(numerator: str, denominator: str) -> str:
    return finite_or_zero(f"try_divide({numerator}, {denominator})")


def total(left: str, right: str) -> str:
    return finite_or_zero(f"({left} + {right})")
