"""Scalar expressions that treat NaN as missing and never raise, regardless of ANSI mode."""

from typing import Literal

from riskloom.functions.sql import literal

# ln(abs(x)) is above -745 for any nonzero double, so adding this offset keeps it positive.
_LOG_OFFSET = 1000


def number(value: str) -> str:
    """Cast ``value`` to double, replacing NaN with null."""
    return f"nanvl(double({value}), NULL)"


def finite(value: str) -> str:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def sentinel_to_null(value: str, sentinel: str | float) -> str:
    """Replace ``sentinel``, a source's placeholder for "unknown", with null."""
    return f"nullif({value}, {literal(sentinel)})"


def ratio(
    numerator: str, denominator: str, on_zero: Literal["inf", "null"] = "inf"
) -> str:
    """Safely divide ``numerator`` by ``denominator``.

    Dividing a nonzero value by zero returns infinity with the numerator's sign, or null if
    ``on_zero="null"``. 0 / 0 and all other undefined quotients return null.
    """
    if on_zero not in ("inf", "null"):
        raise ValueError(f"on_zero must be 'inf' or 'null', not {on_zero!r}")
    quotient = f"try_divide(double({numerator}), double({denominator}))"
    if on_zero == "null":
        return number(quotient)
    return number(f"if(({denominator}) = 0, ({numerator}) * double('inf'), {quotient})")


def difference(left: str, right: str) -> str:
    """Return ``left - right``, or null if the result is undefined."""
    return number(f"double({left}) - ({right})")


def positive_part(value: str) -> str:
    """Clip ``value`` to a minimum of 0, treating missing values as 0."""
    return f"greatest({number(value)}, 0D)"


def equals(value: str, constant: str | float | None) -> str:
    """Compare ``value`` to ``constant`` using null-safe equality."""
    return f"({value} <=> {literal(constant)})"


def indicator(value: str, constant: str | float | None) -> str:
    """Return 1 where ``value`` equals ``constant`` (null-safe), otherwise 0."""
    return f"int{equals(value, constant)}"


def log_bucket(value: str, resolution: int) -> str:
    """Assign ``value`` to a log-scale bucket with a relative width of ``1 / resolution``.

    Buckets are monotonic in the value and independent of the data's range, so outliers do not
    affect their width. Zero, +inf and -inf each get their own bucket.
    """
    magnitude = f"rint((ln(abs({value})) + {_LOG_OFFSET}) * {resolution})"
    return f"if({value} = 0, 0D, signum({value}) * {magnitude})"
