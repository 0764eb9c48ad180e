"""Strict parsing of CSV text.

Spark's CSV reader trims, coerces and repairs input. These expressions do not, so malformed values
are reported instead of being silently changed.
"""

from collections.abc import Sequence

from riskloom.functions.sql import text

# Strings that represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# A field is either fully quoted with inner quotes doubled, or has no quotes. Possessive
# quantifiers prevent backtracking and stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNQUOTE = """
    field -> if(startswith(field, '"'), replace(substr(field, 2, len(field) - 2), '""', '"'), field)
"""
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf)\z"
_NUMBER_FORMATS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}


def split_fields(line: str) -> str:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all({line} || ',', {text(f'({_FIELD}),')}, 1)"
    return (
        f"CASE WHEN NOT contains({line}, '\"') THEN split({line}, ',', -1)"
        f" WHEN {line} RLIKE {text(_RECORD)} THEN transform({raw_fields}, {_UNQUOTE}) END"
    )


def missing_to_null(value: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Replace values that match any of ``null_markers`` with null."""
    if not null_markers:
        return value
    return f"if({value} IN ({', '.join(map(text, null_markers))}), NULL, {value})"


def parse_as(value: str, data_type: str) -> str:
    """Cast ``value`` to ``data_type``, returning null if it is malformed or out of range."""
    cast_expr = f"try_cast({value} AS {data_type})"
    if data_type not in _NUMBER_FORMATS:
        return cast_expr
    return f"if({value} RLIKE {text(_NUMBER_FORMATS[data_type])}, {cast_expr}, NULL)"


def infer_narrowest_type(value: str) -> str:
    """Build an aggregate that infers the narrowest SQL type for the string column ``value``.

    Missing values must already be null. The result is bigint if all values are non-null integers,
    otherwise double if all non-null values are numeric, otherwise string.
    """
    all_integers = f"bool_and({parse_as(value, 'bigint')} IS NOT NULL)"
    any_non_numeric = f"bool_or({value} NOT RLIKE {text(_DECIMAL)})"
    return f"CASE WHEN {all_integers} THEN 'bigint' WHEN {any_non_numeric} THEN 'string' ELSE 'double' END"
