"""Escape SQL identifiers and literals, and convert SQL expressions to columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote ``name`` as a column identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Build a string literal, hex-encoded so that no quote, escape or ``${variable}`` is parsed."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def literal(value: str | float | None) -> str:
    """Convert ``value`` to a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return text(value)
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL constant for a {type(value).__name__}")


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct with one field for each ``name: expression`` pair."""
    return (
        "struct("
        + ", ".join(f"{sql} AS {quote(name)}" for name, sql in fields.items())
        + ")"
    )


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Return one aliased column for each ``name: expression`` pair."""
    return [expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]
