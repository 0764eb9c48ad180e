"""Row-wise statistics across columns. Nulls are skipped; inputs must not contain NaN.

The moment functions take the row's count and mean as arguments so that callers can compute them
once, as ``operators.row_statistics`` does.
"""

from collections.abc import Sequence

from riskloom.functions.scalar import number
from riskloom.functions.sql import literal


def row_count(values: Sequence[str]) -> str:
    """Count the non-null values."""
    return "(" + " + ".join(f"int({value} IS NOT NULL)" for value in values) + ")"


def row_sum(values: Sequence[str]) -> str:
    """Return the sum, or 0 if all values are null. Integers are summed as bigint."""
    return "(" + " + ".join(f"coalesce({value}, 0L)" for value in values) + ")"


def row_mean(values: Sequence[str]) -> str:
    """Return the mean, or null if all values are null."""
    return number(f"try_divide(double({row_sum(values)}), {row_count(values)})")


def row_product(values: Sequence[str], shift: float = 0.0) -> str:
    """Add ``shift`` to each value and return the product, or null if any value is null."""
    return number(
        " * ".join(f"({value} + {literal(float(shift))})" for value in values)
    )


def row_std(values: Sequence[str], count: str, mean: str) -> str:
    """Return the sample standard deviation, or null for fewer than two values."""
    variance = f"try_divide({_central_moment_sum(values, mean, 2)}, {count} - 1)"
    return number(f"if({count} < 2 OR {mean} IS NULL, NULL, sqrt({variance}))")


def row_kurtosis(values: Sequence[str], count: str, mean: str) -> str:
    """Return bias-corrected excess kurtosis: null for fewer than four values, 0 if all equal."""
    if len(values) < 4:
        return "double(NULL)"
    n = f"double({count})"
    values_sql = ", ".join(values)
    moment_ratio = f"try_divide({_central_moment_sum(values, mean, 4)}, pow({_central_moment_sum(values, mean, 2)}, 2))"
    numerator = f"({n} - 1) * ({n} * ({n} + 1) * {moment_ratio} - 3 * ({n} - 1))"
    return number(
        f"CASE WHEN {count} < 4 THEN NULL"
        f" WHEN least({values_sql}) = greatest({values_sql}) THEN 0"
        f" ELSE try_divide({numerator}, ({n} - 2) * ({n} - 3)) END"
    )


def _central_moment_sum(values: Sequence[str], mean: str, power: int) -> str:
    """Sum the deviations from the mean, each raised to ``power``."""
    return row_sum([" * ".join([f"({value} - {mean})"] * power) for value in values])
