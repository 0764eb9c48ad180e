"""SQL aggregate expressions for the supported summary statistics."""

from riskloom.functions.scalar import number

# Every statistic skips nulls except size, which counts rows. Infinite inputs can produce NaN,
# which is converted to null.
_TEMPLATES = {
    "min": "double(min({value}))",
    "max": "double(max({value}))",
    "mean": number("avg(double({value}))"),
    "sum": number("coalesce(sum(double({value})), 0D)"),
    "var": number("var_samp({value})"),
    "std": number("sqrt(var_samp({value}))"),
    "median": number("median(double({value}))"),
    "size": "count({row})",
    "count": "count({value})",
    "nunique": "count(DISTINCT {value})",
    # Relative rank error is at most 0.01%.
    "approx_median": "percentile_approx(double({value}), 0.5, 10000)",
    # About 0.8% standard error. The HLL sketch stays sparse for low-cardinality groups, whereas
    # approx_count_distinct would allocate all its registers for every group.
    "approx_nunique": (
        "hll_sketch_estimate(hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), 14))"
    ),
}
_ZERO_DEFAULT_STATISTICS = frozenset(
    {"sum", "size", "count", "nunique", "approx_nunique"}
)

STATISTICS = frozenset(_TEMPLATES)


def null_unless(value: str, condition: str | None) -> str:
    """Return ``value``, masked to null on rows that do not match the optional ``condition``."""
    return value if condition is None else f"if({condition}, {value}, NULL)"


def mean_of_non_nullable(value: str) -> str:
    """Average a non-nullable ``value``. All such means in a group share a single row count."""
    return number(f"sum(double({value})) / count(1)")


def aggregate(statistic: str, value: str, where: str | None = None) -> str:
    """Compute ``statistic`` of ``value``, which must be NaN-free, over rows matching ``where``.

    Groups with no matching rows return null, even for sums and counts. If the matching values
    are all null, their sum and count are 0.
    """
    row_marker = null_unless("1", where)
    sql = _TEMPLATES[statistic].format(value=null_unless(value, where), row=row_marker)
    if where is not None and statistic in _ZERO_DEFAULT_STATISTICS:
        return null_unless(sql, f"count({row_marker}) > 0")
    return sql
