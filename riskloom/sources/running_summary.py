"""Incrementally update stored aggregates without rescanning earlier rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.functions.scalar import finite, number
from riskloom.functions.sql import to_aliased_columns, quote
from riskloom.operators.columns import join_name, nan_to_null
from riskloom.operators.joins import Lookup
from riskloom.operators.rows import union_by_name
from riskloom.operators.summaries import Measures
from riskloom.runtime.files import Location
from riskloom.sources.change_tables import UpsertTable

DELIVERIES = "deliveries"
LAST_DELIVERY = "last_delivery"


class _RunningTotal(NamedTuple):
    """SQL templates to compute a total for one batch and to merge it with the stored total."""

    of_rows: str | None
    merged: str


# Chan, Golub and LeVeque's pairwise update avoids the catastrophic cancellation of raw squares.
_MEAN = "try_divide({sum}, {count})"
_PAIR_WEIGHT = "try_divide(double(min({count})) * max({count}), sum({count}))"
_BETWEEN_SUM_OF_SQUARES = (
    f"coalesce(pow(max({_MEAN}) - min({_MEAN}), 2) * {_PAIR_WEIGHT}, 0)"
)

_TOTALS = {
    "rows": _RunningTotal("count(1)", "sum({rows})"),
    "count": _RunningTotal("count({value})", "sum({count})"),
    "sum": _RunningTotal("coalesce(sum(double({value})), 0D)", "sum({sum})"),
    "min": _RunningTotal("double(min({value}))", "min({min})"),
    "max": _RunningTotal("double(max({value}))", "max({max})"),
    "squares": _RunningTotal(
        "coalesce(var_pop({value}) * count({value}), 0D)",
        "sum({squares}) + " + _BETWEEN_SUM_OF_SQUARES,
    ),
    # A batch's increment depends on the values already seen; see _count_first_seen.
    "distinct": _RunningTotal(None, "coalesce(sum({distinct}), 0)"),
}

# Map each statistic to its required totals and the SQL template that derives it from them.
_VARIANCE = "if({count} > 1, try_divide({squares}, {count} - 1), NULL)"
_STATISTICS = {
    "size": (["rows"], "{rows}"),
    "count": (["count"], "{count}"),
    "nunique": (["distinct"], "{distinct}"),
    "min": (["min"], "{min}"),
    "max": (["max"], "{max}"),
    "sum": (["sum"], number("{sum}")),
    "mean": (["sum", "count"], number(_MEAN)),
    "var": (["squares", "sum", "count"], finite(_VARIANCE)),
    "std": (["squares", "sum", "count"], finite(f"sqrt({_VARIANCE})")),
}


class RunningSummary:
    """An incremental equivalent of ``summarise`` over all batches, stored under ``root``.

    Each key has a fixed set of running totals. Each batch is aggregated and merged with the
    stored totals for the keys it contains, and only those keys are written.
    """

    def __init__(self, root: Location, key: str, measures: Measures) -> None:
        unsupported = {output.statistic for output in measures.outputs()} - set(
            _STATISTICS
        )
        if unsupported or measures.where:
            raise ValueError(
                f"a running summary has no segments and only {sorted(_STATISTICS)}"
            )
        self._root = root
        self._key = key
        self._measures = measures
        self._table = UpsertTable(root / "totals", [key])
        self._totals = {
            _total_column_name(column, total): (column, _TOTALS[total])
            for _, column, statistic in measures.outputs()
            for total in _STATISTICS[statistic][0]
        }

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge a batch into the totals. Idempotent, even when retried after a partial failure."""
        if self._table.has(batch_id):
            return
        valid_df = nan_to_null(batch_df).where(col(self._key).isNotNull())
        batch_totals = Lookup.compute(self._reduce(valid_df), [self._key])
        parts = [batch_totals.table]
        for _, column, statistic in self._measures.outputs():
            if statistic == "nunique":
                parts.append(
                    self._count_first_seen(valid_df, column, batch_totals, batch_id)
                )
        if self._table.exists():
            parts.append(self._table.read(only=batch_totals))
        merged_df = self._merge(union_by_name(parts))
        self._table.upsert(merged_df.withColumn(LAST_DELIVERY, lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the batch count, latest batch ID and summary statistics for each key."""
        columns = {
            name: _render_template(_STATISTICS[statistic][1], column)
            for name, column, statistic in self._measures.outputs()
        }
        return self._table.read().select(
            self._key, DELIVERIES, LAST_DELIVERY, *to_aliased_columns(columns)
        )

    def _reduce(self, df: DataFrame) -> DataFrame:
        aggregates = {
            name: _render_template(total.of_rows, column)
            for name, (column, total) in self._totals.items()
            if total.of_rows
        }
        return df.groupBy(self._key).agg(
            *to_aliased_columns({DELIVERIES: "1L", **aggregates})
        )

    def _merge(self, parts: DataFrame) -> DataFrame:
        aggregates = {DELIVERIES: f"sum({DELIVERIES})"}
        for name, (column, total) in self._totals.items():
            aggregates[name] = _render_template(total.merged, column)
        return parts.groupBy(self._key).agg(*to_aliased_columns(aggregates))

    def _count_first_seen(
        self, df: DataFrame, column: str, batch_keys: Lookup, batch_id: str
    ) -> DataFrame:
        """Store one row per previously unseen (key, value) pair and return their count per key."""
        seen_table = UpsertTable(self._root / f"seen_{column}", [self._key, column])
        values_df = df.select(*seen_table.keys).dropna().distinct()
        if seen_table.exists():
            values_df = values_df.join(
                seen_table.read(only=batch_keys), list(seen_table.keys), "left_anti"
            )
        seen_table.upsert(values_df, batch_id)
        count = F.count("*").alias(_total_column_name(column, "distinct"))
        return seen_table.change(batch_id).groupBy(self._key).agg(count)


def _total_column_name(column: str | None, total: str) -> str:
    return join_name("total", column or "", total)


def _render_template(template: str, column: str | None) -> str:
    """Replace ``{value}`` with ``column`` and each total's placeholder with its column name."""
    total_columns = {
        total: quote(_total_column_name(column, total)) for total in _TOTALS
    }
    return template.format(value=quote(column or ""), **total_columns)
