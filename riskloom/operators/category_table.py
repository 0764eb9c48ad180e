"""Lookup tables of fitted per-category values, applied through map literals or joins."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import quote, text
from riskloom.operators.columns import with_sql_columns, join_name
from riskloom.operators.joins import Lookup, attach
from riskloom.operators.rows import (
    CATEGORY_COL,
    COLUMN_NAME_COL,
    keep_value,
    melt_categories,
)
from riskloom.runtime.files import Location

# Map lookups in Spark are linear scans, so larger tables use a join instead.
MAX_INLINED_ROWS = 500

_DESCRIPTION, _ROWS = "categories.json", "rows"

ColumnNamer = Callable[[str, str], str]


@dataclass(frozen=True)
class CategoryTable(ABC):
    """An encoder's fitted values per category of ``columns``, optionally grouped by ``within``.

    ``fitted`` maps the name of each fitted value to its SQL type.
    """

    columns: Sequence[str]
    within: Sequence[str]
    fitted: Mapping[str, str]

    @staticmethod
    def compute(
        df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
    ) -> "CategoryTable":
        """Materialise ``df``, which has one row per ``column_name``, ``within`` and ``category``."""
        keys = [COLUMN_NAME_COL, *within, CATEGORY_COL]
        value_types = {name: dtype for name, dtype in df.dtypes if name not in keys}
        lookup = Lookup.compute(df, keys)
        string_keyed_df = with_sql_columns(
            lookup.table, {key: f"string({quote(key)})" for key in within}
        )
        rows = string_keyed_df.orderBy(*keys).take(MAX_INLINED_ROWS + 1)
        if len(rows) > MAX_INLINED_ROWS:
            return _JoinLookup(columns, within, value_types, lookup)
        entries = {column: {} for column in columns}
        for row in rows:
            entry = entries
            for key in keys:
                entry = entry.setdefault(row[key], {})
            entry.update({name: row[name] for name in value_types})
        return _MapLookup(columns, within, value_types, entries)

    @staticmethod
    def load(folder: Location) -> "CategoryTable":
        """Load the table from ``folder``."""
        metadata = json.loads((folder / _DESCRIPTION).read_text())
        data_dir = folder / _ROWS
        if not data_dir.exists():
            return _MapLookup(**metadata)
        keys = [COLUMN_NAME_COL, *metadata["within"], CATEGORY_COL]
        lookup = Lookup(folder.spark.read.parquet(data_dir.path), keys, data_dir.size())
        return _JoinLookup(**metadata, lookup=lookup)

    @abstractmethod
    def save(self, folder: Location) -> None:
        """Write the table to a new folder."""

    @abstractmethod
    def attach_to(self, df: DataFrame, name: ColumnNamer = join_name) -> DataFrame:
        """Add every fitted value of every column as ``name(column, value)``.

        Values are null where the row's category is null or was not seen during fitting.
        """

    def melted_for(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the ``attach_to`` values in long format, a row per input row and category column."""
        return self._attach_to_melted(
            melt_categories(df, self.columns, [*id_cols, *self.within])
        )

    @abstractmethod
    def _attach_to_melted(self, melted_df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class _MapLookup(CategoryTable):
    """A small table inlined as map literals, replacing a join per column with one projection."""

    entries: Mapping[str, Mapping]

    def save(self, folder: Location) -> None:
        (folder / _DESCRIPTION).create(json.dumps(asdict(self)))

    def attach_to(self, df: DataFrame, name: ColumnNamer = join_name) -> DataFrame:
        lookup_exprs = {
            f"_found_{index}": self._look_up(
                self.entries[column], [*self.within, column]
            )
            for index, column in enumerate(self.columns)
        }
        value_exprs = (
            f"{struct_col}.{quote(value)} AS {quote(name(column, value))}"
            for struct_col, column in zip(lookup_exprs, self.columns)
            for value in self.fitted
        )
        return (
            with_sql_columns(df, lookup_exprs)
            .selectExpr("*", *value_exprs)
            .drop(*lookup_exprs)
        )

    def _attach_to_melted(self, melted_df: DataFrame) -> DataFrame:
        lookup_sql = self._look_up(
            self.entries, [COLUMN_NAME_COL, *self.within, CATEGORY_COL]
        )
        return (
            with_sql_columns(melted_df, {"_found": lookup_sql})
            .select("*", "_found.*")
            .drop("_found")
        )

    def _look_up(self, entries: Mapping, path: Sequence[str]) -> str:
        fields = ", ".join(
            f"{quote(name)}: {dtype}" for name, dtype in self.fitted.items()
        )
        schema = "map<string, " * len(path) + f"struct<{fields}>" + ">" * len(path)
        sql = f"from_json({text(json.dumps(entries))}, {text(schema)})"
        for key in path:
            sql = f"try_element_at({sql}, string({quote(key)}))"
        return sql


@dataclass(frozen=True)
class _JoinLookup(CategoryTable):
    """A lookup table of any size, joined once per column."""

    lookup: Lookup

    def save(self, folder: Location) -> None:
        metadata = {
            "columns": self.columns,
            "within": self.within,
            "fitted": self.fitted,
        }
        (folder / _DESCRIPTION).create(json.dumps(metadata))
        self.lookup.table.write.parquet((folder / _ROWS).path)

    def attach_to(self, df: DataFrame, name: ColumnNamer = join_name) -> DataFrame:
        dtypes = dict(df.dtypes)
        lookups = []
        for column in self.columns:
            lookup_df = keep_value(
                self.lookup.table, COLUMN_NAME_COL, column
            ).selectExpr(
                *map(quote, self.within),
                f"try_cast({CATEGORY_COL} AS {dtypes[column]}) AS {quote(column)}",
                *(
                    f"{quote(value)} AS {quote(name(column, value))}"
                    for value in self.fitted
                ),
            )
            lookups.append(
                Lookup(lookup_df, [*self.within, column], self.lookup.size_bytes)
            )
        return attach(df, *lookups)

    def _attach_to_melted(self, melted_df: DataFrame) -> DataFrame:
        return attach(melted_df, self.lookup)
