"""Load input tables by name from Parquet or from CSV with a header row."""

import uuid
from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline
from pyspark.sql.types import StructType

from riskloom.functions.parsing import (
    NULL_MARKERS,
    missing_to_null,
    infer_narrowest_type,
)
from riskloom.functions.sql import to_aliased_columns, quote, text
from riskloom.operators.columns import with_sql_columns
from riskloom.operators.rows import top_k_rows
from riskloom.runtime.concurrency import map_concurrently
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import materialise
from riskloom.sources.csv_records import (
    RECORD_COL,
    has_one_record_per_line,
    assemble_multiline_records,
    needs_splitting,
)
from riskloom.sources.versions import VersionStore


class Tables(dict[str, DataFrame]):
    """The tables in one folder, each loaded lazily on first access.

    A name resolves to ``{name}.parquet``, the latest version under ``{name}``, or ``{name}.csv``.
    CSV is read with the DDL in ``schemas`` and parsed only once. ``max_rows`` limits every table
    for a trial run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str] | None = None,
        *,
        max_rows: int | None = None,
    ) -> None:
        super().__init__()
        self.spark = spark
        self._folder = Location(spark, folder)
        self._schemas = schemas or {}
        self._max_rows = max_rows
        self._opening: dict[str, Lock] = {}

    def __missing__(self, name: str) -> DataFrame:
        with self._opening.setdefault(name, Lock()):
            return (
                self[name] if name in self else self.setdefault(name, self._open(name))
            )

    def several(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Load the named tables concurrently, as listing and inspecting each runs a Spark job."""
        return dict(
            zip(
                names,
                map_concurrently(self.spark, self.__getitem__, names),
                strict=True,
            )
        )

    def _open(self, name: str) -> DataFrame:
        parquet = self._folder / f"{name}.parquet"
        if parquet.exists():
            df = self.spark.read.parquet(parquet.path)
        elif version := VersionStore(self._folder / name).latest():
            df = version.read_parquet()
        else:
            file = find_csv_file(self._folder, name)
            schema = self._schemas.get(name)
            return materialise(
                read_csv(self.spark, file.path, schema, max_rows=self._max_rows)
            )
        if self._max_rows is None:
            return df
        return materialise(top_k_rows(df, df.columns, self._max_rows))


def find_csv_file(folder: Location, name: str) -> Location:
    """Find ``{name}.csv`` in ``folder``, ignoring the case of the file name."""
    for entry in folder.names():
        if entry.lower() == f"{name}.csv":
            return folder / entry
    raise FileNotFoundError(f"no {name}.parquet or {name}.csv in {folder.path}")


def parse_column_types(schema: str) -> dict[str, str]:
    """Return the SQL type of each column in the DDL ``schema``."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    missing_text: Sequence[str] = NULL_MARKERS,
    max_rows: int | None = None,
) -> DataFrame:
    """Read a CSV with a header row, up to ``max_rows`` records, and lower-case its column names.

    Columns are matched to ``schema`` by name, and a value that cannot be cast fails the job. The
    types of other columns are inferred from all their values. Empty fields and null markers become
    null. In a declared string column, only the markers in ``missing_text`` apply.

    A large file is split across tasks, even if quoted fields contain line breaks. A single task
    reads the whole file only when stray quotes make the record boundaries ambiguous.
    """
    column_types = parse_column_types(schema) if schema else {}
    # The random nullValue never matches, so ``missing_text`` decides if a quoted "" becomes null.
    dialect = {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "nullValue": uuid.uuid4().hex,
    }
    reader = spark.read.options(header=True, **dialect)
    raw_df = reader.csv(path, multiLine=True)
    if max_rows is not None:
        raw_df = raw_df.limit(max_rows)
    elif all(
        column_types.get(name.lower(), "string") != "string" for name in raw_df.columns
    ):
        raw_df = reader.csv(path, raw_df.schema, multiLine=False)
    elif needs_splitting(spark, path):
        if has_one_record_per_line(spark, path):
            raw_df = reader.csv(path, raw_df.schema, multiLine=False)
        elif (records := assemble_multiline_records(spark, path)) is not None:
            raw_df = records.select(
                inline(array(from_csv(RECORD_COL, raw_df.schema.toDDL(), dialect)))
            )

    def normalise_nulls(name: str) -> str:
        is_string = column_types.get(name.lower()) == "string"
        return missing_to_null(quote(name), missing_text if is_string else NULL_MARKERS)

    cleaned_df = raw_df.select(
        *to_aliased_columns(
            {name.lower(): normalise_nulls(name) for name in raw_df.columns}
        )
    )
    inference_exprs = {
        name: infer_narrowest_type(quote(name))
        for name in cleaned_df.columns
        if name not in column_types
    }
    if inference_exprs:
        cleaned_df = materialise(cleaned_df)
        column_types |= (
            cleaned_df.agg(*to_aliased_columns(inference_exprs)).first().asDict()
        )
    return with_sql_columns(
        cleaned_df,
        {name: _cast_or_fail(name, column_types[name]) for name in cleaned_df.columns},
    )


def _cast_or_fail(name: str, data_type: str) -> str:
    column = quote(name)
    error_expr = (
        f"raise_error({text(f'{name} is not a valid {data_type}: ')} || {column})"
    )
    return f"if({column} IS NULL, NULL, coalesce(try_cast({column} AS {data_type}), {error_expr}))"
