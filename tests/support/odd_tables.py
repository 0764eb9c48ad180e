"""Generate edge-case input tables that preserve the sources' non-null and unique ID constraints."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (non-nullable columns, whether duplicate rows are allowed).
_TABLES = {
    "application_train": ({"sk_id_curr", "target"}, False),
    "application_test": ({"sk_id_curr"}, False),
    "bureau": ({"sk_id_bureau", "sk_id_curr"}, False),
    "bureau_balance": ({"sk_id_bureau"}, True),
    "previous_application": ({"sk_id_prev", "sk_id_curr"}, False),
    "pos_cash_balance": ({"sk_id_prev"}, True),
    "installments_payments": ({"sk_id_prev"}, True),
    "credit_card_balance": ({"sk_id_prev"}, True),
    "bureau_csv_lines": ({"line_id", "file_id", "extracted_at", "line_text"}, False),
    "customer": ({"c_custkey"}, False),
    "orders": ({"o_orderkey"}, False),
    "lineitem": ({"l_orderkey"}, True),
}
# Synthetic strings that collide when used as column names or could be interpreted as SQL.
EDGE_CASE_STRINGS = [
    "",
    "nan",
    "NaN",
    "int",
    "a.b",
    "a b",
    "it's",
    "`x`",
    "${env:PWD}",
    "\\",
    "x\r\ny",
]


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables with edge cases in ~1/8 of nullable values and one applicant in both splits."""
    rng = random.Random(7)
    for table_name, (non_null_cols, allow_duplicates) in _TABLES.items():
        schema = pq.read_schema(source_dir / f"{table_name}.parquet")
        rows = read_rows(source_dir, table_name)
        for row in rows:
            for field in schema:
                if field.name not in non_null_cols and rng.random() < 1 / 8:
                    row[field.name] = rng.choice(_get_edge_case_values(field.type))
        if allow_duplicates:
            rows += rng.sample(rows, len(rows) // 10)
        if table_name == "application_test":
            rows[0]["sk_id_curr"] = read_rows(source_dir, "application_train")[0][
                "sk_id_curr"
            ]
        if table_name == "application_train":
            rows[-1]["sk_id_curr"] = -7
        pq.write_table(
            pa.Table.from_pylist(rows, schema), target_dir / f"{table_name}.parquet"
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    """Write empty tables with the source schemas."""
    for table_name in _TABLES:
        empty_table = pq.read_schema(source_dir / f"{table_name}.parquet").empty_table()
        pq.write_table(empty_table, target_dir / f"{table_name}.parquet")


def _get_edge_case_values(data_type: pa.DataType) -> list:
    if pa.types.is_floating(data_type):
        return [None, float("nan"), 0.0, -1.0]
    if pa.types.is_integer(data_type):
        return [None, None, 0, -1]
    if pa.types.is_string(data_type):
        return [None, None, None, *EDGE_CASE_STRINGS]
    return [None]
