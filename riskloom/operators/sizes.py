"""Measure a table's in-memory size, which can be a thousand times its size on disk."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from riskloom.functions.sql import quote

# Every value, including null, occupies one word. Strings and nested types add variable-length data.
_WORD_BYTES = 8


def measure_memory_bytes(df: DataFrame) -> int:
    """Return the decoded size of all rows in bytes, measured in one pass."""
    row_size_sql = _variable_size_sql("row", df.schema)
    return (
        df.selectExpr("struct(*) AS row")
        .selectExpr(f"coalesce(sum({row_size_sql}), 0)")
        .first()[0]
    )


def parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as "10MB" or "-1", into bytes."""
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) * 1024 ** ["", *"kmgtp"].index(unit)


def _variable_size_sql(expr: str, data_type: DataType) -> str | None:
    """Return SQL for the size of the variable-length data in ``expr``, or None if fixed-width."""
    match data_type:
        case StringType() | BinaryType():
            return f"coalesce(octet_length({expr}), 0)"
        case StructType():
            field_sizes = (
                _variable_size_sql(f"{expr}.{quote(field.name)}", field.dataType)
                for field in data_type
            )
            return " + ".join(
                [f"{_WORD_BYTES * len(data_type)}L", *filter(None, field_sizes)]
            )
        case ArrayType():
            item_size = f"{_WORD_BYTES} + {_variable_size_sql('item', data_type.elementType) or 0}"
            return f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _variable_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    return None
