"""Pass a caller's columns through an operator without column name collisions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from riskloom.functions.sql import quote

ROW = "row"
TEXT_HASH = "text_hash"


def wrap_row(frame: DataFrame, **fields: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add the operator's ``fields`` at the top level."""
    aliased = (column.alias(name) for name, column in fields.items())
    return frame.select(struct("*").alias(ROW), *aliased)


def unwrap_row(frame: DataFrame, *added: str) -> DataFrame:
    """Undo ``wrap_row``, keeping the ``added`` columns, which replace any with the same name."""
    nested = {
        name.lower(): col(ROW)[name].alias(name)
        for name in frame.schema[ROW].dataType.names
    }
    return frame.select(
        *(nested | {name.lower(): col(quote(name)) for name in added}).values()
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit("")).alias(name)


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids but different text."""
    return xxhash64(text_or_empty()).alias(TEXT_HASH)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is many times faster and gives the same result for ASCII-only text.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def select_rows_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Select one document per ``(doc_id, text_hash)`` in ``selected_keys``, using one shuffle."""
    # Wrapping the join key in an array makes the join null-safe.
    wrapped = wrap_row(docs, key=array(doc_id(), text_hash()))
    join_keys = selected_keys.select(array("doc_id", TEXT_HASH).alias("key"))
    return unwrap_row(wrapped.dropDuplicates(["key"]).join(join_keys, "key"))
