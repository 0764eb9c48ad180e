"""Skew-aware joins against lookup tables.

Small lookups are broadcast to avoid a shuffle. Large lookups use a shuffle join in which the left
side's skewed keys, including null, are salted.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from riskloom.functions.sql import quote
from riskloom.operators.sizes import parse_byte_size, measure_memory_bytes
from riskloom.runtime.scratch import materialise_with_size

# A lookup is broadcast only if its measured Parquet size is within this session threshold.
# A 1 MiB minimum applies even if the setting is disabled, usually due to unreliable size estimates.
BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
ALWAYS_BROADCAST_BYTES = 1024 * 1024
# Maximum in-memory size, as a multiple of that threshold. Nulls and repeated strings can expand
# far more than this when decoded.
MAX_EXPANSION_FACTOR = 16
# Keys with more rows than this are salted across multiple tasks in a shuffle join.
HEAVY_KEY_ROWS = 50_000
# Keys outside the 1,000 most frequent each hold under 0.1% of the rows and are not salted.
MAX_SALTED_KEYS = 1000

_SALT_COL = "_salt"


@dataclass(frozen=True)
class Lookup:
    """A materialised table with one row per key and an upper bound on its size."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def compute(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialise ``df`` in the shared scratch folder and record its size."""
        materialised_df, size_bytes = materialise_with_size(df)
        return cls(materialised_df, tuple(keys), size_bytes)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        configured_bytes = parse_byte_size(
            self.table.sparkSession.conf.get(BROADCAST_THRESHOLD_CONF)
        )
        threshold = max(configured_bytes, ALWAYS_BROADCAST_BYTES)
        return (
            self.size_bytes <= threshold
            and self._memory_bytes <= MAX_EXPANSION_FACTOR * threshold
        )

    @cached_property
    def _memory_bytes(self) -> int:
        return measure_memory_bytes(self.table)


def attach(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup to ``rows``. The added columns are null for null or unmatched keys."""
    joined_df, columns = rows, list(rows.columns)
    for lookup in lookups:
        joined_df = _join(joined_df, lookup, "left", weigh_keys_in=rows)
        columns += [name for name in lookup.table.columns if name not in lookup.keys]
    return joined_df.selectExpr(*map(quote, columns))


def matching(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows whose key is in ``lookup`` (left semi join)."""
    return _join(rows, lookup, "left_semi", weigh_keys_in=rows)


def not_matching(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows whose key is null or not in ``lookup`` (left anti join)."""
    return _join(rows, lookup, "left_anti", weigh_keys_in=rows)


def left_join_all(
    dfs: Sequence[DataFrame], keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Left-join the remaining DataFrames to the first. Each must have one row per key.

    The result contains ``columns`` (all by default). The joins use the same keys, so the left side
    is shuffled at most once. Each input is packed into one struct, which is copied as a block of
    bytes; copying hundreds of separate columns would cost several times more than the joins.
    """
    column_sources = [
        (name, index) for index, df in enumerate(dfs) for name in df.columns
    ]
    name_counts = Counter(
        name.lower() for name, _ in column_sources if name not in keys
    )
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"repeated feature names: {', '.join(duplicates)}")
    source_index = dict(column_sources)
    columns = list(source_index) if columns is None else columns

    packed_dfs = []
    for index, df in enumerate(dfs):
        fields = [
            quote(name)
            for name in columns
            if name not in keys and source_index[name] == index
        ]
        packed_dfs.append(
            df.selectExpr(*map(quote, keys), f"struct({', '.join(fields)}) AS _{index}")
        )
    joined_df, *right_dfs = packed_dfs
    for right_df in right_dfs:
        # Never broadcast: sparse features are many times larger in memory than on disk.
        joined_df = joined_df.join(right_df.hint("merge"), list(keys), "left")
    return joined_df.selectExpr(
        *(
            quote(name) if name in keys else f"_{source_index[name]}.{quote(name)}"
            for name in columns
        )
    )


def _join(
    rows: DataFrame, lookup: Lookup, how: str, weigh_keys_in: DataFrame
) -> DataFrame:
    if lookup.is_small:
        return rows.join(broadcast(lookup.table), list(lookup.keys), how)
    salt_count = _build_salt_count_expr(weigh_keys_in, lookup.keys)
    # Salting by input partition ID also spreads duplicate rows and is stable across task retries.
    salted_df = rows.withColumn(_SALT_COL, spark_partition_id() % salt_count)
    replicated_df = lookup.table.withColumn(
        _SALT_COL, explode(sequence(lit(0), salt_count - 1))
    )
    # Force a sort-merge join, or Spark might still broadcast the lookup based on its file size.
    return salted_df.join(
        replicated_df.hint("merge"), [*lookup.keys, _SALT_COL], how
    ).drop(_SALT_COL)


def _build_salt_count_expr(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build an expression over the key columns that gives each key's number of salt buckets."""
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    skewed_keys = (
        rows.groupBy(key_hash)
        .count()
        .where(col("count") > HEAVY_KEY_ROWS)
        .orderBy(desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    if not skewed_keys:
        return lit(1)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return when(
        key_hash.isin([key for key, _ in skewed_keys]), 4 * num_partitions
    ).otherwise(1)
