"""Parquet tables sorted by a key, so that a few keys can be read without a full scan."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket

from riskloom.operators.joins import Lookup, matching
from riskloom.runtime.files import Location
from riskloom.sources.versions import VersionStore

# Above this many keys, push down range predicates that cover the keys instead of an IN list.
_MAX_LISTED_KEYS = 200
_MAX_RANGES = 64


def get_or_build_sorted_table(
    target: Location, key: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``target``, first writing ``build()`` sorted by ``key`` if it is absent."""
    version = VersionStore(target).latest()
    if version is None:
        with VersionStore(target).publish() as version:
            version.write_parquet(build().orderBy(key))
    return version.read_parquet()


def filter_by_keys(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Filter like ``matching``, pushing down a key predicate so that Parquet can skip pages."""
    key = col(lookup.keys[0])
    key_values = [
        value for (value,) in lookup.table.select(key).take(_MAX_LISTED_KEYS + 1)
    ]
    if len(key_values) <= _MAX_LISTED_KEYS:
        return matching(df.where(key.isin(key_values)), lookup)
    min_max_exprs = F.min(key), F.max(key)
    min_key, max_key = lookup.table.agg(*min_max_exprs).first()
    ranges = [(min_key, max_key)]
    if isinstance(min_key, int):
        bucket = width_bucket(key, lit(min_key), lit(max_key), _MAX_RANGES - 1)
        ranges = [
            bounds
            for _, *bounds in lookup.table.groupBy(bucket).agg(*min_max_exprs).collect()
        ]
    return matching(
        df.where(reduce(or_, (key.between(*bounds) for bounds in ranges))), lookup
    )
