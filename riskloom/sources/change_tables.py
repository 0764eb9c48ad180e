"""Versioned Parquet tables with idempotent appends and upserts.

Each change is written as a separate version, so write cost scales with the change, not the table.
Reapplying a committed change ID is a no-op, which makes retries safe.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number

from riskloom.operators.joins import Lookup, matching, not_matching
from riskloom.operators.rows import union_with_tag
from riskloom.runtime.files import Location
from riskloom.sources.sorted_tables import filter_by_keys
from riskloom.sources.versions import Version, VersionStore

# A version labelled with this prefix and a number N supersedes earlier versions from N onwards.
_MERGED_FROM_PREFIX = "merged-from-"
_VERSION, _RECENCY = "_version", "_recency"


@dataclass(frozen=True)
class _ChangeTable:
    root: Location

    def exists(self) -> bool:
        """Return whether any change has been applied."""
        return VersionStore(self.root).latest() is not None

    def has(self, change_id: str) -> bool:
        """Return whether the given change has been applied."""
        return self._version_of(change_id) is not None

    def change(self, change_id: str) -> DataFrame:
        """Read the rows written by an applied change."""
        return self._version_of(change_id).read_parquet()

    def _version_of(self, change_id: str) -> Version | None:
        return VersionStore(self.root).latest(f"change-{change_id}")

    def _write_once(self, df: DataFrame, change_id: str) -> None:
        if not self.has(change_id):
            with VersionStore(self.root).publish(f"change-{change_id}") as version:
                version.write_parquet(df)

    def _live_versions(self) -> list[Version]:
        """Return the versions not superseded by compaction, newest first."""
        live_versions, superseded_from = [], math.inf
        for version in VersionStore(self.root).newest_first():
            if version.number < superseded_from:
                live_versions.append(version)
                superseded_from = _get_oldest_version_number(version)
        if not live_versions:
            raise FileNotFoundError(f"no table is stored in {self.root.path}")
        return live_versions


@dataclass(frozen=True)
class AppendTable(_ChangeTable):
    """An append-only table."""

    def append(self, df: DataFrame, change_id: str) -> None:
        """Append ``df`` unless this change has already been applied."""
        self._write_once(df, change_id)

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        live_versions = self._live_versions()
        reader = self.root.spark.read.schema(live_versions[0].schema())
        return reader.parquet(*(version.data.path for version in live_versions))


@dataclass(frozen=True)
class UpsertTable(_ChangeTable):
    """A merge-on-read table with ``keys`` as its primary key.

    The row with the highest ``newest_by`` is kept, with ties broken by the latest write. Versions
    are sorted by the first key column, so selective reads can skip Parquet pages. The newest
    versions are compacted once there are more than ``max_changes`` live versions.
    """

    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    max_changes: int = 24

    def upsert(self, df: DataFrame, change_id: str) -> None:
        """Upsert ``df``, which must have unique keys, unless this change was already applied."""
        self._write_once(df.sortWithinPartitions(self.keys[0]), change_id)
        if len(self._live_versions()) > self.max_changes:
            self.compact()

    def newest(self, df: DataFrame, tie_break: Sequence[str] = ()) -> DataFrame:
        """Return the latest row per key. Spark deduplicates within each task before shuffling."""
        order = [desc_nulls_last(name) for name in [*self.newest_by, *tie_break]]
        recency_rank = row_number().over(Window.partitionBy(*self.keys).orderBy(*order))
        return (
            df.withColumn(_RECENCY, recency_rank)
            .where(f"{_RECENCY} = 1")
            .drop(_RECENCY)
        )

    def read(self, only: Lookup | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those whose first key is in ``only``."""
        live_versions = self._live_versions()
        if only is not None:
            return self._merge(filter_by_keys(_union_versions(live_versions), only))
        *changes, base = live_versions
        if not changes:
            return base.read_parquet()
        size_bytes = sum(version.data.size() for version in changes)
        changed_keys = Lookup(
            _union_versions(changes).select(*self.keys), self.keys, size_bytes
        )
        if not changed_keys.is_small:
            return self._merge(_union_versions(live_versions))
        changed_df = matching(_union_versions([base]), changed_keys).unionByName(
            _union_versions(changes)
        )
        unchanged_df = not_matching(base.read_parquet(), changed_keys)
        return unchanged_df.unionByName(self._merge(changed_df)).select(
            *base.schema().names
        )

    def compact(self) -> None:
        """Compact the newest versions, stopping at one more than twice their combined size.

        The two newest are always included. Beyond those, a large base version is rewritten only
        once its accumulated changes reach half its size.
        """
        to_compact, size_bytes = [], 0
        for version in self._live_versions():
            if len(to_compact) >= 2 and version.data.size() > 2 * size_bytes:
                break
            to_compact.append(version)
            size_bytes += version.data.size()
        label = f"{_MERGED_FROM_PREFIX}{_get_oldest_version_number(to_compact[-1])}"
        with VersionStore(self.root).publish(label) as version:
            version.write_parquet(
                self._merge(_union_versions(to_compact)).orderBy(self.keys[0])
            )

    def superseded(self) -> list[str]:
        """List the data paths that new readers no longer need, for a retention job to delete."""
        live_versions = self._live_versions()
        versions = VersionStore(self.root).newest_first()
        return [
            version.data.path for version in versions if version not in live_versions
        ]

    def _merge(self, df: DataFrame) -> DataFrame:
        return self.newest(df, tie_break=[_VERSION]).drop(_VERSION)


def _union_versions(versions: Sequence[Version]) -> DataFrame:
    return union_with_tag(
        {version.number: version.read_parquet() for version in versions}, _VERSION
    )


def _get_oldest_version_number(version: Version) -> int:
    is_compacted = version.label.startswith(_MERGED_FROM_PREFIX)
    return (
        int(version.label.removeprefix(_MERGED_FROM_PREFIX))
        if is_compacted
        else version.number
    )
