"""Named feature groups that are built once, stored as Parquet and joined on demand."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.operators.columns import affix_columns, move_keys_first
from riskloom.operators.joins import left_join_all
from riskloom.operators.rows import keep_value, union_with_tag, union_by_name
from riskloom.runtime.compilation import compilable_stages
from riskloom.runtime.concurrency import map_concurrently
from riskloom.runtime.files import Location
from riskloom.sources.bucketing import read_bucketed, write_bucketed
from riskloom.sources.versions import COMPLETE_MARKER, Version, VersionStore

logger = logging.getLogger(__name__)

SPLIT, TRAIN, TEST = "split", "train", "test"
DATASET_SPLITS = (TRAIN, TEST)
BUILT, SKIPPED = "built", "skipped"

# A bucketed version is labelled with this prefix followed by its bucket count.
_BUCKETS_PREFIX = "buckets-"


@dataclass(frozen=True)
class FeatureGroup:
    """Definition of a feature table with one row per ``key``, computed from the input tables.

    Features are stored as ``{prefix}_{name}_{suffix}``; the key and ``label`` keep their names.
    If ``halves`` is set, the group has a train/test ``split`` column and one row per split and key.
    ``settings`` are stored with each build, and reusing one with different settings logs a warning.
    """

    name: str
    key: str
    build: Callable[[Mapping[str, DataFrame]], DataFrame]
    prefix: str = ""
    suffix: str = ""
    halves: bool = False
    label: str | None = None
    settings: Mapping[str, Any] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        """The primary key columns."""
        return [SPLIT, self.key] if self.halves else [self.key]


class FeatureStore:
    """Feature groups computed from ``tables`` and stored under ``root``.

    Stored groups are not rebuilt when their inputs change; use ``force`` to rebuild them. Groups
    built with the same number of ``buckets`` are joined without a shuffle. ``buckets`` may be a
    callable, which is evaluated only when a group needs to be built.
    """

    def __init__(
        self,
        root: Location,
        tables: Mapping[str, DataFrame],
        groups: Iterable[FeatureGroup],
        buckets: int | Callable[[], int] | None = None,
    ) -> None:
        self._root = root
        self._tables = tables
        self._buckets = buckets
        self._groups: dict[str, FeatureGroup] = {}
        for group in groups:
            if self._groups.setdefault(group.name, group) is not group:
                raise ValueError(f"two feature groups are named {group.name!r}")

    def build(
        self, names: Sequence[str] | None = None, force: bool = False
    ) -> dict[str, str]:
        """Build the named groups (default: all) concurrently; map each to "built" or "skipped"."""
        requested_names = self._groups if names is None else dict.fromkeys(names)
        groups = [self._group(name) for name in requested_names]
        pending = [
            group for group in groups if force or not self.versions(group.name).latest()
        ]
        if pending:
            buckets = self._buckets() if callable(self._buckets) else self._buckets
            map_concurrently(
                self._root.spark, lambda group: self._write(group, buckets), pending
            )
        for group in groups:
            if group.settings:
                self._latest(group.name).warn_unless_made_with(group.settings)
        return {group.name: BUILT if group in pending else SKIPPED for group in groups}

    def load(self, name: str, split: str | None = None) -> DataFrame:
        """Load a stored group or one of its splits. The label is dropped for the test split."""
        return self._read(name, split).drop(*self._hidden_labels([name], split))

    def matrix(
        self,
        names: Sequence[str],
        split: str | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Left-join the named groups onto the first, building any that are missing.

        ``split`` and ``columns`` restrict the result to one split and a subset of features.
        """
        base_group = self._group(names[0])
        if any(self._group(name).keys != base_group.keys for name in names):
            raise ValueError(f"the groups {', '.join(names)} do not share one key")
        self.build(names)
        if split is not None:
            return self._join_half(names, split, columns).drop(
                *self._hidden_labels(names, split)
            )
        if base_group.halves and _get_bucket_count(self._latest(base_group.name)):
            return union_by_name(
                self._join_half(names, split_name, columns)
                for split_name in DATASET_SPLITS
            )
        return left_join_all(
            [self._read(name) for name in names], base_group.keys, columns
        )

    def buckets(self, name: str) -> int | None:
        """Return a stored group's bucket count, or None if it is not bucketed."""
        return _get_bucket_count(self._latest(name))

    def versions(self, name: str) -> VersionStore:
        """Return a group's version store. A train/test build needs both splits to be complete."""
        if not self._group(name).halves:
            return VersionStore(self._root / name)
        return VersionStore(
            self._root / name,
            [f"data/{SPLIT}={split}/{COMPLETE_MARKER}" for split in DATASET_SPLITS],
        )

    def _group(self, name: str) -> FeatureGroup:
        if name not in self._groups:
            raise ValueError(
                f"unknown feature group {name!r}; known: {', '.join(self._groups)}"
            )
        return self._groups[name]

    def _latest(self, name: str) -> Version:
        return self.versions(name).current(f"feature group {name!r}")

    def _hidden_labels(self, names: Sequence[str], split: str | None) -> list[str]:
        labels = (self._group(name).label for name in names)
        return [label for label in labels if label and split == TEST]

    def _join_half(
        self, names: Sequence[str], split: str, columns: Sequence[str] | None
    ) -> DataFrame:
        """Join one split of the groups on the bucketing key, which is unique within a split."""
        base_df, *other_dfs = (self._read(name, split) for name in names)
        dfs = [base_df, *(df.drop(SPLIT) for df in other_dfs)]
        return left_join_all(dfs, [self._group(names[0]).key], columns)

    def _read(self, name: str, split: str | None = None) -> DataFrame:
        group = self._group(name)
        version = self._latest(name)
        buckets = _get_bucket_count(version)
        if buckets is None:
            features_df = move_keys_first(version.read_parquet(), group.keys)
            return (
                features_df if split is None else keep_value(features_df, SPLIT, split)
            )
        if not group.halves:
            return read_bucketed(version.data, version.schema(), group.key, buckets)
        schema = StructType(
            [column for column in version.schema() if column.name != SPLIT]
        )
        split_dfs = {
            split_name: read_bucketed(
                version.data / f"{SPLIT}={split_name}", schema, group.key, buckets
            )
            for split_name in ([split] if split else DATASET_SPLITS)
        }
        return union_with_tag(split_dfs, SPLIT)

    def _write(self, group: FeatureGroup, buckets: int | None) -> None:
        features_df = affix_columns(
            group.build(self._tables),
            group.prefix,
            group.suffix,
            [*group.keys, group.label],
        )
        partition_by = [SPLIT] if group.halves else []
        label = f"{_BUCKETS_PREFIX}{buckets}" if buckets else ""
        versions = self.versions(group.name)
        with versions.publish(label) as version, compilable_stages(
            features_df.sparkSession
        ):
            version.write_settings(group.settings)
            if buckets:
                version.write_schema(features_df.schema)
                write_bucketed(
                    features_df, version.data, group.key, buckets, partition_by
                )
            else:
                version.write_parquet(features_df, partition_by)
        logger.info("stored feature group %s in %s", group.name, version.folder.path)


def _get_bucket_count(version: Version) -> int | None:
    return int(version.label.removeprefix(_BUCKETS_PREFIX)) if version.label else None
