"""Versioned outputs: each write adds a version and never deletes or overwrites an existing one.

A version becomes visible once its completion markers exist. An interrupted job therefore leaves
the previous version readable, and the next run writes a new one beside the incomplete folder.
"""

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.runtime.files import Location

logger = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"

_SCHEMA = "schema.json"
_SETTINGS = "settings.json"
_FOLDER_NAME_PATTERN = re.compile(
    r"(?P<number>\d{6,})(?:-(?P<label>[\w.-]+))?", re.ASCII
)


@dataclass(frozen=True)
class Version:
    """A numbered folder containing data files and their schema."""

    folder: Location
    number: int
    label: str

    @property
    def data(self) -> Location:
        """The folder containing the data files."""
        return self.folder / "data"

    def schema(self) -> StructType:
        """Return the schema that the data was written with."""
        return StructType.fromJson(json.loads((self.folder / _SCHEMA).read_text()))

    def write_schema(self, schema: StructType) -> None:
        """Save the schema, so that reads skip schema inference and work on empty tables."""
        (self.folder / _SCHEMA).create(schema.json())

    def settings(self) -> dict[str, Any]:
        """Return the settings used to build the data, or an empty dict if none were saved."""
        file = self.folder / _SETTINGS
        return json.loads(file.read_text()) if file.exists() else {}

    def write_settings(self, settings: Mapping[str, Any]) -> None:
        """Save the settings that determine the data's contents, if there are any."""
        if settings:
            (self.folder / _SETTINGS).create(json.dumps(settings))

    def warn_unless_made_with(self, settings: Mapping[str, Any]) -> None:
        """Log a warning if the data being reused was built with different settings."""
        if settings and (stored := self.settings()) != settings:
            logger.warning(
                "reusing %s, made with %s, not %s", self.folder.path, stored, settings
            )

    def read_parquet(self) -> DataFrame:
        """Read the data written by ``write_parquet``."""
        return self.folder.spark.read.schema(self.schema()).parquet(self.data.path)

    def write_parquet(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as Parquet and save its schema."""
        self.write_schema(df.schema)
        df.write.parquet(self.data.path, partitionBy=list(partition_by))


@dataclass(frozen=True)
class VersionStore:
    """The versions under ``root``. Supports only one writer at a time.

    A version is complete once all ``markers`` exist. They are file paths relative to its folder.
    """

    root: Location
    markers: Sequence[str] = (COMPLETE_MARKER,)

    def newest_first(self, label: str | None = None) -> Iterator[Version]:
        """Yield complete versions, newest first, optionally filtered by ``label``."""
        for version in reversed(self._started()):
            if label in (None, version.label) and self._is_complete(version):
                yield version

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest complete version, if any, optionally filtered by ``label``."""
        return next(self.newest_first(label), None)

    def current(self, description: str) -> Version:
        """Return the latest complete version, or raise an error that includes ``description``."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"found no {description} in {self.root.path}")
        return version

    @contextmanager
    def publish(self, label: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and mark it complete unless the block raises."""
        number = max((version.number for version in self._started()), default=0) + 1
        name = f"{number:06d}-{label}" if label else f"{number:06d}"
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        version = Version(self.root / name, number, label)
        yield version
        for marker in self.markers:
            (version.folder / marker).create()

    def _is_complete(self, version: Version) -> bool:
        return all((version.folder / marker).exists() for marker in self.markers)

    def _started(self) -> list[Version]:
        matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, self.root.names()))
        versions = (
            Version(self.root / m[0], int(m["number"]), m["label"] or "")
            for m in matches
        )
        return sorted(versions, key=lambda version: version.number)
