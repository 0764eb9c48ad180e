"""Persist the artifacts fitted by feature builders so new data can be encoded without refitting."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame

from riskloom.operators.columns import string_columns
from riskloom.operators.joins import Lookup, matching
from riskloom.operators.one_hot import Vocabulary, fit_vocabulary
from riskloom.runtime.files import Location
from riskloom.sources.versions import VersionStore


class Storable(Protocol):
    """A fitted artifact that can be saved to a new folder and loaded from it."""

    def save(self, folder: Location) -> None:
        """Save the artifact to ``folder``."""

    @classmethod
    def load(cls, folder: Location) -> "Storable":
        """Load the artifact from ``folder``."""


Part = TypeVar("Part", bound=Storable)


@dataclass(frozen=True)
class ArtifactStore:
    """A store of named vocabularies, statistics and imputers for feature builders.

    Artifacts are fitted on demand and saved under ``folder``, if set. If ``frozen`` is true, they
    are loaded from there instead. If ``levels`` is false, all vocabularies are empty, which avoids
    fitting them when no one-hot columns are needed. For a table listed in ``learn_from``, the
    vocabulary is fitted only on rows whose key is in the corresponding lookup.
    """

    folder: Location | None = None
    frozen: bool = False
    levels: bool = True
    learn_from: Mapping[str, Lookup] = field(default_factory=dict, hash=False)

    def get(self, name: str, artifact_cls: type[Part], fit: Callable[[], Part]) -> Part:
        """Load the named artifact if frozen; otherwise fit it, saving it if ``folder`` is set."""
        if self.frozen:
            return artifact_cls.load(
                VersionStore(self.folder / name).current(name).data
            )
        artifact = fit()
        if self.folder is not None:
            with VersionStore(self.folder / name).publish() as version:
                artifact.save(version.data)
        return artifact

    def vocabulary(
        self,
        table_name: str,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        missing_level: bool = True,
    ) -> Vocabulary:
        """Return the table's vocabulary for ``columns`` (all string columns by default)."""
        columns = string_columns(df) if columns is None else columns
        if not self.levels:
            return Vocabulary(columns, [])

        def fit() -> Vocabulary:
            training_keys = self.learn_from.get(table_name)
            training_df = (
                matching(df, training_keys) if training_keys and columns else df
            )
            return fit_vocabulary(training_df, columns, missing_level=missing_level)

        return self.get(f"{table_name}_levels", Vocabulary, fit)


IN_MEMORY_ARTIFACTS = ArtifactStore()
ARTIFACTS_WITHOUT_LEVELS = ArtifactStore(levels=False)
