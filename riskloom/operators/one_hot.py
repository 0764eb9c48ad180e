"""One-hot encoding into named indicator columns, using a vocabulary that is fitted once."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    element_at,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    when,
)

from riskloom.functions.scalar import indicator
from riskloom.functions.sql import quote, text
from riskloom.operators.columns import string_columns
from riskloom.operators.rows import CATEGORY_COL, COLUMN_NAME_COL, melt_categories
from riskloom.runtime.files import Location
from riskloom.runtime.local import collect_at_most, local_frame

# Maximum number of one-hot columns. Use integer codes or target encoding for higher cardinality.
MAX_LEVELS = 20_000
# Names that need sanitising, such as those built from free text, are also truncated to this length.
MAX_ALTERED_NAME_LENGTH = 100
MISSING_LEVEL_NAME = "nan"

_HASH_SUFFIX_LENGTH = 12
_VOCABULARY_FILE = "vocabulary.json"


class Level(NamedTuple):
    """A single indicator column. ``category`` is None for the missing level."""

    column: str
    category: str | None
    row_count: int
    name: str


@dataclass(frozen=True)
class Vocabulary:
    """The levels of each categorical column, in code point order with the missing level last."""

    columns: Sequence[str]
    levels: Sequence[Level]

    @classmethod
    def load(cls, folder: Location) -> "Vocabulary":
        """Load a saved vocabulary from ``folder``."""
        payload = json.loads((folder / _VOCABULARY_FILE).read_text())
        return cls(payload["columns"], [Level(*level) for level in payload["levels"]])

    def save(self, folder: Location) -> None:
        """Write the vocabulary to a new folder."""
        (folder / _VOCABULARY_FILE).create(json.dumps(asdict(self)))

    @property
    def names(self) -> list[str]:
        """The indicator column names, in order."""
        return [level.name for level in self.levels]

    def encode(self, frame: DataFrame, keep_sources: bool = False) -> DataFrame:
        """One-hot encode the source columns, dropping them unless ``keep_sources`` is true.

        Unseen values are encoded as all zeros.
        """
        passthrough_cols = [
            name for name in frame.columns if keep_sources or name not in self.columns
        ]
        indicator_exprs = (
            f"{indicator(f'string({quote(level.column)})', level.category)} AS {quote(level.name)}"
            for level in self.levels
        )
        return frame.selectExpr(*map(quote, passthrough_cols), *indicator_exprs)

    def shared_with(self, other: "Vocabulary") -> "Vocabulary":
        """Intersect the levels of two vocabularies, matching on values, not sanitised names."""
        other_levels = {(level.column, level.category) for level in other.levels}
        shared_levels = [
            level
            for level in self.levels
            if (level.column, level.category) in other_levels
        ]
        return Vocabulary(
            list(dict.fromkeys([*self.columns, *other.columns])), shared_levels
        )


def fit_vocabulary(
    frame: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    missing_level: bool = True,
    prefixes: Mapping[str, str] | None = None,
    reserved: Collection[str] = (),
) -> Vocabulary:
    """Collect the output of ``find_levels`` into a vocabulary for encoding."""
    columns = string_columns(frame) if columns is None else list(columns)
    if not columns:
        return Vocabulary([], [])
    levels_df = find_levels(
        frame,
        columns,
        missing_level=missing_level,
        prefixes=prefixes,
        reserved=reserved,
    )
    rows = sorted(collect_at_most(levels_df, MAX_LEVELS, "levels to encode"))
    return Vocabulary(columns, [Level(*level) for _, *level in rows])


def find_levels(
    frame: DataFrame,
    columns: Sequence[str],
    *,
    missing_level: bool = True,
    prefixes: Mapping[str, str] | None = None,
    reserved: Collection[str] = (),
) -> DataFrame:
    """Return each level's ``order``, column, category, ``row_count`` and ``dummy_name``.

    The number of levels is not limited. With ``missing_level``, each column gets a level for null,
    even if it has no nulls. Levels are named ``{column}_{value}``, unless ``prefixes`` overrides
    the column's prefix. A name gets a hash suffix derived from its value if it is not a plain
    identifier or if it collides, ignoring case, with another level, a column of ``frame`` or a
    name in ``reserved``. This ensures that a name never refers to a different value after a refit.
    """
    melted_df = melt_categories(frame, columns).withColumn("row_count", lit(1))
    if missing_level:
        schema = f"{COLUMN_NAME_COL} string, {CATEGORY_COL} string, row_count int"
        missing_df = local_frame(
            frame.sparkSession, [(name, None, 0) for name in columns], schema
        )
        melted_df = melted_df.unionByName(missing_df.coalesce(1))
    else:
        melted_df = melted_df.dropna(subset=CATEGORY_COL)
    counts_df = melted_df.groupBy(COLUMN_NAME_COL, CATEGORY_COL).agg(
        F.sum("row_count").alias("row_count")
    )

    prefix_literals = (text((prefixes or {}).get(name, name)) for name in columns)
    position = expr(
        f"array_position(array({', '.join(map(text, columns))}), {COLUMN_NAME_COL})"
    )
    prefix = element_at(
        expr(f"array({', '.join(prefix_literals)})"), position.cast("int")
    )
    name = concat_ws("_", prefix, coalesce(CATEGORY_COL, lit(MISSING_LEVEL_NAME)))
    name_count = count("*").over(Window.partitionBy(lower(name)))
    needs_suffix = (
        name.rlike(rf"\W|_\p{{XDigit}}{{{_HASH_SUFFIX_LENGTH}}}\z")
        | lower(name).isin(
            [used_name.lower() for used_name in (*frame.columns, *reserved)]
        )
        | ((name_count > 1) & isnotnull(CATEGORY_COL))
    )
    sanitised_name = left(
        regexp_replace(name, r"\W", "_"), lit(MAX_ALTERED_NAME_LENGTH)
    )
    hash_suffix = left(
        sha2(concat_ws("=", COLUMN_NAME_COL, CATEGORY_COL), 256),
        lit(_HASH_SUFFIX_LENGTH),
    )
    sort_key = struct(
        position.alias("place"), isnull(CATEGORY_COL).alias("missing"), CATEGORY_COL
    )
    dummy_name = when(
        needs_suffix, concat_ws("_", sanitised_name, hash_suffix)
    ).otherwise(name)
    return counts_df.select(
        sort_key.alias("order"), "*", dummy_name.alias("dummy_name")
    )
