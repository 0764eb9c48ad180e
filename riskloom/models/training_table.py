"""Training data that is prepared once and reused across fits."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from riskloom.functions.scalar import equals
from riskloom.functions.sql import quote
from riskloom.operators.splits import ROLE, with_holdout
from riskloom.runtime.capacity import (
    repartition_by_key,
    partitions_if_large,
    compute_task_count,
)
from riskloom.runtime.compilation import compilable_stages
from riskloom.runtime.scratch import checkpoint

FEATURES_COL = "_predictors"

_ALL_FEATURES_COL = "_all_predictors"
# Every task sends a full set of histograms per tree level, so small tasks are mostly overhead.
_MIN_VALUES_PER_TASK = 2_500_000
# Spark caches a bin index per predictor, plus per-row objects for the label and residual.
_CACHED_VALUE_BYTES, _CACHED_ROW_BYTES = 4, 200
# Binned blocks use at most a byte per value, plus a label and two rounds of margins per row.
_BINNED_ROW_BYTES = 28
# Below this, starting Python tasks for every tree level costs more than binned blocks save.
_MIN_VALUES_TO_BIN = 20_000_000

# Spark's trees reject null, NaN and infinity. Trees depend only on value order, so infinities are
# clamped to a huge range and missing values map to a sentinel below it, which one split can
# isolate. The encoding is stateless, so it is identical in training, batch and streaming.
_INTEGER_TO_FINITE_SQL = "coalesce(double({}), -1e305)"
_TO_FINITE_SQL = (
    "least(nanvl(greatest(coalesce(double({}), double('nan')), -1e300), -1e305), 1e300)"
)


def assemble_features(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Assemble the predictors into a feature vector column of finite doubles."""
    missing_cols = sorted(set(predictors) - set(df.columns))
    if missing_cols:
        raise ValueError(f"the table lacks the predictors {', '.join(missing_cols)}")
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    # Per-column expressions use codegen, whereas a lambda and its inputs would be interpreted.
    features_sql = ", ".join(
        (_INTEGER_TO_FINITE_SQL if name in integer_cols else _TO_FINITE_SQL).format(
            quote(name)
        )
        for name in predictors
    )
    return df.withColumn(FEATURES_COL, array_to_vector(expr(f"array({features_sql})")))


@dataclass(frozen=True)
class TrainingTable:
    """Keyed rows with assembled features. ``stored_rows`` is the row count before filtering."""

    rows: DataFrame
    key: str
    predictors: Sequence[str]
    stored_rows: int
    partitions: int

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        key: str,
        predictors: Sequence[str],
        passthrough_cols: Sequence[str],
        partitions: int | None = None,
    ) -> "TrainingTable":
        """Checkpoint ``key``, ``passthrough_cols`` and the feature vector to shared storage.

        Boosting samples rows and pairs them with their residuals by position. Sorting by key makes
        training reproducible and ensures that a lost partition is reread in the same order.

        Input already hash-partitioned by ``key`` into ``partitions`` is not reshuffled. If omitted,
        Spark chooses the partition count. Either count is raised if partitions are far too large.
        """
        if not predictors:
            raise ValueError("a model needs at least one predictor")
        output_cols = dict.fromkeys([*passthrough_cols, key, FEATURES_COL])
        assembled_df = assemble_features(df, predictors).selectExpr(
            *map(quote, output_cols)
        )
        with compilable_stages(df.sparkSession):
            stored_df = checkpoint(
                repartition_by_key(assembled_df, key, partitions).sortWithinPartitions(
                    key
                )
            )
        row_count = stored_df.count()
        # Spark sizes partitions by compressed bytes, far less than what training caches.
        target_partitions = partitions_if_large(
            df.sparkSession, row_count, len(predictors)
        )
        if (
            target_partitions
            and 2 * stored_df.rdd.getNumPartitions() < target_partitions
        ):
            stored_df = checkpoint(
                repartition_by_key(
                    stored_df, key, target_partitions
                ).sortWithinPartitions(key)
            )
        return cls(
            stored_df,
            key,
            predictors,
            row_count,
            max(1, stored_df.rdd.getNumPartitions()),
        )

    def examples(self) -> DataFrame:
        """Return the rows, coalesced to suit the data size and the cluster's parallelism."""
        max_partitions = (
            1 + self.stored_rows * len(self.predictors) // _MIN_VALUES_PER_TASK
        )
        task_count = compute_task_count(
            self.rows.sparkSession, self.stored_rows, len(self.predictors)
        )
        # Avoid skew: coalesce merges whole partitions, and each level waits for the largest task.
        coalesce_factor = max(1, self.partitions // task_count)
        return self.rows.coalesce(
            min(max_partitions, math.ceil(self.partitions / coalesce_factor))
        )

    @property
    def is_large(self) -> bool:
        """Whether the table is large enough to benefit from training on binned blocks."""
        return self.stored_rows * len(self.predictors) >= _MIN_VALUES_TO_BIN

    @property
    def cached_bytes(self) -> int:
        """The estimated peak cache size of a single fit on this table."""
        if self.is_large:
            return self.stored_rows * (len(self.predictors) + _BINNED_ROW_BYTES)
        return self.stored_rows * (
            _CACHED_VALUE_BYTES * len(self.predictors) + _CACHED_ROW_BYTES
        )

    def where(self, condition: str) -> "TrainingTable":
        """Filter the rows by the SQL ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_holdout(self) -> "TrainingTable":
        """Add a ``role`` column if absent, assigning a random 25% of rows to "holdout"."""
        if ROLE in self.rows.columns:
            return self
        return replace(self, rows=with_holdout(self.rows, self.key))

    def in_role(self, role: str) -> "TrainingTable":
        """Filter to the rows with the given ``role``."""
        return self.where(equals(ROLE, role))

    def narrowed_to(self, predictors: Sequence[str]) -> "TrainingTable":
        """Return the table with its feature vector sliced to ``predictors``."""
        if list(predictors) == list(self.predictors):
            return self
        index_by_name = {name: index for index, name in enumerate(self.predictors)}
        indices = [index_by_name[name] for name in predictors]
        slicer = VectorSlicer(
            inputCol=_ALL_FEATURES_COL, outputCol=FEATURES_COL, indices=indices
        )
        sliced_df = slicer.transform(
            self.rows.withColumnRenamed(FEATURES_COL, _ALL_FEATURES_COL)
        )
        return replace(
            self, rows=sliced_df.drop(_ALL_FEATURES_COL), predictors=predictors
        )
