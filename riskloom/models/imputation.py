"""Impute missing values using one regressor per column."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions.sql import to_aliased_columns, quote
from riskloom.models.boosting import Regressor, fit_regressor
from riskloom.models.settings import Boosting
from riskloom.models.training_table import TrainingTable
from riskloom.operators.columns import with_sql_columns, nan_to_null
from riskloom.operators.fitted_parts import IN_MEMORY_ARTIFACTS, ArtifactStore
from riskloom.runtime.concurrency import map_concurrently, run_concurrently
from riskloom.runtime.files import Location

_ROW = "_row"
# Larger values and infinities overflow the squared error. They are kept but not trained on.
_MAX_TRAINABLE_VALUE = 1e100
_CONTENTS_FILE = "contents.json"


@dataclass(frozen=True)
class Imputer:
    """One regressor over ``predictors`` for each column that has valid training values."""

    predictors: Sequence[str]
    models: Mapping[str, Regressor]

    @classmethod
    def fit(
        cls, table: TrainingTable, columns: Sequence[str], params: Boosting
    ) -> "Imputer":
        """Fit the per-column regressors concurrently."""
        valid_filters = {
            name: f"abs({quote(name)}) < {_MAX_TRAINABLE_VALUE}" for name in columns
        }
        agg_exprs = {
            name: f"any({condition})" for name, condition in valid_filters.items()
        }
        has_values = table.rows.agg(*to_aliased_columns(agg_exprs)).first()
        trainable_cols = [name for name in columns if has_values[name]]
        models = map_concurrently(
            table.rows.sparkSession,
            lambda name: fit_regressor(table.where(valid_filters[name]), name, params),
            trainable_cols,
        )
        return cls(
            list(table.predictors), dict(zip(trainable_cols, models, strict=True))
        )

    @classmethod
    def load(cls, folder: Location) -> "Imputer":
        """Load the imputer from ``folder``."""
        predictors, columns = json.loads((folder / _CONTENTS_FILE).read_text())
        models = map_concurrently(
            folder.spark, lambda name: Regressor.load(folder / name), columns
        )
        return cls(predictors, dict(zip(columns, models, strict=True)))

    def save(self, folder: Location) -> None:
        """Write the imputer to a new folder."""
        (folder / _CONTENTS_FILE).create(
            json.dumps([self.predictors, list(self.models)])
        )
        save_tasks = (
            partial(model.save, folder / name) for name, model in self.models.items()
        )
        run_concurrently(folder.spark, *save_tasks)


def impute(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    predictors: Sequence[str],
    params: Boosting,
    parts: ArtifactStore = IN_MEMORY_ARTIFACTS,
    partitions: int | None = None,
) -> DataFrame:
    """Replace null and NaN in ``columns`` with predictions from models fit on non-missing rows.

    Existing values and columns without valid training values are unchanged. The input is computed
    once, and is not reshuffled if already hash-partitioned by ``key`` into ``partitions``.
    """
    leaked_cols = sorted(set(columns) & set(predictors))
    if leaked_cols:
        raise ValueError(
            f"columns to be imputed cannot be predictors: {', '.join(leaked_cols)}"
        )
    # Store passthrough columns in one struct, so the many training passes need not decode them.
    input_df = with_sql_columns(nan_to_null(df, columns), {_ROW: "struct(*)"})
    table = TrainingTable.prepare(
        input_df, key, predictors, [*columns, _ROW], partitions
    )
    imputer = parts.get("imputer", Imputer, lambda: Imputer.fit(table, columns, params))

    predictions_df = table.narrowed_to(imputer.predictors).rows
    output_exprs = {name: f"{_ROW}.{quote(name)}" for name in df.columns}
    for name, model in imputer.models.items():
        prediction_col = f"_predicted_{name}"
        predictions_df = model.predict_packed(predictions_df, prediction_col)
        output_exprs[name] = f"coalesce({quote(name)}, {quote(prediction_col)})"
    return predictions_df.select(*to_aliased_columns(output_exprs))
