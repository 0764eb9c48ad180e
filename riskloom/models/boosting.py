"""Gradient-boosted tree models with named predictors and support for missing values."""

import json
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.models.binned_boosting import BinnedBoosting
from riskloom.models.calibration import Calibration
from riskloom.models.settings import Boosting
from riskloom.models.training_table import (
    FEATURES_COL,
    TrainingTable,
    assemble_features,
)
from riskloom.runtime.capacity import room_to_cache
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import create_scratch_folder, scratch_scope
from riskloom.sources.versions import VersionStore

SCORE, MARGIN = "score", "_margin"

_OUTPUT, _LEAVES = "_output", "_leaves"
_SCORING_FILE = "scoring.json"

# PySpark exposes tree nodes only in the debug string, which lists leaves in index order.
_TREE_HEADING = re.compile(r"Tree \d+ \(weight \S+\):")
_SPLIT_FEATURE = re.compile(r"If \(feature (\d+) ")
_LEAF_VALUE = re.compile(r"Predict: (\S+)")


@dataclass(frozen=True)
class Regressor:
    """A fitted regression model."""

    trees: GBTRegressionModel

    @classmethod
    def load(cls, folder: Location) -> "Regressor":
        """Load the model from ``folder``."""
        return cls(GBTRegressionModel.load(folder.path))

    def save(self, folder: Location) -> None:
        """Write the model to a new folder."""
        self.trees.save(folder.path)

    def predict_packed(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column to a DataFrame with assembled features."""
        return self.trees.transform(df).withColumnRenamed(_OUTPUT, output_col)


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier with a calibration that maps its margins to probabilities."""

    trees: GBTClassificationModel
    predictors: Sequence[str]
    calibration: Calibration = Calibration()

    def __post_init__(self) -> None:
        self.trees.setFeaturesCol(FEATURES_COL).setRawPredictionCol(_OUTPUT).setLeafCol(
            _LEAVES
        )
        self.trees.setPredictionCol("").setProbabilityCol("")

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return self.trees.getNumTrees

    def score(self, df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add the positive-class probability to a batch or streaming DataFrame."""
        return self.score_packed(
            assemble_features(df, self.predictors), output_col
        ).drop(FEATURES_COL)

    def score_packed(self, df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add the positive-class probability to a DataFrame with assembled features."""
        probability = self.calibration.probability(col(MARGIN))
        return self.with_margin(df).withColumn(output_col, probability).drop(MARGIN)

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the margin, the weighted sum of the tree outputs. Requires assembled features."""
        margins_df = self.trees.transform(df).withColumn(
            MARGIN, vector_to_array(_OUTPUT)[1]
        )
        return margins_df.drop(_OUTPUT, _LEAVES)

    def with_leaves(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of the row's leaf index in each tree. Requires assembled features."""
        leaves_df = self.trees.transform(df).withColumn(
            output_col, vector_to_array(_LEAVES)
        )
        return leaves_df.drop(_OUTPUT, _LEAVES)

    def leaf_margins(self) -> list[list[float]]:
        """Return each leaf's contribution to the margin, grouped by tree."""
        tree_dumps = _TREE_HEADING.split(self.trees.toDebugString)[1:]
        return [
            [weight * float(value) for value in _LEAF_VALUE.findall(tree_dump)]
            for tree_dump, weight in zip(
                tree_dumps, self.trees.treeWeights, strict=True
            )
        ]

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each predictor, including unused predictors."""
        splits = Counter(map(int, _SPLIT_FEATURE.findall(self.trees.toDebugString)))
        if self.rounds + 2 * splits.total() != self.trees.totalNumNodes:
            raise RuntimeError(
                "this version of Spark lists its trees in an unknown way"
            )
        return {name: splits[index] for index, name in enumerate(self.predictors)}

    def gains(self) -> dict[str, float]:
        """Return each predictor's feature importance, as its share of the impurity reduction."""
        # A truncated model's importance vector ends at the last predictor it uses.
        importances = self.trees.featureImportances.toArray().tolist()
        return dict.fromkeys(self.predictors, 0.0) | dict(
            zip(self.predictors, importances)
        )

    def smallest_gain(self) -> float | None:
        """Return the minimum split gain from the saved node table, or None if it has no splits."""
        spark = SparkSession.active()
        with scratch_scope():
            model_dir = create_scratch_folder(spark, "model") / "trees"
            self.trees.save(model_dir.path)
            splits_df = spark.read.parquet((model_dir / "data").path).where(
                "nodeData.leftChild >= 0"
            )
            return splits_df.agg(F.min("nodeData.gain")).first()[0]

    def first_rounds(self, rounds: int) -> "Classifier":
        """Return the model truncated to its first ``rounds`` trees."""
        return self if rounds >= self.rounds else self.rounds_between(0, rounds)

    def rounds_between(self, start: int, stop: int) -> "Classifier":
        """Return a model containing only the trees in the slice ``[start:stop]``."""
        # The JVM model has a public constructor from trees and weights, which PySpark lacks.
        java_model = self.trees._java_obj
        sliced_model = GBTClassificationModel._new_java_obj(
            java_model.getClass().getName(),
            java_model.uid(),
            java_model.trees()[start:stop],
            java_model.treeWeights()[start:stop],
        )
        return replace(self, trees=GBTClassificationModel(sliced_model))

    def calibrated_on(self, table: TrainingTable, label: str) -> "Classifier":
        """Return a copy calibrated to the positive rates in ``table``, preserving score order."""
        # Calibration takes four passes, so cache the margins to decode and score wide rows once.
        margins_df = self.with_margin(table.rows).select(MARGIN, label).persist()
        try:
            return replace(self, calibration=Calibration.fit(margins_df, MARGIN, label))
        finally:
            margins_df.unpersist()

    def save(self, target: Location) -> None:
        """Save all scoring artifacts as a new version under ``target``."""
        metadata = {
            "predictors": list(self.predictors),
            "knots": self.calibration.knots,
        }
        with VersionStore(target).publish() as version:
            self.trees.save(version.data.path)
            (version.folder / _SCORING_FILE).create(json.dumps(metadata))

    @classmethod
    def load(cls, target: Location) -> "Classifier":
        """Load the latest model version under ``target``."""
        version = VersionStore(target).current("model")
        metadata = json.loads((version.folder / _SCORING_FILE).read_text())
        trees = GBTClassificationModel.load(version.data.path)
        return cls(trees, metadata["predictors"], Calibration(metadata["knots"]))


def fit_uncalibrated_classifier(
    table: TrainingTable, label: str, params: Boosting
) -> Classifier:
    """Fit ``params.rounds`` trees on the 0/1 ``label`` with logistic loss."""
    estimator = GBTClassifier(**_gbt_params(label, params))
    return Classifier(_fit(estimator, table, params), table.predictors)


def fit_classifier(table: TrainingTable, label: str, params: Boosting) -> Classifier:
    """Fit a classifier without early stopping and calibrate it on the training data."""
    return fit_uncalibrated_classifier(table, label, params).calibrated_on(table, label)


def fit_regressor(table: TrainingTable, label: str, params: Boosting) -> Regressor:
    """Fit ``params.rounds`` trees on the finite ``label`` with squared error loss."""
    estimator = GBTRegressor(predictionCol=_OUTPUT, **_gbt_params(label, params))
    return Regressor(_fit(estimator, table, params))


def _fit(
    base_estimator: GBTClassifier | GBTRegressor, table: TrainingTable, params: Boosting
) -> Model:
    """Wait for cache capacity, then fit. Rows spilled to disk would be reread per tree level."""
    estimator = (
        BinnedBoosting(base_estimator, params) if table.is_large else base_estimator
    )
    with room_to_cache(table.rows.sparkSession, table.cached_bytes):
        return estimator.fit(table.examples())


def _gbt_params(label: str, params: Boosting) -> dict[str, object]:
    return {
        "featuresCol": FEATURES_COL,
        "labelCol": label,
        "maxIter": params.rounds,
        "stepSize": params.learning_rate,
        "maxDepth": params.max_depth,
        "subsamplingRate": params.row_fraction,
        "featureSubsetStrategy": str(float(params.feature_fraction)),
        "minInstancesPerNode": params.min_leaf_rows,
        "minInfoGain": params.min_split_gain,
        "seed": params.seed,
    }
