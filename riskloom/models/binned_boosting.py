"""Spark ML's boosted trees for large tables, grown from blocks of binned rows.

Losses, bins, sampling rates and the choice of splits are those of Spark ML, and so is the model
that results; only the random draws differ. Each tree level is one Spark aggregation. It sums only
the smaller child of each split, since the other is what remains of their parent.
"""

import json
import math
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.sql import quote
from riskloom.models import residuals
from riskloom.models.bins import Bins
from riskloom.models.residuals import ROOT, Residual, Routes, ScoredBlocks
from riskloom.models.settings import Boosting
from riskloom.runtime.local import local_frame
from riskloom.runtime.scratch import create_scratch_folder, scratch_scope
from riskloom.runtime.workers import ship_library_to_executors

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_TREE_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount long,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >
"""


class _Split(NamedTuple):
    predictor: int
    last_bin: int
    gain: float
    left: complex
    right: complex


class _Tree(NamedTuple):
    """Every node's sum of residuals plus its rows times ``1j``, and how inner nodes divide rows."""

    totals: Mapping[int, complex]
    splits: Mapping[int, _Split]
    routes: Routes
    weight: float


class BinnedBoosting(Estimator):
    """Fits the model that ``template``, an estimator with the settings ``boosting``, describes."""

    def __init__(
        self, template: GBTClassifier | GBTRegressor, boosting: Boosting
    ) -> None:
        super().__init__()
        self._template = template
        self._boosting = boosting
        self._classifies = isinstance(template, GBTClassifier)

    def _fit(self, dataset: DataFrame) -> Model:
        rows = dataset.count()
        examples = self._examples(dataset)
        boosting = self._boosting
        if not rows:
            raise ValueError("a model needs at least one row to learn from")
        ship_library_to_executors(dataset.sparkSession)
        bins = Bins.fit(examples, rows, boosting.seed)
        seed = boosting.seed % 2**64
        trees = []
        grower = _TreeGrower(bins, boosting, seed)
        blocks = bins.blocks(examples, rows)
        loss = (
            residuals.logistic_residual
            if self._classifies
            else residuals.squared_error_residual
        )
        residual, weight = residuals.label_itself, 1.0
        with closing(
            ScoredBlocks(blocks, bins.shapes, boosting.row_fraction, seed)
        ) as scored:
            for _ in range(boosting.rounds):
                tree = grower.grow(scored, residual, weight)
                outputs = {
                    node: weight * _mean_residual(total)
                    for node, total in tree.totals.items()
                }
                scored.add_tree(tree.routes, outputs)
                trees.append(tree._replace(routes={}))
                residual, weight = loss, boosting.learning_rate
        return self._as_model(dataset.sparkSession, trees, bins)

    def _examples(self, dataset: DataFrame) -> DataFrame:
        label = f"double({quote(self._template.getLabelCol())})"
        if self._classifies:
            valid = f"{label} IN (0, 1)"
            target = f"2 * {label} - 1"
            rule = "0 or 1"
        else:
            valid = f"abs({label}) < double('inf')"
            target = label
            rule = "finite"
        checked = f"if({valid}, {target}, raise_error('labels must be {rule}'))"
        values = vector_to_array(self._template.getFeaturesCol())
        return dataset.select(expr(checked).alias("label"), values.alias("values"))

    def _as_model(
        self, spark: SparkSession, trees: Sequence[_Tree], bins: Bins
    ) -> Model:
        """PySpark takes ready trees only in the form in which it saves them."""
        kind = GBTClassificationModel if self._classifies else GBTRegressionModel
        settings = {
            key.name: value for key, value in self._template.extractParamMap().items()
        }

        def metadata(name: str, parameters: Mapping[str, object], **more: int) -> str:
            made = {"timestamp": int(1000 * time.time()), "sparkVersion": spark.version}
            chosen = {
                "uid": self._template.uid,
                "paramMap": parameters,
                "defaultParamMap": {},
            }
            return json.dumps(
                {"class": f"org.apache.spark.ml.{name}", **made, **chosen, **more}
            )

        name = f"{kind.__module__.removeprefix('pyspark.ml.')}.{kind.__name__}"
        whole = metadata(
            name, settings, numFeatures=len(bins.borders), numTrees=len(trees)
        )
        single = metadata("regression.DecisionTreeRegressionModel", {})
        weights = [(number, single, tree.weight) for number, tree in enumerate(trees)]
        nodes = [
            (number, node)
            for number, tree in enumerate(trees)
            for node in _iter_node_rows(tree, bins)
        ]
        with scratch_scope():
            saved = create_scratch_folder(spark, "model")
            local_frame(spark, [(whole,)], "value string").write.text(
                (saved / "metadata").path
            )
            tables = ("treesMetadata", weights, _TREE_METADATA_SCHEMA), (
                "data",
                nodes,
                _TREE_NODE_SCHEMA,
            )
            for folder, content, schema in tables:
                local_frame(spark, content, schema).coalesce(1).write.parquet(
                    (saved / folder).path
                )
            return kind.load(saved.path)


class _TreeGrower:
    """Chooses splits from summed histograms, whose size does not depend on the number of rows."""

    def __init__(self, bins: Bins, boosting: Boosting, seed: int) -> None:
        self._bins = bins
        self._boosting = boosting
        self._chance = np.random.default_rng(seed)
        self._predictors, self._places = np.array(bins.cells()).T

    def grow(self, scored: ScoredBlocks, residual: Residual, weight: float) -> _Tree:
        level = {ROOT: scored.histograms({}, [ROOT], residual)[0]}
        totals = {ROOT: level[ROOT][self._predictors == self._predictors[0]].sum()}
        splits, routes = {}, {}
        for depth in range(1, self._boosting.max_depth + 1):
            smaller = []
            for node, histogram in level.items():
                if split := self._best_split(histogram, totals[node]):
                    splits[node] = split
                    routes[node] = self._bins.codes_up_to(
                        split.predictor, split.last_bin
                    )
                    totals[2 * node], totals[2 * node + 1] = split.left, split.right
                    smaller.append(2 * node + int(split.right.imag < split.left.imag))
            if not smaller or depth == self._boosting.max_depth:
                break
            summed = dict(zip(smaller, scored.histograms(routes, smaller, residual)))
            level = summed | {
                node ^ 1: level[node // 2] - own for node, own in summed.items()
            }
        return _Tree(totals, splits, routes, weight)

    def _best_split(self, histogram: np.ndarray, total: complex) -> _Split | None:
        count = len(self._bins.borders)
        boosting = self._boosting
        table = np.zeros((count, self._places.max() + 1), complex)
        table[self._predictors, self._places] = histogram
        running = table.cumsum(axis=1)
        offered = self._chance.permutation(count) < math.ceil(
            boosting.feature_fraction * count
        )
        large_enough = (
            np.minimum(running.imag, total.imag - running.imag)
            >= boosting.min_leaf_rows
        )
        predictors, places = np.nonzero(
            offered[:, None] & large_enough & (table.imag > 0)
        )
        if not len(predictors):
            return None
        left = running[predictors, places]
        right = total - left
        gains = (
            left.imag
            * right.imag
            / total.imag**2
            * (_mean_residual(left) - _mean_residual(right)) ** 2
        )
        best = gains.argmax()
        only_rounding = math.isclose(
            _mean_residual(left[best]), _mean_residual(right[best])
        )
        if only_rounding or gains[best] < boosting.min_split_gain:
            return None
        return _Split(
            predictors[best], places[best], gains[best], left[best], right[best]
        )


def _mean_residual(total: complex | np.ndarray) -> float | np.ndarray:
    return total.real / total.imag


def _iter_node_rows(tree: _Tree, bins: Bins) -> Iterator[tuple]:
    """The tree's saved nodes. Neither scores nor importances need a variance, which stays NaN."""
    ids = {node: number for number, node in enumerate(tree.totals)}
    for node, total in tree.totals.items():
        summary = (
            _mean_residual(total),
            math.nan,
            [total.imag, total.real, math.nan],
            int(total.imag),
        )
        if split := tree.splits.get(node):
            rule = split.predictor, [bins.borders[split.predictor][split.last_bin]], -1
            yield ids[node], *summary, split.gain, ids[2 * node], ids[
                2 * node + 1
            ], rule
        else:
            yield ids[node], *summary, -1.0, -1, -1, (-1, [], -1)
