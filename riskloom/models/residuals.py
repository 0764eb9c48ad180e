"""Distributed boosting passes over binned blocks: build residual histograms and update margins."""

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer

from riskloom.models.bins import BinnedBlock, bin_totals
from riskloom.runtime.workers import expect_short_tasks

# The children of node n are 2n and 2n + 1.
ROOT = 1

# Maps each split node, parents first, to its feature bundle and a mask of the codes that go left.
Routes = Mapping[int, tuple[int, np.ndarray]]
# Computes the next tree's training target from labels and margins.
Residual = Callable[[np.ndarray, np.ndarray], np.ndarray]
# A block with its row margins and the sample mask for the current round.
_Scored = tuple[BinnedBlock, tuple[np.ndarray, np.ndarray]]

_ROUNDS_PER_CHECKPOINT = 10
_MAX_HISTOGRAMS_TO_COLLECT = 64


def label_itself(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the labels unchanged, as the training target for the first tree."""
    return labels


def squared_error_residual(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the squared error."""
    return 2 * (labels - margins)


def logistic_residual(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the negative gradient of Spark ML's logistic loss, for labels of -1 and 1."""
    return 4 * labels / (1 + np.exp(2 * labels * margins))


class ScoredBlocks:
    """Cached blocks paired with the current ensemble's margins. Only the margins are updated."""

    def __init__(
        self,
        blocks: RDD,
        shapes: Sequence[Sequence[int]],
        row_fraction: float,
        seed: int,
    ) -> None:
        self._shapes, self._rounds = shapes, 0
        self._draw = draw = partial(_draw, fraction=row_fraction, seed=seed)
        self._blocks = _persist_deserialised(blocks)
        initial_margins = self._blocks.map(
            lambda block: (np.zeros(len(block.labels)), draw(block, 0))
        )
        self._margins = [_persist_deserialised(initial_margins)]

    def histograms(
        self, routes: Routes, nodes: Sequence[int], residual: Residual
    ) -> np.ndarray:
        """Aggregate the sampled rows per node and bin as ``residual_sum + row_count * 1j``."""
        aggregate_partition = partial(
            _compute_histograms, routes, nodes, residual, self._shapes
        )
        partials = self._blocks.zip(self._margins[-1]).mapPartitions(
            aggregate_partition
        )
        can_collect = partials.getNumPartitions() <= _MAX_HISTOGRAMS_TO_COLLECT
        totals = (
            partials.reduce(operator.add)
            if can_collect
            else partials.treeReduce(operator.add)
        )
        while len(self._margins) > 1:
            self._margins.pop(0).unpersist()
        return totals

    def add_tree(self, routes: Routes, outputs: Mapping[int, float]) -> None:
        """Add each leaf's output to the margins of all its rows and resample for the next round."""
        self._rounds += 1
        update = partial(
            _update_margins, routes, outputs, partial(self._draw, round_no=self._rounds)
        )
        self._margins.append(
            _persist_deserialised(self._blocks.zip(self._margins[-1]).map(update))
        )
        if self._rounds % _ROUNDS_PER_CHECKPOINT == 0:
            self._margins[-1].checkpoint()

    def close(self) -> None:
        """Unpersist the cached blocks and margins."""
        for rdd in (*self._margins, self._blocks):
            rdd.unpersist()


def _persist_deserialised(rdd: RDD) -> RDD:
    # Pickle items individually; otherwise every zip reserialises both RDDs through Python.
    return rdd._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _draw(block: BinnedBlock, round_no: int, fraction: float, seed: int) -> np.ndarray:
    rng = np.random.default_rng([seed, round_no, block.number, 1])
    return rng.random(len(block.labels)) < fraction


def _rows_by_leaf(
    block: BinnedBlock, rows: np.ndarray, routes: Routes
) -> dict[int, np.ndarray]:
    node_rows = {ROOT: rows}
    for node, (bundle, goes_left) in routes.items():
        parent_rows = node_rows.pop(node)
        left_mask = goes_left.take(block.codes[bundle].take(parent_rows))
        node_rows[2 * node], node_rows[2 * node + 1] = parent_rows.compress(
            left_mask
        ), parent_rows.compress(~left_mask)
    return node_rows


def _compute_histograms(
    routes: Routes,
    nodes: Sequence[int],
    residual: Residual,
    shapes: Sequence[Sequence[int]],
    blocks: Iterable[_Scored],
) -> Iterator[np.ndarray]:
    expect_short_tasks()
    width = max(map(math.prod, shapes))
    totals = np.zeros((len(shapes), len(nodes), width), complex)
    for block, (margins, sample_mask) in blocks:
        node_rows = _rows_by_leaf(block, np.flatnonzero(sample_mask), routes)
        rows = np.concatenate([node_rows[node] for node in nodes])
        offsets = np.repeat(
            width * np.arange(len(nodes)), [len(node_rows[node]) for node in nodes]
        )
        # Complex weights accumulate the residual sum and the row count in a single operation.
        weights = residual(block.labels.take(rows), margins.take(rows)) + 1j
        for histogram, codes in zip(totals.reshape(len(shapes), -1), block.codes):
            np.add.at(histogram, offsets + codes.take(rows), weights)
    yield bin_totals(
        [
            bundle_totals[:, : math.prod(shape)]
            for bundle_totals, shape in zip(totals, shapes)
        ],
        shapes,
    )


def _update_margins(
    routes: Routes,
    outputs: Mapping[int, float],
    draw: Callable[[BinnedBlock], np.ndarray],
    scored: _Scored,
) -> tuple[np.ndarray, np.ndarray]:
    block, (margins, _) = scored
    deltas = np.empty(len(margins))
    for leaf, rows in _rows_by_leaf(block, np.arange(len(margins)), routes).items():
        deltas[rows] = outputs[leaf]
    return margins + deltas, draw(block)
