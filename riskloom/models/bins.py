"""Bin features once and store them in compact blocks for repeated reads during training.

Features are bundled into a shared two-byte code, such as two continuous or ten binary features.
Aggregating rows by that code produces the histograms of all features in the bundle in one pass.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, posexplode

from riskloom.runtime.scratch import checkpoint
from riskloom.runtime.workers import batches_of

# As in Spark ML, bin edges are computed from a bounded sample and then applied to every row.
MAX_BINS, _BORDER_SAMPLE_ROWS = 32, 10_000

_MAX_CODES = MAX_BINS**2
_BATCH_BYTES, _BLOCK_BYTES = 8 << 20, 6 << 20
_MIN_TASK_BYTES = 32 << 20
_MAX_TASK_BYTES = 256 << 20
# Number of rows transposed at a time, small enough to fit in the CPU cache.
_ROW_BATCH_SIZE = 256


class BinnedBlock(NamedTuple):
    """Labels and per-bundle codes for a block of several thousand rows."""

    number: int
    labels: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class Bins:
    """Per-feature bin edges (``borders``) and the ``bundles`` of features that share a code."""

    borders: Sequence[np.ndarray]
    bundles: Sequence[Sequence[int]]

    @classmethod
    def fit(cls, examples: DataFrame, rows: int, seed: int) -> "Bins":
        """Fit approximate quantile bins per feature in ``values``; ``rows`` is the row count."""
        sample = examples.sample(min(1.0, _BORDER_SAMPLE_ROWS / rows), seed)
        by_feature = sample.select(posexplode("values")).groupBy("pos")
        edge_rows = by_feature.applyInArrow(
            _compute_bin_edges, "pos int, borders array<double>"
        ).collect()
        bin_edges = [np.array(edges) for _, edges in sorted(edge_rows)]
        return cls(bin_edges, _bundle_features([len(edges) + 1 for edges in bin_edges]))

    @property
    def shapes(self) -> list[list[int]]:
        """The number of bins for each feature, grouped by bundle."""
        return [
            [len(self.borders[feature]) + 1 for feature in bundle]
            for bundle in self.bundles
        ]

    def cells(self) -> list[tuple[int, int]]:
        """Return the feature index and bin index of each histogram cell."""
        features = (feature for bundle in self.bundles for feature in bundle)
        return [
            (feature, bin_index)
            for feature in features
            for bin_index in range(len(self.borders[feature]) + 1)
        ]

    def codes_up_to(self, feature: int, last_bin: int) -> tuple[int, np.ndarray]:
        """Return the feature's bundle index and a mask of codes where its bin <= ``last_bin``."""
        bundle_index, bundle = next(
            pair for pair in enumerate(self.bundles) if feature in pair[1]
        )
        bin_indices = np.indices([len(self.borders[member]) + 1 for member in bundle])
        return bundle_index, bin_indices[bundle.index(feature)].ravel() <= last_bin

    def blocks(self, examples: DataFrame, rows: int) -> RDD:
        """Encode each row's ``label`` and ``values`` into blocks checkpointed to shared storage."""
        row_bytes = 8 + 2 * len(self.bundles)
        input_partitions = examples.rdd.getNumPartitions()
        parallelism = examples.sparkSession.sparkContext.defaultParallelism
        total_bytes = rows * row_bytes
        target_partitions = parallelism * math.ceil(
            total_bytes / _MAX_TASK_BYTES / parallelism
        )
        num_partitions = min(
            math.ceil(total_bytes / _MIN_TASK_BYTES), target_partitions
        )
        rows_per_block = math.ceil(_BLOCK_BYTES / row_bytes)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_index, encoded_batches in enumerate(
                self._encoded_runs(batches, rows_per_block)
            ):
                block_id = (
                    block_index * input_partitions + TaskContext.get().partitionId()
                )
                labels, codes = (
                    np.concatenate(chunks, axis=-1).tobytes()
                    for chunks in zip(*encoded_batches)
                )
                yield pa.record_batch(
                    {"number": [block_id], "labels": [labels], "codes": [codes]}
                )

        packed = examples.mapInArrow(
            pack_blocks, "number long, labels binary, codes binary"
        )
        repartitioned = packed.repartitionById(
            num_partitions, (col("number") % num_partitions).cast("int")
        )
        with batches_of(examples.sparkSession, _BATCH_BYTES):
            return checkpoint(repartitioned.sortWithinPartitions("number")).rdd.map(
                _row_to_block
            )

    def _encoded_runs(
        self, batches: Iterator[pa.RecordBatch], rows: int
    ) -> Iterator[list]:
        buffer, buffered_rows = [], 0
        for batch in filter(len, batches):
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            buffer.append((batch["label"].to_numpy().copy(), self._encode(values)))
            buffered_rows += len(batch)
            if buffered_rows >= rows:
                yield buffer
                buffer, buffered_rows = [], 0
        if buffer:
            yield buffer

    def _encode(self, values: np.ndarray) -> np.ndarray:
        columns = np.empty(values.shape[::-1])
        for start in range(0, len(values), _ROW_BATCH_SIZE):
            columns[:, start : start + _ROW_BATCH_SIZE] = values[
                start : start + _ROW_BATCH_SIZE
            ].T
        codes = np.zeros((len(self.bundles), len(values)), np.uint16)
        for bundle_codes, bundle in zip(codes, self.bundles):
            for feature in bundle:
                edges = self.borders[feature]
                bundle_codes *= len(edges) + 1
                bundle_codes += (
                    (columns[feature] > edges[:, None]).view(np.uint8).sum(0, np.uint8)
                )
        return codes


def bin_totals(
    code_totals: Sequence[np.ndarray], shapes: Sequence[Sequence[int]]
) -> np.ndarray:
    """Marginalise each bundle's (node, code) totals into one (node, histogram cell) array."""
    histograms = []
    for totals, shape in zip(code_totals, shapes):
        for num_bins in shape:
            by_bin = totals.reshape(len(totals), num_bins, -1)
            histograms.append(by_bin.sum(axis=2))
            totals = by_bin.sum(axis=1)
    return np.concatenate(histograms, axis=1)


def _compute_bin_edges(sample: pa.Table) -> pa.Table:
    values, counts = np.unique(sample["col"].to_numpy(), return_counts=True)
    edges = (values[:-1] + values[1:]) / 2
    if len(values) > MAX_BINS:
        steps = np.arange(1, MAX_BINS)
        midranks = (np.cumsum(counts) - counts / 2)[1:]
        nearest_indices = np.searchsorted(
            midranks, steps * len(sample) / MAX_BINS, "right"
        )
        distinct_indices = np.maximum.accumulate(nearest_indices - steps) + steps
        edges = edges[distinct_indices[distinct_indices < len(edges)]]
    return pa.table({"pos": sample["pos"][:1], "borders": [edges]})


def _bundle_features(bin_counts: Sequence[int]) -> list[list[int]]:
    """Bundle features. Constant ones cannot be split on and are skipped unless all are constant."""
    non_constant = [
        feature for feature, count in enumerate(bin_counts) if count > 1
    ] or [0]
    pending = deque(sorted(non_constant, key=bin_counts.__getitem__))
    bundles = []
    while pending:
        bundle, capacity = [], _MAX_CODES
        while pending and bin_counts[pending[0]] <= capacity:
            bundle.append(
                pending.pop()
                if bin_counts[pending[-1]] <= capacity
                else pending.popleft()
            )
            capacity //= bin_counts[bundle[-1]]
        bundles.append(bundle)
    return bundles


def _row_to_block(row: Row) -> BinnedBlock:
    labels = np.frombuffer(row.labels)
    return BinnedBlock(
        row.number, labels, np.frombuffer(row.codes, np.uint16).reshape(-1, len(labels))
    )
