"""Fit an interpolated n-gram model with absolute discounting, and score documents with it.

Text is ASCII-lowercased and split on ASCII whitespace, with one end token per document. Given a
context ``h``, a word's probability is ``(c(hw) - D) / c(h)``, plus its lower-order probability
times the backoff weight (the mass freed by discounting). No n-gram is pruned.

N-grams are range-partitioned into evenly sized shards, so the successors of a very frequent word
span many shards. Each shard is a file in the shared folder. Scoring looks up one row of quantised
codes per distinct n-gram in a block, and no executor needs more than one shard at a time.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from riskloom.llm.common import arrays, tasks
from riskloom.llm.common.key_ranges import sample_range_bounds, partition_by_range
from riskloom.llm.common.parcels import (
    DESTINATION,
    encode_varints,
    count_varints,
    payload_schema,
    decode_varints,
)
from riskloom.llm.common.shared_files import create_file, map_file
from riskloom.llm.common.tasks import BLOCK, Columns
from riskloom.llm.common.texts import Texts, flatten
from riskloom.llm.ngrams.trie import PrefixTree, Trie, dequantise, serialise
from riskloom.llm.ngrams.vocabulary import (
    BOUNDARY_ID,
    UnigramStats,
    Vocabulary,
    build_word_blocks,
)
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import create_scratch_folder, scratch_scope

ORDER = 3
TOKENS_PER_SHARD = 600_000

_DISCOUNT_RANGE = (0.1, 0.95)
_DESCRIPTION = "model.json"
_VOCABULARY = "vocabulary"
# `rim` holds a shard's boundary nodes (first and last per level), which may span adjacent shards.
_SUMMARY_SCHEMA = "rare array<array<long>>, rim array<struct<path: array<long>, uses: long, fan: long>>"

Path = tuple[int, ...]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored in ``folder``. Shard ``i + 1`` starts at the n-gram ``borders[i]``."""

    folder: Location
    vocabulary: Vocabulary
    order: int
    borders: np.ndarray
    discounts: Sequence[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: Location | None = None,
        order: int = ORDER,
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> "NgramModel":
        """Fit a model on all rows of ``docs``, including duplicates, and save it to ``folder``.

        ``folder`` must be new and defaults to a scratch folder. Shard size does not affect scores.
        """
        if order < 2:
            raise ValueError("the order must be at least 2")
        folder = folder or create_scratch_folder(docs.sparkSession, "ngrams")
        with scratch_scope():
            blocks_path = create_scratch_folder(docs.sparkSession, "blocks") / "rows"
            with scratch_scope():
                word_blocks = build_word_blocks(docs)
                vocabulary = Vocabulary.fit(word_blocks, folder / _VOCABULARY)
                tokens = vocabulary.encode(word_blocks).select(BLOCK, "tokens")
                blocks = tasks.store_at(tokens, blocks_path, tasks.BLOCK_WRITE_OPTIONS)
            bounds = sample_range_bounds(
                blocks, partial(_extract_ngrams, order=order), order, tokens_per_shard
            )
            shards = _count_ngrams(blocks, order, bounds)
            summaries = shards.select("rare", "rim").collect()
            boundary_stats, discounts = _combine_summaries(summaries, order)
            write = partial(
                _write_shard,
                folder.uri(),
                vocabulary.unigrams,
                discounts,
                boundary_stats,
            )
            tasks.materialize(
                tasks.map_rows(shards.drop("rare", "rim"), write, "file string")
            )
        model = cls(folder, vocabulary, order, bounds, discounts)
        model._describe()
        return model

    @classmethod
    def load(cls, folder: Location) -> "NgramModel":
        """Load the model saved to ``folder`` by a completed ``fit``."""
        metadata = json.loads((folder / _DESCRIPTION).read_text())
        table = folder.spark.read.parquet((folder / _VOCABULARY).path)
        vocabulary = Vocabulary(
            table, metadata.pop("buckets"), UnigramStats(**metadata.pop("unigrams"))
        )
        bounds = np.array(metadata.pop("borders"), np.int64).reshape(
            -1, metadata["order"]
        )
        return cls(folder, vocabulary, borders=bounds, **metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's log10 probability, one row per input row regardless of its id.

        ``score`` uses the full model and ``base_score`` uses unigrams only. ``n_known`` is how many
        of the ``n_tokens`` were seen in training. An empty text has only the end token. A model
        fitted on an empty corpus has only the unknown token, so all its scores are 0.
        """
        spark = docs.sparkSession

        def compute_scores() -> DataFrame:
            blocks = tasks.materialize_and_clean_up(
                spark,
                lambda: self.vocabulary.encode(build_word_blocks(docs)),
                tasks.BLOCK_WRITE_OPTIONS,
            )
            # Any task can memory-map any shard, so Spark is free to split skewed partitions.
            requests = (
                _partition_ngrams(blocks, self.order, self.borders, counted=False)
                .hint("rebalance", DESTINATION)
                .sortWithinPartitions(DESTINATION)
                .where(f"{self.vocabulary.unigrams.tokens} > 0")
            )
            lookup = partial(_lookup_ngrams, self.folder.uri(), self.order)
            schema = f"{payload_schema('codes')}, {BLOCK} long"
            return tasks.map_cogroups(
                blocks,
                tasks.materialize(tasks.map_partitions(requests, lookup, schema)),
                BLOCK,
                partial(_sum_scores, self.order, self.vocabulary.unigrams),
                "doc_id long, n_tokens long, n_known long, base_score double, score double",
            )

        return tasks.materialize_and_clean_up(spark, compute_scores)

    def _describe(self) -> None:
        metadata = {
            "buckets": self.vocabulary.buckets,
            "unigrams": asdict(self.vocabulary.unigrams),
            "order": self.order,
            "borders": self.borders.tolist(),
            "discounts": self.discounts,
        }
        (self.folder / _DESCRIPTION).create(json.dumps(metadata))


def _word_fields(order: int) -> list[str]:
    return [f"word_{position}" for position in range(order)]


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:08d}.trie"


def _extract_ngrams(block: pa.RecordBatch | pa.Table, order: int) -> list[np.ndarray]:
    """Return the n-gram starting at each token, padded with ``BOUNDARY_ID`` past document ends."""
    columns = [tokens := decode_varints(block["tokens"]), np.roll(tokens, -1)]
    for shift in range(2, order):
        columns.append(
            np.where(columns[-1] == BOUNDARY_ID, BOUNDARY_ID, np.roll(tokens, -shift))
        )
    return columns


def _partition_ngrams(
    blocks: DataFrame, order: int, bounds: np.ndarray, counted: bool
) -> DataFrame:
    """Range-partition each block's sorted, distinct n-grams into one payload row per shard."""
    names = _word_fields(order) + ["uses"] * counted

    def partition_block(block: pa.RecordBatch) -> Columns:
        tree = PrefixTree.of(_extract_ngrams(block, order))
        paths = tree.paths()
        shards, offsets = partition_by_range(paths, bounds)
        fields = zip(names, [*paths, np.bincount(tree.leaves)])
        return {
            DESTINATION: shards,
            BLOCK: pa.repeat(block[BLOCK][0], len(shards)),
            **{name: encode_varints(values, offsets) for name, values in fields},
        }

    schema = f"{payload_schema(*names)}, {BLOCK} long"
    return tasks.map_rows(blocks.select(BLOCK, "tokens"), partition_block, schema)


def _count_ngrams(blocks: DataFrame, order: int, bounds: np.ndarray) -> DataFrame:
    """Materialize one row per shard with its distinct n-grams, their counts and a summary."""

    def merge_counts(payloads: pa.Table) -> Columns:
        # Add the next shard's first n-gram as a zero-count sentinel, so this shard contains every
        # prefix that an n-gram in its range shares with any training n-gram.
        shard = payloads[DESTINATION][0].as_py()
        sentinel = bounds[shard : shard + 1]
        tree, counts, fanouts = _build_count_tree(payloads, order, sentinel)
        paths = tree.paths()
        boundary_nodes = []
        for level in range(order):
            last = len(counts[level]) - 1
            for node, leaf in {0: 0, last: -1}.items():
                n_sentinels = len(sentinel) if node == last and level + 1 < order else 0
                path = [column[leaf] for column in paths[: level + 1]]
                boundary_nodes.append(
                    (path, counts[level][node], fanouts[level][node] - n_sentinels)
                )
        return {
            DESTINATION: [shard],
            **{
                name: encode_varints(column)
                for name, column in zip(_word_fields(order), paths)
            },
            "uses": encode_varints(counts[-1]),
            "rare": [
                [[np.sum(level[1:-1] == freq) for freq in (1, 2)] for level in counts]
            ],
            "rim": [boundary_nodes],
        }

    payloads = _partition_ngrams(blocks, order, bounds, counted=True).drop(BLOCK)
    schema = f"{payload_schema(*_word_fields(order), 'uses')}, {_SUMMARY_SCHEMA}"
    return tasks.materialize(
        tasks.map_groups(payloads, DESTINATION, merge_counts, schema),
        tasks.BLOCK_WRITE_OPTIONS,
    )


def _build_count_tree(
    payloads: pa.RecordBatch | pa.Table, order: int, sentinels: np.ndarray
) -> tuple[PrefixTree, list[np.ndarray], list[np.ndarray]]:
    """Return the n-gram prefix tree and, per level, each node's count and number of children."""
    columns = [decode_varints(payloads[name]) for name in _word_fields(order)]
    tree = PrefixTree.of(
        [np.r_[column, extra] for column, extra in zip(columns, sentinels.T)]
    )
    weights = np.r_[decode_varints(payloads["uses"]), np.zeros(len(sentinels))]
    counts = [np.bincount(tree.leaves, weights).astype(np.int64)]
    fanouts = [np.broadcast_to(0, len(counts[0]))]
    for parents in tree.parents[:0:-1]:
        pointers = arrays.run_offsets(parents)
        counts.insert(0, arrays.run_sums(counts[0], pointers))
        fanouts.insert(0, np.diff(pointers))
    return tree, counts, fanouts


def _combine_summaries(
    summaries: Sequence[Row], order: int
) -> tuple[dict[Path, np.ndarray], list[float]]:
    """Return each boundary node's global count and fan-out, and the discounts for orders >= 2."""
    boundary_stats = defaultdict(lambda: np.zeros(2, np.int64))
    count_of_counts = np.zeros((order, 2))
    for summary in summaries:
        count_of_counts += summary.rare
        for node in summary.rim:
            boundary_stats[tuple(node.path)] += node.uses, node.fan
    for path, (count, _) in boundary_stats.items():
        count_of_counts[len(path) - 1] += count == 1, count == 2
    # Estimate discounts from the n-grams seen once and twice (Ney, Essen and Kneser, 1994).
    n1, n2 = count_of_counts[1:].T
    return (
        dict(boundary_stats),
        np.clip(n1 / np.maximum(n1 + 2 * n2, 1), *_DISCOUNT_RANGE).tolist(),
    )


def _write_shard(
    folder: str,
    unigrams: UnigramStats,
    discounts: Sequence[float],
    rim: Mapping[Path, np.ndarray],
    shard: pa.RecordBatch,
) -> Columns:
    order = len(discounts) + 1
    tree, counts, fanouts = _build_count_tree(
        shard, order, np.zeros((0, order), np.int64)
    )
    for level in range(order):
        for node in (0, -1):
            path = tuple(words[node] for words in tree.words[: level + 1])
            counts[level][node], fanout = rim[path]
            if level + 1 < order:
                fanouts[level][node] = fanout
    probabilities = [unigrams.probability(counts[0])]
    backoffs = []
    for level, discount in enumerate(discounts):
        backoffs.append(discount * fanouts[level] / counts[level])
        probabilities.append(
            (counts[level + 1] - discount) / counts[level][tree.parents[level + 1]]
        )
    file = _shard_file(folder, shard[DESTINATION][0].as_py())
    with create_file(file) as stream:
        stream.write(serialise(tree, probabilities, backoffs))
    return {"file": [file]}


def _lookup_ngrams(
    folder: str, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    fields = _word_fields(order)
    for batch in batches:
        shard_offsets = arrays.run_offsets(batch[DESTINATION].to_numpy())
        for start, end in zip(shard_offsets, shard_offsets[1:]):
            file = _shard_file(folder, batch[DESTINATION][start].as_py())
            trie = Trie(memoryview(map_file(file)))
            for requests in tasks.slice_batches(
                [batch[start:end]], fields[-1], slice_bytes=1 << 20
            ):
                codes = trie.look_up(
                    [decode_varints(requests[name]) for name in fields]
                )
                offsets = codes.shape[1] * arrays.offsets_of(
                    count_varints(requests[fields[0]])
                )
                results = Texts(codes.ravel(), offsets).to_arrow()
                yield {
                    DESTINATION: requests[DESTINATION],
                    BLOCK: requests[BLOCK],
                    "codes": results,
                }


def _sum_scores(
    order: int, unigrams: UnigramStats, block: pa.Table, answers: pa.Table
) -> Columns:
    lengths = decode_varints(block["lengths"]) + 1
    probs = np.full(lengths.sum(), unigrams.probability(0))
    if len(answers):
        codes = Texts.of(answers.sort_by(DESTINATION)["codes"]).data.reshape(
            -1, 2 * order - 1
        )
        codes = codes.take(
            PrefixTree.of(_extract_ngrams(block, order)).leaves, axis=0
        ).T
        # Entry t scores the token at position t + 1. That token is first in the n-gram at t + 1,
        # second in the n-gram at t, third in the n-gram at t - 1, and so on.
        unigram_probs = np.roll(dequantise(codes[0]), -1)
        probs = np.where(unigram_probs > 0, unigram_probs, probs)
        positions = arrays.concat_ranges(0, lengths)
        for lag in range(order - 1):
            backoff, ngram_probs = dequantise(
                np.roll(codes[2 * lag + 1 : 2 * lag + 3], lag, 1)
            )
            probs = np.where(positions >= lag, ngram_probs + backoff * probs, probs)
    return {
        "doc_id": flatten(block["doc_ids"])[0],
        "n_tokens": lengths,
        "n_known": flatten(block["n_known"])[0],
        "base_score": flatten(block["base_scores"])[0],
        "score": arrays.run_sums(np.log10(probs), arrays.offsets_of(lengths)),
    }
