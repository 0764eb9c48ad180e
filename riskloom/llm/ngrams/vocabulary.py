"""Encode documents as blocks of word ids, using a partitioned vocabulary no task loads in full.

Each block looks up only its distinct words in the vocabulary's hash buckets, so even a very
frequent word is shuffled once per block. Frequent words get small ids, which encode compactly.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.common import tasks
from riskloom.llm.common.arrays import (
    offsets_of,
    run_offsets,
    run_sums,
    sort_with_order,
)
from riskloom.llm.common.parcels import (
    DESTINATION,
    encode_varints,
    payload_schema,
    decode_varints,
)
from riskloom.llm.common.rows import doc_id, text_or_empty
from riskloom.llm.common.tasks import BLOCK, Columns
from riskloom.llm.common.texts import Texts, dictionary_encode, split_words
from riskloom.runtime.files import Location

# Document separator: the end token of one document and the initial context of the next.
BOUNDARY_ID = 0

_UNKNOWN, _FIRST_WORD = 1, 2
_BLOCK_BYTES = 6 * 1024 * 1024
_WORDS_PER_BUCKET = 500_000
_BLOCK_SCHEMA = f"{BLOCK} long, doc_ids array<long>, lengths binary, tokens binary"


@dataclass(frozen=True)
class UnigramStats:
    """Training corpus totals. ``tokens`` and ``types`` include the end-of-document token."""

    documents: int
    tokens: int
    types: int

    def probability(self, counts: np.ndarray | int) -> np.ndarray:
        """Return unigram probabilities with add-0.5 smoothing, including the unknown token."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary with one ``table`` row per hash bucket, its words sorted by descending count."""

    table: DataFrame
    buckets: int
    unigrams: UnigramStats

    @classmethod
    def fit(cls, blocks: DataFrame, target: Location) -> "Vocabulary":
        """Count words across all blocks and write the vocabulary to ``target``."""
        totals = blocks.selectExpr("sum(size(doc_ids))", "sum(types)").first()
        n_docs, n_block_types = (total or 0 for total in totals)
        buckets = 1 + n_block_types // _WORDS_PER_BUCKET
        schema = f"{payload_schema('words', 'counts')}, tokens long, types long"
        word_counts = tasks.map_groups(
            _partition_words(blocks, buckets), DESTINATION, _count, schema
        )
        table = tasks.store_at(word_counts, target)
        n_words, n_types = (
            total or 0 for total in table.groupBy().sum("tokens", "types").first()
        )
        return cls(
            table,
            buckets,
            UnigramStats(n_docs, n_words + n_docs, n_types + (n_docs > 0)),
        )

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Map each block's ``tokens`` to vocabulary ids, prefixing documents with ``BOUNDARY_ID``.

        For each document, ``n_known`` counts the tokens seen in training, and ``base_scores`` sums
        the log10 unigram probabilities of all its tokens.
        """
        word_ids = tasks.map_cogroups(
            _partition_words(blocks, self.buckets).drop("counts"),
            self.table,
            DESTINATION,
            partial(_lookup_word_ids, buckets=self.buckets),
            f"{BLOCK} long, numbers binary, ids binary, counts binary",
        )
        remap = partial(_remap_token_ids, unigrams=self.unigrams)
        schema = f"{_BLOCK_SCHEMA}, n_known array<long>, base_scores array<double>"
        token_blocks = blocks.drop("words")
        return tasks.map_cogroups(
            token_blocks, tasks.materialize(word_ids), BLOCK, remap, schema
        )


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Materialize blocks of whole documents; ``tokens`` index the block's distinct ``words``."""
    schema = f"{_BLOCK_SCHEMA}, words binary, types long"
    texts = docs.select(doc_id(), text_or_empty())
    blocks = tasks.map_blocks(texts, _encode_block, schema, "text", _BLOCK_BYTES)
    return tasks.materialize(blocks, tasks.BLOCK_WRITE_OPTIONS)


def _encode_block(docs: pa.RecordBatch) -> Columns:
    words, offsets = split_words(pc.ascii_lower(docs["text"]))
    distinct, tokens = dictionary_encode(words)
    return {
        "doc_ids": [docs["doc_id"].to_pylist()],
        "lengths": encode_varints(np.diff(offsets)),
        "tokens": encode_varints(tokens),
        "words": _concat_words(distinct, [0, len(distinct)]),
        "types": [len(distinct)],
    }


def _partition_words(blocks: DataFrame, buckets: int) -> DataFrame:
    def partition_block(block: pa.RecordBatch) -> Columns:
        words, _ = split_words(block["words"])
        bucket_ids, local_ids = sort_with_order(Texts.of(words).hashes() % buckets)
        offsets = run_offsets(bucket_ids)
        counts = np.bincount(decode_varints(block["tokens"]))
        return {
            DESTINATION: bucket_ids[offsets[:-1]],
            BLOCK: pa.repeat(block[BLOCK][0], len(offsets) - 1),
            "words": _concat_words(words.take(local_ids), offsets),
            "numbers": encode_varints(local_ids, offsets),
            "counts": encode_varints(counts[local_ids], offsets),
        }

    schema = f"{payload_schema('words', 'numbers', 'counts')}, {BLOCK} long"
    return tasks.map_rows(
        blocks.select(BLOCK, "words", "tokens"), partition_block, schema
    )


def _count(bucket: pa.Table) -> Columns:
    partial_counts = {
        "word": split_words(bucket["words"])[0],
        "count": decode_varints(bucket["counts"]),
    }
    totals = (
        pa.table(partial_counts)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    ranked = totals.sort_by([("count_sum", "descending"), ("word", "ascending")])
    counts = ranked["count_sum"].to_numpy()
    return {
        DESTINATION: bucket[DESTINATION][:1],
        "words": _concat_words(ranked["word"].combine_chunks(), [0, len(ranked)]),
        "counts": encode_varints(counts),
        "tokens": [counts.sum()],
        "types": [len(counts)],
    }


def _lookup_word_ids(asked: pa.Table, bucket: pa.Table, buckets: int) -> Columns:
    words, offsets = split_words(asked["words"])
    ranks = pc.index_in(words, split_words(bucket["words"])[0]).fill_null(-1).to_numpy()
    ids = _FIRST_WORD + ranks.astype(np.int64) * buckets + asked[DESTINATION][0].as_py()
    return {
        BLOCK: asked[BLOCK],
        "numbers": asked["numbers"],
        "ids": encode_varints(np.where(ranks < 0, _UNKNOWN, ids), offsets),
        "counts": encode_varints(
            np.append(decode_varints(bucket["counts"]), 0)[ranks], offsets
        ),
    }


def _remap_token_ids(
    block: pa.Table, answers: pa.Table, unigrams: UnigramStats
) -> Columns:
    _, order = sort_with_order(decode_varints(answers["numbers"]))
    ids, counts = (decode_varints(answers[name])[order] for name in ("ids", "counts"))
    tokens = decode_varints(block["tokens"])
    offsets = offsets_of(decode_varints(block["lengths"]))
    word_scores = np.log10(unigrams.probability(counts))
    end_score = np.log10(unigrams.probability(unigrams.documents))
    return {
        **{name: block[name] for name in (BLOCK, "doc_ids", "lengths")},
        "tokens": encode_varints(np.insert(ids[tokens], offsets[:-1], BOUNDARY_ID)),
        "n_known": [run_sums((counts > 0)[tokens], offsets) + (unigrams.documents > 0)],
        "base_scores": [run_sums(word_scores[tokens], offsets) + end_score],
    }


def _concat_words(words: pa.Array, offsets: np.ndarray | list[int]) -> pa.Array:
    word_lists = pa.LargeListArray.from_arrays(offsets, words)
    return pc.binary_join(word_lists, pa.scalar(" ", words.type))
