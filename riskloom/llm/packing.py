"""Pack tokenised documents into training sequences using bounded-space best-fit bin packing."""

import json
import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from riskloom.llm.bpe import chunks
from riskloom.llm.bpe.chunks import ID_BYTES
from riskloom.llm.common.arrays import run_offsets
from riskloom.llm.common.rows import ROW, doc_id, unwrap_row, text_or_empty, wrap_row
from riskloom.llm.common.tasks import Columns, make_arrow_udf, map_partitions
from riskloom.runtime.files import Location

CAPACITY = 2048
MAX_OPEN_BINS = 1024
# Shards are packed independently, and each leaves some bins partially filled.
DOCUMENTS_PER_SHARD = 32_768

# Buffer this many pieces per open bin, then place them in descending order of length.
_BUFFERED_PIECES_PER_BIN = 2
_BINS_PER_SHARD = 2**32


class BinPacker:
    """A best-fit bin packer with at most ``max_open_bins`` open bins.

    Bit ``f`` of the bitset is set if an open bin has ``f`` free slots.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._limit = max_open_bins
        self._by_free_space: dict[int, list[int]] = {}
        self._bitset = 0
        self._open = 0
        self._begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one, and return the bin id and offset.

        If a new bin would exceed the open-bin limit, the fullest bin is closed permanently.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if candidates := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidates)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            free_space, bin_id = self._capacity, self._begun
            self._begun += 1
        if free_space > length:
            self._by_free_space.setdefault(free_space - length, []).append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: Location, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and binary ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than ``capacity``. An empty
    text yields only ``end_id``. Duplicate rows and null ids are processed like any other row.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        _CachedTokenizer(tokenizer_file.read_text())
    )
    tokenize_udf = make_arrow_udf(
        spark,
        lambda texts: tokenizer.value.encode(texts),
        "ids binary",
        chunks.ENCODING_SLICE_BYTES,
    )
    ids = concat(
        tokenize_udf(text_or_empty())["ids"], lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    n_tokens = f"(length(whole) DIV {ID_BYTES})"
    ends = f"sequence(({n_tokens} - 1) % {capacity} + 1, {n_tokens}, {capacity})"
    start = f"greatest(stop - {capacity}, 0)"
    length = f"least(stop, {capacity})"
    ids_slice = (
        f"substring(whole, int({ID_BYTES} * {start} + 1), int({ID_BYTES} * {length}))"
    )
    piece = f"struct(piece, {start} AS start, {length} AS length, {ids_slice} AS ids)"
    # Bind the ids to a lambda argument so they are read once rather than once per piece.
    pieces = f"transform(array(ids), whole -> transform({ends}, (stop, piece) -> {piece}))[0]"
    return docs.select(doc_id(), ids.alias("ids")).selectExpr(
        "doc_id", f"inline({pieces})"
    )


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate the number of shards to use when packing ``docs``."""
    return 1 + docs.count() // DOCUMENTS_PER_SHARD


def pack_sequences(
    pieces: DataFrame,
    lanes: int,
    capacity: int = CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows of ``doc_id``, ``piece``, ``length``.

    A hash of those columns assigns each piece to one of ``lanes`` shards and sets its sort order,
    so the result is independent of input partitioning and task retries are deterministic. Each
    shard is packed in a streaming pass with bounded lookahead.
    """
    if lanes < 1 or open_bins < 1:
        raise ValueError("lanes and open_bins must be at least 1")
    piece_hash = xxhash64("doc_id", "piece", "length")
    sorted_pieces = (
        wrap_row(
            pieces, lane=pmod(piece_hash, lanes), turn=piece_hash, length=col("length")
        )
        .repartition("lane")
        .sortWithinPartitions("lane", "turn", xxhash64(ROW))
    )
    schema = (
        f"{sorted_pieces.select(ROW).schema.toDDL()}, sequence_id long, offset long"
    )
    packed = map_partitions(
        sorted_pieces, partial(_pack_shards, capacity, open_bins), schema
    )
    return unwrap_row(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``: ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            _concat_binary(col("pieces.ids")).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _concat_binary(parts: Column) -> Column:
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _pack_shards(
    capacity: int, open_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), lambda batch: batch["lane"][0].as_py()
    ):
        packer = BinPacker(capacity, open_bins)
        for pieces in _rebatch(shard_batches, _BUFFERED_PIECES_PER_BIN * open_bins):
            lengths = pieces["length"].fill_null(0).to_numpy()
            bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
            for row in np.argsort(-lengths, kind="stable"):
                bin_ids[row], offsets[row] = packer.place(int(lengths[row]))
            sequence_ids = shard * _BINS_PER_SHARD + bin_ids
            yield {ROW: pieces[ROW], "sequence_id": sequence_ids, "offset": offsets}


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["lane"].to_numpy())):
            yield batch[start:end]


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of exactly ``size`` rows, then any remainder, regardless of input batching."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        cutoff = len(rows) - len(rows) % size
        yield from (rows[start : start + size] for start in range(0, cutoff, size))
        pending = rows[cutoff:].to_batches() if cutoff < len(rows) else []
    if pending:
        yield pa.Table.from_batches(pending)


class _CachedTokenizer:
    """A ``tokenizers`` wrapper. Plain byte-level tokenizers encode each distinct word only once."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> Columns:
        return {"ids": self._encoder.encode(texts).to_arrow()}

    @cached_property
    def _encoder(self) -> chunks.ChunkEncoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_chunks(texts: list[bytes]) -> list[list[int]]:
            decoded = [text.decode(errors="replace") for text in texts]
            encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
            return [encoding.ids for encoding in encodings]

        return chunks.ChunkEncoder(encode_chunks, self._joining_bytes())

    def _joining_bytes(self) -> bytes:
        """Return the bytes that make a preceding space an unsafe split point."""
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        is_plain_byte_level = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                " " in token["content"] or token["rstrip"] for token in added_tokens
            )
        )
        if not is_plain_byte_level:
            return chunks.ALL_BYTES
        return chunks.WHITESPACE_LEAD_BYTES + bytes(
            token["content"].encode()[0] for token in added_tokens
        )
