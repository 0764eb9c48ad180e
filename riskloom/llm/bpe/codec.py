"""Encode, decode and edit text columns with a rank file, producing tiktoken-compatible token IDs.

``ids`` columns are binary, packed as the little-endian unsigned 32-bit integers that trainers read.
Special tokens are not recognised and are encoded as ordinary text. Rows are processed
independently, so there is no shuffle and duplicate rows are preserved.
"""

import base64
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom.llm.bpe import chunks
from riskloom.llm.bpe.chunks import ID_BYTES, SPLIT_PATTERN
from riskloom.llm.bpe.prefixes import MergeRanks, PrefixTable
from riskloom.llm.common.rows import ROW, unwrap_row, text_or_empty, wrap_row
from riskloom.llm.common.tasks import Columns, make_arrow_udf
from riskloom.llm.common.texts import Texts
from riskloom.runtime.files import Location

_ENCODED_SCHEMA = "ids binary, n_tokens long"


@dataclass(frozen=True)
class Encoding:
    """BPE token ranks and the pre-tokenisation pattern, whose matches are encoded separately."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, file: Location, pattern: str = SPLIT_PATTERN) -> "Encoding":
        """Read a file with one base64 token and its rank per line."""
        lines = (line.split() for line in file.read_text().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, encoding: Encoding) -> DataFrame:
    """Tokenise ``text``, adding the token IDs as ``ids`` and the token count as ``n_tokens``."""
    return _apply_codec(docs, encoding, _Codec.encode, _ENCODED_SCHEMA, text_or_empty())


def decode(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column.

    Null ``ids`` are treated as empty. An unknown token ID fails the job.
    """
    return _apply_codec(df, encoding, _Codec.decode, "decoded binary", col("ids"))


def round_trip(docs: DataFrame, encoding: Encoding) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one pass to validate a vocabulary on a corpus."""
    return _apply_codec(
        docs,
        encoding,
        _Codec.round_trip,
        f"{_ENCODED_SCHEMA}, decoded binary",
        text_or_empty(),
    )


def edit(
    df: DataFrame, encoding: Encoding, start: Column, end: Column, replacement: Column
) -> DataFrame:
    """Update ``ids`` and ``n_tokens`` as if the bytes from ``start`` to ``end`` had been replaced.

    Only the words around the edit are re-encoded. Offsets that are null or past the end resolve to
    the end of the text, so they append. A null replacement deletes the range.
    """
    edit_columns = [start.cast("long"), end.cast("long"), replacement.cast("binary")]
    return _apply_codec(
        df, encoding, _Codec.edit, _ENCODED_SCHEMA, col("ids"), *edit_columns
    )


def _apply_codec(
    df: DataFrame,
    encoding: Encoding,
    step: Callable[..., Columns],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    spark = df.sparkSession
    # Workers cache broadcast values, so the codec's lookup tables are reused across tasks.
    codec = spark.sparkContext.broadcast(_Codec(encoding))
    codec_udf = make_arrow_udf(
        spark,
        lambda *columns: step(codec.value, *columns),
        schema,
        chunks.ENCODING_SLICE_BYTES,
    )
    result_df = wrap_row(df, result=codec_udf(*inputs)).select(ROW, "result.*")
    return unwrap_row(result_df, *StructType.fromDDL(schema).names)


class _Codec:
    """Encoder and decoder state for one encoding, local to a Python worker."""

    def __init__(self, encoding: Encoding) -> None:
        self._ranks = encoding.ranks
        self._pattern = regex.compile(encoding.pattern)
        is_default_pattern = encoding.pattern == SPLIT_PATTERN
        self._joining = (
            chunks.WHITESPACE_LEAD_BYTES if is_default_pattern else chunks.ALL_BYTES
        )

    def encode(self, texts: pa.Array) -> Columns:
        ids = self._encoder.encode(texts)
        return {"ids": ids.to_arrow(), "n_tokens": ids.lengths // ID_BYTES}

    def decode(self, ids: pa.Array) -> Columns:
        packed = Texts.of(ids)
        tokens = self._spell(packed.data.view("<u4"))
        texts = Texts(tokens.data, tokens.offsets[packed.offsets // ID_BYTES])
        return {"decoded": texts.to_arrow()}

    def round_trip(self, texts: pa.Array) -> Columns:
        encoded = self.encode(texts)
        return {**encoded, **self.decode(encoded["ids"])}

    def edit(self, *columns: pa.Array) -> Columns:
        edited = [
            self._edit(*row) for row in zip(*(column.to_pylist() for column in columns))
        ]
        return {"ids": edited, "n_tokens": [len(ids) // ID_BYTES for ids in edited]}

    def _edit(
        self,
        packed: bytes | None,
        start: int | None,
        end: int | None,
        replacement: bytes | None,
    ) -> bytes:
        ids = np.frombuffer(packed or b"", "<u4")
        tokens = self._spell(ids)
        text = tokens.data.tobytes()
        offsets = tokens.offsets
        start = len(text) if start is None else min(max(start, 0), len(text))
        end = len(text) if end is None else min(max(end, start), len(text))

        def is_chunk_boundary(offset: int) -> bool:
            pair = text[offset : offset + 2]
            return (
                len(pair) == 2 and pair[0] == ord(" ") and pair[1] not in self._joining
            )

        left_indices = range(np.searchsorted(offsets, start - 1) - 1, 0, -1)
        right_indices = range(np.searchsorted(offsets, end), len(ids))
        first = next((i for i in left_indices if is_chunk_boundary(offsets[i])), 0)
        last = next(
            (i for i in right_indices if is_chunk_boundary(offsets[i])), len(ids)
        )
        window = (
            text[offsets[first] : start]
            + (replacement or b"")
            + text[end : offsets[last]]
        )
        window_ids = np.array(self._encode_chunks([window])[0], "<u4")
        return b"".join(
            part.tobytes() for part in (ids[:first], window_ids, ids[last:])
        )

    def _encode_chunks(self, texts: list[bytes]) -> list[list[int]]:
        encoded: dict[bytes, list[int]] = {text: [] for text in texts}
        table = self._table
        # Sort so that consecutive texts share prefixes and can reuse prefix table entries.
        for text in sorted(encoded):
            for match in self._pattern.findall(text.decode(errors="surrogateescape")):
                piece = match.encode(errors="surrogateescape")
                if piece in self._ranks:
                    encoded[text].append(self._ranks[piece])
                else:
                    table.change_to(piece)
                    encoded[text] += table.tokens()
        return [encoded[text] for text in texts]

    def _spell(self, ids: np.ndarray) -> Texts:
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return Texts.of(tokens)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by ID, with nulls for unused IDs and a trailing null sentinel."""
        by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 2)], pa.large_binary()
        )

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(MergeRanks(self._ranks))

    @cached_property
    def _encoder(self) -> chunks.ChunkEncoder:
        return chunks.ChunkEncoder(self._encode_chunks, self._joining)
