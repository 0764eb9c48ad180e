"""Test that prefix-table BPE matches tiktoken, decodes losslessly and stays correct after edits."""

import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from riskloom.llm import queries
from riskloom.llm.bpe import chunks, codec
from riskloom.llm.bpe.prefixes import MergeRanks, PrefixTable
from riskloom.llm.common.texts import Texts
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support.plans import shuffles

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def encoding(spark):
    return codec.Encoding.read(queries.tokenizer_file(spark, queries.RANKS_FILE))


def to_tiktoken_encoding(encoding):
    return tiktoken.Encoding(
        "test",
        pat_str=encoding.pattern,
        mergeable_ranks=encoding.ranks,
        special_tokens={},
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", min_size=6, max_size=30), min_size=1, max_size=4),
)
def test_prefix_table_matches_tiktoken_for_arbitrary_ranks_and_edits(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    reference = to_tiktoken_encoding(codec.Encoding(ranks, ".+"))
    table = PrefixTable(MergeRanks(ranks))
    for text in texts:
        table.change_to(text.encode())
        assert table.tokens() == reference.encode_ordinary(text)
    table.append(b"abba")
    assert table.tokens() == reference.encode_ordinary(texts[-1] + "abba")


def test_edge_case_long_and_random_texts_round_trip_and_match_tiktoken(frame, encoding):
    rng = random.Random(0)
    alphabet = "  \n\t  'stre1é日🙂.!"
    random_texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 30_000), "x" * 20_000]
    docs = frame([(None, text) for text in texts * 2], DOCS_SCHEMA)
    rows = codec.decode(codec.encode(docs, encoding), encoding).collect()
    reference = to_tiktoken_encoding(encoding)
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert unpack_token_ids(row) == reference.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(unpack_token_ids(row)),
            (row.text or "").encode(),
        )


def test_custom_pattern_is_applied_to_whole_texts(frame, encoding):
    line_encoding = codec.Encoding(encoding.ranks, r"[^\n]+|\n")
    for row in codec.encode(
        frame(enumerate(EDGE_CASE_TEXTS), DOCS_SCHEMA), line_encoding
    ).collect():
        assert unpack_token_ids(row) == to_tiktoken_encoding(
            line_encoding
        ).encode_ordinary(row.text or "")


def test_edit_returns_token_ids_of_edited_text(frame, encoding):
    rng = random.Random(1)
    edits = [(None, None, None, "new"), ("app", None, None, "le pie")]
    for _ in range(400):
        text = "".join(
            rng.choices(["the", "re", " ", "  ", "\n", "'s", "1", "."], k=25)
        )
        start = rng.randrange(len(text) + 2)
        replacement = rng.choice([None, " ", "x", " y ", "\n", "é"])
        edits.append((text, start, start + rng.randrange(6), replacement))
    encoded_df = codec.encode(
        frame(edits, "text string, a int, b int, new string"), encoding
    )
    reference = to_tiktoken_encoding(encoding)
    for row in codec.edit(
        encoded_df, encoding, col("a"), col("b"), col("new")
    ).collect():
        text = row.text or ""
        edited = (
            text[: row.a] + (row.new or "") + ("" if row.b is None else text[row.b :])
        )
        assert unpack_token_ids(row) == reference.encode_ordinary(edited)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "_CACHED_CHUNKS", 5)
    encoder = chunks.ChunkEncoder(lambda texts: [list(text) for text in texts], b"")
    for seed in range(4):
        text = np.frombuffer(generate_text(seed, 50, vocabulary=20).encode(), np.uint8)
        ids = encoder.encode(Texts(text, np.array([0, len(text)])).to_arrow())
        assert ids.data.view("<u4").tolist() == text.tolist()


def test_round_trip_overwrites_existing_output_columns_without_shuffle(frame, encoding):
    docs = frame(
        [(1, "hi", "old", 2, 3)], f"{DOCS_SCHEMA}, IDS string, row int, result int"
    )
    result_df = codec.round_trip(docs, encoding)
    assert result_df.columns == [
        "doc_id",
        "text",
        "ids",
        "row",
        "result",
        "n_tokens",
        "decoded",
    ]
    assert shuffles(result_df) == 0
    assert result_df.first().decoded == b"hi"
    assert codec.round_trip(frame([], DOCS_SCHEMA), encoding).count() == 0


def test_rejects_unknown_ids_and_incomplete_vocabularies(frame, encoding):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        codec.decode(frame([(b"\xff\xff\xff\x00",)], "ids binary"), encoding).collect()
    with pytest.raises(ValueError, match="every byte"):
        codec.Encoding({b"a": 0})
