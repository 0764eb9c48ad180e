"""Packing places each token once and matches a reference best fit with the same open-bin limit."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.packing import (
    BinPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support.comparison import assert_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bin_packer_matches_best_fit_with_fullest_bin_eviction(lengths, max_open_bins):
    packer = BinPacker(20, max_open_bins)
    open_loads = []
    loads = Counter()
    for length in lengths:
        load = max((load for load in open_loads if load + length <= 20), default=0)
        if load:
            open_loads.remove(load)
        elif len(open_loads) == max_open_bins and length < 20:
            open_loads.remove(max(open_loads))
        if load + length < 20:
            open_loads.append(load + length)
        bin_id, offset = packer.place(length)
        assert offset == load == loads[bin_id]
        loads[bin_id] += length


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_splits_only_long_documents_with_remainder_in_first_piece(spark, frame, name):
    file = queries.tokenizer_file(spark, name)
    tokenizer = Tokenizer.from_str(file.read_text())
    expected = []
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 3000), " a" * 63, " a" * 64]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -64)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            piece_tokens = np.array(ids[start:end], "<u4")
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert_rows(
        tokenize_and_split(frame(rows, DOCS_SCHEMA), file, capacity=64), expected
    )


def test_sequences_contain_their_pieces_without_gaps(spark, frame):
    docs = frame(
        [(i % 90, generate_text(i % 90, i % 45)) for i in range(100)], DOCS_SCHEMA
    )
    pieces = tokenize_and_split(
        docs, queries.tokenizer_file(spark, queries.TOKENIZER_FILE), capacity=64
    )
    packed = pack_sequences(pieces, lanes=3, capacity=64, open_bins=4)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    packed_rows = packed.collect()
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == sum(
        len(row.ids) for row in pieces.collect()
    )
    for row in packed_rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_packing_is_efficient_and_unaffected_by_partitioning_or_conflicting_columns(
    frame,
):
    rng = random.Random(0)
    rows = [
        (n, 0, min(int(rng.expovariate(1 / 600)) + 1, 2048), 7, 8)
        for n in range(20_000)
    ]
    pieces = frame(rows, f"{PIECES_SCHEMA}, lane int, offset int")
    packed_rows = pack_sequences(pieces, lanes=1).collect()
    assert sorted(packed_rows) == sorted(
        pack_sequences(pieces.repartition(5), lanes=1).collect()
    )
    assert (
        len({row.sequence_id for row in packed_rows})
        < 1.001 * sum(row[2] for row in rows) / 2048
    )
    assert {row.lane for row in packed_rows} == {7}


def test_empty_input_returns_no_sequences_and_oversized_pieces_are_rejected(frame):
    assert pack_sequences(frame([], PIECES_SCHEMA), lanes=2).count() == 0
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        BinPacker(8, 2).place(9)
