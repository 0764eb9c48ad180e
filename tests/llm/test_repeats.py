"""Prefix doubling removes exactly the same bytes as a brute-force sliding-window reference."""

import random
import re

import pytest

from riskloom.llm.repeats import doubling, screening
from riskloom.llm.repeats.removal import find_repeats, remove_repeated_spans
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support.comparison import assert_rows


def reference_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[start : start + window]] < doc_id:
                repeat_mask[start : start + window] = b"x" * window
        spans = [run.span() for run in re.finditer(b"x+", repeat_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )


def test_matches_reference_for_near_duplicates_shared_passages_and_edge_cases(frame):
    rng = random.Random(0)
    passage = generate_text(0, 70)
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[7:],
        "y" * 49,
        "y" * 49,
        "z" * 50,
        "z" * 50,
    ]
    for seed in range(2, 60):
        words = generate_text(seed % 6 + 100, 300).split()
        words[rng.randrange(300)] = "é" * seed
        texts += [
            " ".join(words),
            f"{generate_text(seed, 20)} {passage[seed:]} {generate_text(-seed, 9)}",
        ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    same_id_text = generate_text(200, 30)
    rows += [
        (None, passage),
        (2**62, passage),
        (500, same_id_text + same_id_text),
        (500, same_id_text),
        (500, passage),
    ]
    rows += rows[-1:]
    result_rows = find_repeats(frame(rows, DOCS_SCHEMA)).drop("text").collect()
    actual = [
        (row.doc_id, list(map(tuple, row.repeats)), row.remaining)
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(reference_repeats(rows, 50), key=repr)


@pytest.mark.parametrize("window", [8, 19])
def test_matches_reference_when_ties_span_many_blocks_and_ranges(
    frame, window, monkeypatch
):
    monkeypatch.setattr(doubling, "_BLOCK_BYTES", 500)
    monkeypatch.setattr(doubling, "_PAIRS_PER_RANGE", 300)
    monkeypatch.setattr(screening, "_RUNS_PER_BUCKET", 300)
    rng = random.Random(window)
    texts = ("".join(rng.choices("aab", k=rng.randrange(120))) for _ in range(150))
    rows = list(enumerate(texts))
    actual = find_repeats(frame(rows, DOCS_SCHEMA), window).drop("text").collect()
    assert sorted(actual) == list(reference_repeats(rows, window))


def test_span_removal_preserves_valid_utf8_and_input_columns(frame):
    passage = generate_text(0, 20)
    # The three accented letters share their first byte, and é and ĩ their second.
    rows = [(1, f"é{passage}è", 1, 1), (2, f"aĩ{passage}êb", 2, 2), (3, passage, 3, 3)]
    docs = frame([*rows, (4, None, 4, 4)], f"{DOCS_SCHEMA}, starts int, touched int")
    assert_rows(
        remove_repeated_spans(docs), [rows[0], (2, "ab", 2, 2), (4, None, 4, 4)]
    )


def test_empty_input_returns_no_repeats_and_undersized_window_is_rejected(frame):
    assert find_repeats(frame([], DOCS_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="window"):
        find_repeats(frame([], DOCS_SCHEMA), window=7)
