"""SimHash fingerprints and connected components match a brute-force pairwise reference."""

import random

import pytest
import xxhash

from riskloom.llm.common.components import connected_components
from riskloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_copies,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    split_words,
)
from tests.support.comparison import assert_rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    majority_bits = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )


def reference_groups(fingerprints):
    groups = []
    for bits in set(fingerprints):
        adjacent = [
            g for g in groups if any(((bits ^ b) % 2**64).bit_count() <= 3 for b in g)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {bits}.union(*adjacent)
        ]
    return {bits: group for group in groups for bits in group}


def test_near_duplicate_groups_match_pairwise_reference(frame):
    near_duplicates = [
        generate_text(seed, 400) + f" ending {variant}"
        for seed in range(8)
        for variant in range(6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        generate_text(0, 400).upper(),
        generate_text(9, 20_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    groups = reference_groups(fingerprints)
    component_ids = [
        min(map(fingerprints.index, groups[bits])) for bits in fingerprints
    ]
    assert len(set(component_ids)) < len(set(fingerprints))
    expected = zip(range(len(texts)), fingerprints, component_ids)
    assert_rows(find_near_copies(frame(enumerate(texts), DOCS_SCHEMA)), expected)


def test_splitting_oversized_cells_preserves_connected_components(frame):
    rng, fingerprints = random.Random(0), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(250):
            flips = rng.sample(range(64), rng.randrange(7))
            fingerprints.add(to_signed_int64(centre ^ sum(1 << bit for bit in flips)))
    fingerprints_df = frame([(bits,) for bits in fingerprints], "fingerprint long")
    roots = [
        (bits, min(group)) for bits, group in reference_groups(fingerprints).items()
    ]
    actual = connected_components(
        find_near_duplicate_edges(fingerprints_df, cell_size=32)
    )
    assert_rows(actual, [(bits, root) for bits, root in roots if bits != root])


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(frame):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    expected = [
        (2, text_a, "own", 1),
        (None, text_b, None, 2),
        (2, text_c, "", 3),
        (4, None, "", 4),
    ]
    duplicates = [
        expected[0],
        (None, text_a, "x", 5),
        (7, text_a.upper(), "x", 6),
        (5, " ", "x", 7),
    ]
    docs = frame(expected + duplicates, f"{DOCS_SCHEMA}, fingerprint string, first int")
    assert_rows(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_groups(frame):
    assert find_near_copies(frame([], DOCS_SCHEMA)).count() == 0


def test_rejects_cell_size_too_small_to_split(frame):
    with pytest.raises(ValueError, match="cell_size"):
        find_near_duplicate_edges(
            frame([], "fingerprint long"), max_distance=5, cell_size=16
        )
