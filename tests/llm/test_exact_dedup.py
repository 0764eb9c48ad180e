"""Test exact deduplication with the digest index, within a table and across incremental loads."""

import re

from riskloom.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_copies,
    text_digests,
)
from tests.llm.corpus import DOCS_SCHEMA
from tests.support.comparison import assert_rows
from tests.support.plans import broadcasts, get_physical_plan, shuffles

LONG_TEXT = "Long " * 200_000


def test_keeps_largest_id_and_ignores_only_ascii_case(frame):
    rows = [
        (1, "Abc"),
        (9, "aBC"),
        (5, "abc "),
        (2, "Éa"),
        (3, "éa"),
        (4, "ÉA"),
        (6, None),
    ]
    rows += [
        (7, ""),
        (7, ""),
        (None, "abc"),
        (None, "alone"),
        (10, LONG_TEXT),
        (11, LONG_TEXT.lower()),
    ]
    expected = [(1, 9, 3, False), (9, 9, 3, True), (5, 5, 1, True), (2, 4, 2, False)]
    expected += [
        (3, 3, 1, True),
        (4, 4, 2, True),
        (6, 7, 3, False),
        *[(7, 7, 3, True)] * 2,
    ]
    expected += [
        (None, 9, 3, False),
        (None, None, 1, True),
        (10, 11, 2, False),
        (11, 11, 2, True),
    ]
    assert_rows(
        find_copies(frame(rows, DOCS_SCHEMA), batches=3).drop("text_sha256"), expected
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark, frame):
    rows = [(1, "a", "x", 0), (2, "A", None, 1), (2, "A", None, 1), (2, "b", "y", 2)]
    rows += [(None, "c", "z", 3), (3, None, "w", 4)]
    docs = frame(rows, f"{DOCS_SCHEMA}, digest string, key int")
    with broadcasts(spark, allowed=False):
        deduped_df = drop_exact_duplicates(docs)
        assert shuffles(deduped_df) == 2
        assert_rows(deduped_df, rows[2:])


def test_incremental_dedup_drops_indexed_texts_and_is_idempotent(frame, folder):
    initial_df = frame([(1, "a"), (2, "b")], DOCS_SCHEMA)
    assert (
        drop_exact_duplicates(initial_df, DigestIndex.open(folder, 3), 1).count() == 2
    )
    index = DigestIndex.open(folder)
    incremental_df = frame([(3, "A"), (4, "c"), (5, "c")], DOCS_SCHEMA)
    assert_rows(drop_exact_duplicates(incremental_df, index, 1), [(5, "c")])
    index.merge_segments()
    assert_rows(drop_exact_duplicates(incremental_df, index, 1), [(5, "c")])
    assert_rows(index.entries().select("doc_id"), [(1,), (2,), (5,)])

    unseen_df = index.unseen(text_digests(incremental_df))
    assert len(re.findall("SortMergeJoin.*LeftAnti", get_physical_plan(unseen_df))) == 2
    assert shuffles(unseen_df) == 1


def test_empty_table_has_no_duplicates(frame):
    assert find_copies(frame([], DOCS_SCHEMA)).count() == 0
