"""Test that block tables use small row groups for decoding, however many rows a task writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm.common import tasks
from riskloom.llm.common.parcels import DESTINATION
from riskloom.llm.ngrams import vocabulary
from riskloom.llm.repeats import doubling
from riskloom.llm.repeats.removal import find_repeats
from tests.llm.corpus import DOCS_SCHEMA, generate_text
from tests.llm.test_repeats import reference_repeats

ROWS = [
    (doc_id, f"{generate_text(doc_id % 10, 150)} {generate_text(100 + doc_id, 5)}")
    for doc_id in range(30)
]


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the number of blocks in each Parquet row group written."""
    sizes, original_store_at = [], tasks.store_at

    def store_and_record_sizes(df, target, *options):
        stored = original_store_at(df, target, *options)
        if tasks.BLOCK in df.columns and DESTINATION not in df.columns:
            for file in Path(target.path.removeprefix("file:")).glob("*.parquet"):
                footer = pq.read_metadata(file)
                sizes.extend(
                    footer.row_group(n).num_rows for n in range(footer.num_row_groups)
                )
        return stored

    monkeypatch.setattr(tasks, "store_at", store_and_record_sizes)
    monkeypatch.setattr(doubling, "_BLOCK_BYTES", 300)
    monkeypatch.setattr(vocabulary, "_BLOCK_BYTES", 300)
    return sizes


def test_rank_blocks_use_small_row_groups(frame, group_sizes):
    actual = find_repeats(frame(ROWS, DOCS_SCHEMA)).drop("text").collect()
    assert sorted(actual) == list(reference_repeats(ROWS, 50))
    assert sum(group_sizes) > 30 and max(group_sizes) <= 4


def test_word_blocks_use_small_row_groups(frame, group_sizes):
    vocabulary.build_word_blocks(frame(ROWS, DOCS_SCHEMA).coalesce(1))
    assert sum(group_sizes) == len(ROWS) and max(group_sizes) <= 4


def test_suffix_array_dedup_uses_small_row_groups(spark, frame, group_sizes):
    actual = corpus_pipeline.suffix_array_dedup(
        spark, frame(ROWS, DOCS_SCHEMA), ""
    ).collect()
    expected = [
        (doc_id, deduped.decode(), len(deduped))
        for doc_id, _, deduped in reference_repeats(ROWS, 50)
    ]
    assert sorted(actual) == expected
    assert sum(group_sizes) > 30 and max(group_sizes) <= 4
