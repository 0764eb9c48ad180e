"""Peak task memory does not grow with partition size."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from riskloom.llm.common import tasks
from riskloom.llm.common.key_ranges import sample_range_bounds

MEGABYTE = 2**20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def blocks(spark, size=MEGABYTE):
    content = f"binary(repeat(string(id % 10), {size})) AS content"
    return spark.range(24, numPartitions=1).selectExpr(f"id AS {tasks.BLOCK}", content)


def test_materialize_processes_large_rows_in_small_batches(spark):
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    batch_sizes_df = tasks.map_partitions(
        blocks(spark),
        lambda batches: ({"held": [len(batch)]} for batch in batches),
        "held long",
    )
    batch_sizes = [row.held for row in tasks.materialize(batch_sizes_df).collect()]
    assert sum(batch_sizes) == 24 and max(batch_sizes) <= 5
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == original_limit


def test_range_bounds_are_sampled_from_small_batches(spark):
    def get_buffer_size(block):
        return [np.full(8, block["content"].buffers()[2].size)]

    assert (
        sample_range_bounds(blocks(spark), get_buffer_size, 1, 1).max() <= 5 * MEGABYTE
    )


def test_writer_omits_min_max_statistics_for_block_content(spark, folder):
    target = folder / "blocks"
    assert (
        tasks.store_at(blocks(spark, 10), target, tasks.BLOCK_WRITE_OPTIONS).count()
        == 24
    )
    (file,) = Path(target.path.removeprefix("file:")).glob("*.parquet")
    statistics = pq.read_metadata(file).row_group(0).column(1).statistics
    assert statistics is None or not statistics.has_min_max
