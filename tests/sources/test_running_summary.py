import random
from math import inf, nan

import pytest

from riskloom.operators.summaries import Measures, summarise
from riskloom.sources.running_summary import RunningSummary
from riskloom.sources.versions import Version
from tests.support.comparison import assert_rows

SCHEMA = "k string, v double"
MEASURES = Measures(
    {"v": ["min", "max", "mean", "sum", "var", "std", "size", "count", "nunique"]},
    count=True,
)


@pytest.fixture
def deliveries():
    rng = random.Random(2)
    large_values = [
        [("large", 1e9 + rng.gauss(n, 1)) for _ in range(20)] for n in range(3)
    ]
    return [
        [
            *large_values[0],
            ("gaps", None),
            ("infinite", inf),
            ("signs", inf),
            ("again", 0.0),
            (None, 1),
        ],
        [
            *large_values[1],
            ("gaps", nan),
            ("infinite", 1),
            ("signs", -inf),
            ("again", -0.0),
            ("once", 2),
        ],
        [],
        [
            *large_values[2],
            ("gaps", 4),
            ("signs", 5),
            ("again", 0.0),
            ("again", 3),
            ("never", None),
        ],
    ]


def assert_equals_full_rebuild(summary, frame, batches):
    expected_df = summarise(frame(sum(batches, []), SCHEMA), ["k"], MEASURES)
    assert_rows(summary.read().select(*expected_df.columns), expected_df.collect())


def test_incremental_updates_match_full_rebuild_and_are_idempotent(
    frame, folder, deliveries
):
    summary = RunningSummary(folder, "k", MEASURES)
    for batch_index in [0, 1, 1, 2, 3, 0]:
        summary.absorb(frame(deliveries[batch_index], SCHEMA), f"d{batch_index}")
    assert_equals_full_rebuild(summary, frame, deliveries)
    subset_df = summary.read().where("k IN ('once', 'gaps')")
    assert_rows(subset_df.select("deliveries", "last_delivery"), [(1, "d1"), (3, "d3")])


def test_interrupted_totals_write_causes_no_data_loss(
    frame, folder, deliveries, monkeypatch
):
    summary = RunningSummary(folder, "k", MEASURES)
    summary.absorb(frame(deliveries[0], SCHEMA), "first")
    original_write = Version.write_parquet

    def fail_after_writing_totals(version, df):
        original_write(version, df)
        if "/totals/" in version.folder.path:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "write_parquet", fail_after_writing_totals)
        summary.absorb(frame(deliveries[1], SCHEMA), "second")
    assert_equals_full_rebuild(summary, frame, deliveries[:1])
    summary.absorb(frame(deliveries[1], SCHEMA), "second")
    assert_equals_full_rebuild(summary, frame, deliveries[:2])


def test_running_summary_rejects_median(folder):
    with pytest.raises(ValueError, match="running summary"):
        RunningSummary(folder, "k", Measures({"v": ["median"]}))
