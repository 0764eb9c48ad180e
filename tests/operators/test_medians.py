import math
import random
import statistics
from math import inf, nan

import pytest

from riskloom.operators import medians
from riskloom.operators.medians import Median, compute_exact_medians
from tests.support.plans import broadcasts, disable_partition_coalescing


def edge_case_groups():
    rng = random.Random(3)
    return {
        "wide": [rng.lognormvariate(0, 20) * rng.choice([-1, 1]) for _ in range(1001)],
        "packed": [1e12 + rng.random() for _ in range(1000)],
        "adjacent": [1 + index * 2**-52 for index in range(400)],
        "ties": [rng.choice([0.0, 0.0, 2.5, -7.0]) for _ in range(600)],
        "gap": [rng.random() for _ in range(150)]
        + [1e6 + rng.random() for _ in range(150)],
        "infinite": [inf] * 150 + [1.0] * 100,
        "undefined": [inf, -inf] * 100,
        "sparse": [None, nan] * 100 + [3.0, 4.0],
        "empty": [None] * 200,
        "small": [4.0, 1.0],
    }


def brute_force(values):
    non_missing = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    median = statistics.median(non_missing) if non_missing else nan
    return None if math.isnan(median) else median


@pytest.mark.parametrize(
    ("limit", "broadcast"),
    [(10**6, True), (100, True), (100, False)],
    ids=["in one task", "thinned out", "thinned out without broadcasts"],
)
def test_exact_medians_match_brute_force(spark, frame, monkeypatch, limit, broadcast):
    monkeypatch.setattr(medians, "MAX_VALUES_PER_GROUP", limit)
    groups = edge_case_groups()
    rows = [
        (key, *item) for key, values in groups.items() for item in enumerate(values)
    ]
    df = frame(rows + [(None, 0, 1.0)] * 200, "k string, n int, v double")
    median_specs = {
        "plain": Median("v"),
        "size": Median("abs(v)"),
        "early": Median("v", "n < 99"),
    }
    with disable_partition_coalescing(spark), broadcasts(spark, allowed=broadcast):
        actual = compute_exact_medians(df, ["k"], median_specs).collect()
    expected = [
        (
            key,
            *map(
                brute_force,
                [values, [value and abs(value) for value in values], values[:99]],
            ),
        )
        for key, values in groups.items()
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
