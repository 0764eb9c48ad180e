import random
from dataclasses import replace
from math import inf, nan

import pytest

from riskloom.models.settings import FULL_TRAINING
from riskloom.models.training_table import TrainingTable


@pytest.fixture(scope="package")
def boosting():
    return replace(
        FULL_TRAINING.classifier,
        rounds=6,
        max_depth=2,
        min_leaf_rows=10,
        learning_rate=0.2,
    )


@pytest.fixture(scope="package")
def examples(frame):
    """Return examples where ``signal`` and the missingness of ``gappy`` correlate with ``y``."""
    rng = random.Random(0)
    rows = []
    for row_id in range(600):
        label = int(rng.random() < 0.3)
        is_missing = rng.random() < (0.7 if label else 0.2)
        nullable_value = rng.choice(
            [None, nan] if is_missing else [inf, -inf, 0.0, -1e308]
        )
        rows.append(
            (
                row_id,
                label,
                rng.gauss(label, 1),
                nullable_value,
                1,
                int(rng.random() < 0.5),
            )
        )
    return frame(
        rows, "id int, y int, signal double, gappy double, constant int, coin int"
    )


@pytest.fixture(scope="package")
def table(examples):
    return TrainingTable.prepare(
        examples, "id", ["signal", "gappy", "constant"], ["y", "coin"]
    )
