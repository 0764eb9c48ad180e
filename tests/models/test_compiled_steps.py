"""Feature assembly and calibration keep generated methods small enough for JIT compilation."""

from riskloom.models.calibration import Calibration
from riskloom.models.training_table import FEATURES_COL, TrainingTable
from tests.support.compilation import method_limit


def test_feature_assembly_uses_jit_method_size_limit(spark):
    df = spark.range(0, 1, 1, 1).select("id", method_limit())
    table = TrainingTable.prepare(df, "id", ["method_limit"], [])
    assert list(table.rows.first()[FEATURES_COL]) == [8_000]


def test_calibration_uses_jit_method_size_limit(spark):
    df = spark.range(0, 2, 1, 1).select("id", method_limit())
    assert [
        position for position, _ in Calibration.fit(df, "method_limit", "id").knots
    ] == [8_000]
