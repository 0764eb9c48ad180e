from threading import Barrier

import pytest

from riskloom.runtime.concurrency import map_concurrently, run_concurrently


def test_steps_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(3, timeout=30)

    def square(number):
        start_barrier.wait()
        return number**2

    assert map_concurrently(spark, square, [3, 1, 2]) == [9, 1, 4]


def test_steps_inherit_local_properties_from_caller(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "risk")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty("team")) == ["risk"]
    finally:
        sc.setLocalProperty("team", None)


def test_step_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
