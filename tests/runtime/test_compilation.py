"""Tests that wide stages use JIT-compilable methods and the session config is restored."""

import pytest

from riskloom.runtime.compilation import compilable_stages
from tests.support.compilation import METHOD_LIMIT
from tests.support.plans import configured


@pytest.mark.parametrize(("own", "inside"), [("20000", "8000"), ("3000", "3000")])
def test_method_limit_is_restored_when_last_overlapping_context_exits(
    spark, own, inside
):
    with configured(spark, METHOD_LIMIT, own):
        first_context = compilable_stages(spark)
        first_context.__enter__()
        with pytest.raises(ZeroDivisionError), compilable_stages(spark):
            first_context.__exit__(None, None, None)
            assert spark.conf.get(METHOD_LIMIT) == inside
            raise ZeroDivisionError
        assert spark.conf.get(METHOD_LIMIT) == own
