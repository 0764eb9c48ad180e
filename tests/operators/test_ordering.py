from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.operators.ordering import SLICE_COL, assign_slices_by_value
from tests.support.plans import shuffles


def test_assigns_clustered_values_to_balanced_ordered_slices_without_shuffle(spark):
    df = spark.range(6400).selectExpr(
        "if(id < 10, double('inf'), 0.5D + id * 1e-12) AS x"
    )
    sliced_df = assign_slices_by_value(df, "x")
    assert shuffles(sliced_df) == 0
    agg_exprs = (
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        count("*").alias("rows"),
    )
    slice_stats = sorted(sliced_df.groupBy(SLICE_COL).agg(*agg_exprs).collect())
    assert all(
        previous.high < current.low for previous, current in pairwise(slice_stats)
    )
    assert max(stats.rows for stats in slice_stats) <= 400
