"""Exact splits evaluate their input once, even if finding the boundaries takes multiple passes."""

from pyspark.sql.functions import udf

from riskloom.operators.splits import with_folds


def test_fold_assignment_reads_each_row_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(key):
        read_count.add(1)
        return key

    df = spark.range(0, 5000, 1, 2).select(udf(count_read, "long")("id").alias("id"))
    folds_df = with_folds(df, "id", 5)
    assert read_count.value == 5000
    assert dict(folds_df.groupBy("fold").count().collect()) == dict.fromkeys(
        range(1, 6), 1000
    )
