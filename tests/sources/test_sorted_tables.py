from riskloom.operators.joins import Lookup
from riskloom.sources.sorted_tables import filter_by_keys, get_or_build_sorted_table
from tests.support.comparison import assert_rows
from tests.support.plans import count_scanned_rows


def test_outlier_keys_do_not_cause_full_scan(spark, frame, folder):
    sorted_df = get_or_build_sorted_table(folder, "id", lambda: spark.range(1_000_000))
    keys = [(key,) for key in (5, 400_000, *range(999_000, 1_000_000))]
    key_lookup = Lookup.compute(frame([*keys, (None,), (-7,)], "id long"), ["id"])
    assert count_scanned_rows(filter_by_keys(sorted_df, key_lookup)) < 100_000
    assert_rows(filter_by_keys(sorted_df, key_lookup), keys)


def test_filter_by_keys_matches_many_string_keys_within_range(spark):
    df = spark.range(1000).selectExpr("string(id) AS name")
    key_lookup = Lookup.compute(df.where("int(name) % 3 = 1"), ["name"])
    assert_rows(
        filter_by_keys(df, key_lookup), [(str(key),) for key in range(1, 1000, 3)]
    )
