"""Example of defining a custom feature group, using a retailer's tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scalar import equals
from riskloom.operators.summaries import (
    Measures,
    row_count_measure,
    summarise,
    with_child_summary,
)
from riskloom.runtime.scratch import resolve_work_folder
from riskloom.sources.feature_store import FeatureGroup, FeatureStore
from riskloom.sources.tables import Tables

CUSTOMER_ID = "c_custkey"


def summarise_orders(tables: Tables) -> DataFrame:
    """Aggregate order count, order value and mean line-item quantity per customer."""
    orders = with_child_summary(
        tables["orders"].withColumnsRenamed(
            {"o_custkey": CUSTOMER_ID, "o_totalprice": "price"}
        ),
        tables["lineitem"].selectExpr(
            "l_orderkey AS o_orderkey", "l_quantity AS quantity"
        ),
        "o_orderkey",
        Measures({"quantity": ["mean"]}),
    )
    summary = summarise(
        orders,
        [CUSTOMER_ID],
        row_count_measure("order"),
        Measures({"price": ["sum"]}),
        Measures({"price": ["sum"]}, "open", equals("o_orderstatus", "O")),
        Measures({"quantity_mean": ["mean"]}),
    )
    return tables["customer"].select(CUSTOMER_ID).join(summary, CUSTOMER_ID, "left")


ORDER_FEATURES = FeatureGroup(
    "order_history", CUSTOMER_ID, summarise_orders, prefix="shop", suffix="v1"
)


def custom_feature_group(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False
) -> DataFrame:
    """Build ``ORDER_FEATURES`` if it is not stored or ``force`` is set, then load it by name."""
    root = resolve_work_folder(spark, work_dir) / "features"
    store = FeatureStore(root, Tables(spark, data_dir), [ORDER_FEATURES])
    store.build(force=force)
    return store.load(ORDER_FEATURES.name)
