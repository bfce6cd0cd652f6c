"""Enrich order lines with return status and regional managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tillhouse.functions.measures import all_not_null
from tillhouse.operators.lookups import lookup_first_match
from tillhouse.sources.inputs import RETURNED_FLAG
from tillhouse.sources.scratch import materialize


def returned_order_ids(returns: DataFrame) -> DataFrame:
    """Select the non-null `order_id` of each record flagged as returned. The result may contain duplicates."""
    return returns.filter(
        (col("returned") == RETURNED_FLAG) & isnotnull("order_id")
    ).select("order_id")


def returned_orders(returns: DataFrame) -> DataFrame:
    """Deduplicate the returned order IDs and materialize them so that joins have accurate size statistics."""
    return materialize(returned_order_ids(returns).distinct(), "returned-orders")


def with_returned(df: DataFrame, returned_ids: DataFrame) -> DataFrame:
    """Add a boolean `returned` column that flags orders in `returned_ids`, the output of `returned_orders`."""
    joined_df = df.join(
        returned_ids.withColumn("returned", lit(True)), "order_id", "left"
    )
    return joined_df.withColumn("returned", isnotnull("returned"))


def region_managers(people: DataFrame) -> DataFrame:
    """Return the distinct, non-null pairs of `region` and `manager_name`."""
    return (
        people.filter(all_not_null(people.columns))
        .select("region", col("person").alias("manager_name"))
        .distinct()
    )


def managers_per_region(people: DataFrame) -> DataFrame:
    """Return the `managers` count and alphabetically first `manager_name` for each `region` that has a manager."""
    aggregates = F.min("manager_name").alias("manager_name"), count("*").alias(
        "managers"
    )
    return region_managers(people).groupBy("region").agg(*aggregates)


def with_manager_and_return_flag(
    orders: DataFrame, returns: DataFrame, people: DataFrame
) -> DataFrame:
    """Add `manager_name` and the raw `returned` flag to each order line without dropping or duplicating rows.

    If a region has several managers, use the first alphabetically. If an order has several flags,
    prefer `RETURNED_FLAG` and otherwise use the first alphabetically.
    """
    flags_df = returns.filter(all_not_null(["order_id", "returned"])).select(
        "order_id", "returned"
    )
    joined_df = lookup_first_match(
        orders, region_managers(people), ["region"], ["manager_name"]
    )
    result_df = lookup_first_match(
        joined_df,
        flags_df,
        ["order_id"],
        [col("returned") != RETURNED_FLAG, "returned"],
    )
    return result_df.select(*orders.columns, "manager_name", "returned")
