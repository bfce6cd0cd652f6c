"""Find natural keys that do not resolve to exactly one dimension row, causing joins to drop or duplicate lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.measures import line_count, all_not_null, total
from tillhouse.operators.lookups import skew_safe_join
from tillhouse.sources.inputs import CUSTOMER, LOCATION, PRODUCT
from tillhouse.sources.scratch import materialize
from tillhouse.staging.enrich import managers_per_region


def find_members_with_shared_key(
    members: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return dimension members with duplicate `keys`, with the number of members per key in `count_col`."""
    members = materialize(members, "members")
    duplicate_keys = (
        members.groupBy(*keys)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > 1)
    )
    return skew_safe_join(members, duplicate_keys, keys, "inner")


def get_complete_products(orders: DataFrame) -> DataFrame:
    """Return each product that has no null attributes, with its `line_count`."""
    return orders.filter(all_not_null(PRODUCT)).groupBy(*PRODUCT).agg(line_count())


def find_reused_product_ids(orders: DataFrame) -> DataFrame:
    """Return products whose ID is shared by multiple `variants`."""
    return find_members_with_shared_key(
        get_complete_products(orders), ["product_id"], "variants"
    ).select(*PRODUCT, "variants", "line_count")


def find_multi_segment_customers(orders: DataFrame) -> DataFrame:
    """Return customers whose ID and name appear in multiple segments, with first and last order dates per segment."""
    agg_exprs = [
        line_count(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]
    customers = orders.filter(all_not_null(CUSTOMER)).groupBy(*CUSTOMER).agg(*agg_exprs)
    return find_members_with_shared_key(
        customers, ["customer_id", "customer_name"], "segment_count"
    ).select(
        *CUSTOMER, "segment_count", "line_count", "first_order_date", "last_order_date"
    )


def find_unresolved_locations(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Return locations that resolve to zero or multiple geography rows through their regions and regional managers."""
    location_regions = (
        orders.filter(all_not_null(LOCATION))
        .groupBy(*LOCATION, "region")
        .agg(line_count())
    )
    return (
        skew_safe_join(location_regions, managers_per_region(people), "region")
        .groupBy(*LOCATION)
        .agg(
            count("region").alias("region_count"),
            total("managers").alias("dimension_rows"),
            F.sum("line_count").alias("line_count"),
        )
        .filter("dimension_rows <> 1")
    )
