"""Disambiguate product IDs that the catalogue reuses for different products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, lit

from tillhouse.operators.components import connected_components
from tillhouse.operators.lookups import skew_safe_join
from tillhouse.operators.numbering import with_position
from tillhouse.quality.ambiguous_keys import get_complete_products
from tillhouse.sources.inputs import ORDERS, PRODUCT
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target

PRODUCT_VARIANTS = Table(
    "product_variants", {**dict.fromkeys(PRODUCT, "string"), "variant_no": "int"}
)
CLEANED_LINES = Table("cleaned_order_lines", {**ORDERS.types, "variant_no": "int"})


def product_variants(orders: DataFrame) -> DataFrame:
    """Number the variants of each product ID from 1, by descending line count."""
    order_by = [desc("line_count"), "product_name", "category", "subcategory"]
    return with_position(
        get_complete_products(orders), ["product_id"], order_by, "variant_no"
    )


def publish_variants(orders: DataFrame, target: Target) -> Release:
    """Publish the variants and the order lines with `variant_no`. ID and variant number uniquely identify a product."""
    with target.draft() as draft:
        draft.replace(PRODUCT_VARIANTS, product_variants(orders))
        draft.replace(
            CLEANED_LINES,
            orders.join(draft.read(PRODUCT_VARIANTS), list(PRODUCT), "left"),
        )
    return draft


def build_identity_groups(orders: DataFrame) -> DataFrame:
    """Group product IDs into connected components, linked transitively by shared names.

    Returns each `product_id` with its group's smallest ID as `group_id`, and the group's ID and name
    counts. IDs that share a name are linked to the smallest of them rather than pairwise, so
    the number of edges never exceeds the number of (ID, name) pairs.
    """
    pairs = (
        orders.select("product_id", "product_name")
        .filter(isnotnull("product_id"))
        .distinct()
    )
    pairs = materialize(pairs, "product-names")
    named_pairs = pairs.filter(isnotnull("product_name"))
    min_id_by_name = named_pairs.groupBy("product_name").agg(
        F.min("product_id").alias("first_id")
    )
    edges = skew_safe_join(named_pairs, min_id_by_name, "product_name").selectExpr(
        "product_id AS a", "first_id AS b"
    )

    node_name_counts = pairs.select(
        col("product_id").alias("node"), lit(0).alias("names")
    ).union(min_id_by_name.select("first_id", lit(1)))
    product_components = (
        node_name_counts.groupBy("node")
        .agg(F.sum("names").alias("names"))
        .join(connected_components(edges), "node", "left")
        .select(
            col("node").alias("product_id"),
            coalesce("component", "node").alias("component"),
            "names",
        )
    )
    product_components = materialize(product_components, "product-components")
    group_stats = product_components.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        count("*").alias("group_ids"),
        F.sum("names").alias("group_names"),
    )
    return skew_safe_join(product_components, group_stats, "component").select(
        "product_id", "group_id", "group_ids", "group_names"
    )
