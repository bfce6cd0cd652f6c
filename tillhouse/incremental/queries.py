"""Merge jobs that run on a data directory. Each loads a table from staging, then merges the updates into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.incremental import current_orders, monthly_summary, quarantine
from tillhouse.sources.inputs import (
    ORDER_UPDATES,
    ORDERS,
    POSTAL_AREAS,
    RETURN_UPDATES,
    read_input,
    read_orders,
)
from tillhouse.sources.target import Target
from tillhouse.staging.load import Staging
from tillhouse.warehouse.dimensions import extend_dimension, replace_dimension
from tillhouse.warehouse.load import load_warehouse
from tillhouse.warehouse.tables import CUSTOMER_DIM, LINE_DIMENSIONS, SALES_FACT

MERGED_FACT_COLUMNS = (
    "row_id",
    "order_date_id",
    "ship_date_id",
    "sales_amount",
    "quantity",
    "profit",
    "returned",
    "ship_mode",
    "postal_code",
    "manager_name",
    "product_id",
    "product_name",
    "customer_id",
    "segment",
    "discount_percent",
)


def upsert_staging_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the staged order lines and return each line marked as kept, updated or inserted."""
    target = Target.scratch(spark, "current-orders")
    current_orders.initialize_orders(read_orders(spark, data_dir), target)
    release = current_orders.upsert(read_input(spark, data_dir, ORDER_UPDATES), target)
    return release.read(current_orders.CURRENT_ORDERS).select(*ORDERS.columns, "origin")


def append_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with new members from the updates appended and flagged `is_new`."""
    target = Target.scratch(spark, "customer-dim")
    with target.draft() as initial_draft:
        replace_dimension(initial_draft, CUSTOMER_DIM, read_orders(spark, data_dir))
    with target.draft() as append_draft:
        previous_max_key = extend_dimension(
            append_draft, CUSTOMER_DIM, read_input(spark, data_dir, ORDER_UPDATES)
        )
    return append_draft.read(CUSTOMER_DIM).withColumn(
        "is_new", col(CUSTOMER_DIM.key) > previous_max_key
    )


def reload_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantined lines and return each with its outcome: `loaded` or its new rejection reason."""
    staging = Staging.read(spark, data_dir)
    target = Target.scratch(spark, "warehouse")
    load_warehouse(staging, target)
    postal_areas = read_input(spark, data_dir, POSTAL_AREAS)
    outcomes = quarantine.reload_rejected(
        staging.returns, staging.people, postal_areas, target
    ).read(quarantine.RELOAD_OUTCOMES)
    return outcomes.select(
        "row_id",
        "order_id",
        "postal_code",
        "region",
        "sales",
        "profit",
        "manager_name",
        "outcome",
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary by category after recomputing the months affected by the updates."""
    orders = read_orders(spark, data_dir)
    target = Target.scratch(spark, "monthly-summary")
    monthly_summary.build(orders, target)
    release = monthly_summary.refresh(
        orders, read_input(spark, data_dir, ORDER_UPDATES), target
    )
    return release.read(monthly_summary.MONTHLY_SUMMARY)
