"""Entry points that run each streaming job on all available data in a directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.current_orders import CURRENT_ORDERS
from tillhouse.sources.inputs import (
    LANDING_LINES,
    ORDER_UPDATES,
    ORDERS,
    RETURNS,
    stream_input,
)
from tillhouse.sources.target import Target
from tillhouse.streaming import monthly_kpis, order_files, order_updates, returned_lines


def stream_load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded and rejected line counts and the loaded sales for each order file."""
    target = Target.scratch(spark, "order-files")
    order_files.start_loading(
        stream_input(spark, data_dir, LANDING_LINES), target
    ).awaitTermination()
    return target.current().read_or_empty(order_files.FILE_TOTALS).drop("bucket")


def stream_order_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each updated order line."""
    target = Target.scratch(spark, "order-upserts")
    order_updates.start_upserts(
        stream_input(spark, data_dir, ORDER_UPDATES), target
    ).awaitTermination()
    return (
        target.current()
        .read_or_empty(CURRENT_ORDERS)
        .select("update_id", *ORDERS.columns)
    )


def stream_hourly_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of all updates and of those that restate earlier months."""
    target = Target.scratch(spark, "hourly-activity")
    order_updates.start_hourly_activity(
        stream_input(spark, data_dir, ORDER_UPDATES), target
    ).awaitTermination()
    return target.current().read_or_empty(order_updates.HOURLY_ACTIVITY)


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly line counts, sales, profit, and distinct order and customer counts."""
    target = Target.scratch(spark, "monthly-kpis")
    monthly_kpis.start_monthly_kpis(
        stream_input(spark, data_dir, ORDERS), target
    ).awaitTermination()
    return target.current().read_or_empty(monthly_kpis.MONTHLY_KPIS)


def stream_returned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines of returned orders."""
    target = Target.scratch(spark, "returned-lines")
    orders = stream_input(spark, data_dir, ORDERS)
    returns = stream_input(spark, data_dir, RETURNS)
    returned_lines.start_matching(orders, returns, target).awaitTermination()
    return target.current().read_or_empty(returned_lines.RETURNED_LINES)
