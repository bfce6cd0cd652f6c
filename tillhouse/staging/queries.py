"""Staging job entry points. They read a data directory, write to scratch storage and read the results back."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.inputs import LANDING_LINES, ORDERS, read_input
from tillhouse.sources.target import Target
from tillhouse.staging.enrich import with_manager_and_return_flag
from tillhouse.staging.load import FILE_LEDGER, MALFORMED_LINES, Staging, load_delivery


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds and count each file's skipped, loaded and rejected lines."""
    target = Target.scratch(spark, "staging", namespace="scratch_stg")
    return load_delivery(read_input(spark, data_dir, LANDING_LINES), target).read(
        FILE_LEDGER
    )


def load_staging_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the orders feed and return the typed rows with their source line IDs."""
    release = load_delivery(
        read_input(spark, data_dir, LANDING_LINES),
        Target.scratch(spark, "staging"),
        ["orders"],
    )
    return release.read(ORDERS).select("line_id", *ORDERS.columns)


def malformed_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds and return the quarantined lines with their source location and rejection reason."""
    release = load_delivery(
        read_input(spark, data_dir, LANDING_LINES), Target.scratch(spark, "staging")
    )
    return release.read(MALFORMED_LINES)


def lookup_manager_and_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw order line with its manager and return flag."""
    orders, returns, people = Staging.read(spark, data_dir)
    order_lines = orders.select("row_id", "order_id", "region", "sales", "profit")
    return with_manager_and_return_flag(order_lines, returns, people)
