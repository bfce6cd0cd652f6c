"""Run the pipelines on a data directory. Each writes to scratch storage and returns results read back from it."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboards.pages import Dashboard
from tillhouse.plans.publishing import publish_dashboard, publish_reports
from tillhouse.plans.refresh import refresh_from_delivery, reload_with_updates
from tillhouse.quality.published import YEARLY_TOTALS, audit_warehouse
from tillhouse.reports.queries import REPORT_MONTH, REPORT_YEAR
from tillhouse.sources.inputs import (
    LANDING_LINES,
    ORDER_UPDATES,
    RETURN_UPDATES,
    read_input,
    read_orders,
)
from tillhouse.sources.target import Target
from tillhouse.staging.load import Staging
from tillhouse.warehouse.load import load_warehouse
from tillhouse.warehouse.tables import STAR_TABLES


def publish_kpi_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eleven reports and return their row counts."""
    staging = Staging.read(spark, data_dir)
    target = Target.scratch(spark, "reports")
    release = publish_reports(staging, target, REPORT_MONTH, REPORT_YEAR)
    return release.row_counts(sorted(release.tables)).withColumnRenamed(
        "table_name", "report"
    )


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight dashboard tables and return their row counts."""
    release = publish_dashboard(
        read_orders(spark, data_dir), Target.scratch(spark, "dashboard"), Dashboard()
    )
    return release.row_counts(sorted(release.tables))


def full_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, reload it in place with the updates applied, and return row counts for its eight tables."""
    staging = Staging.read(spark, data_dir)
    target = Target.scratch(spark, "warehouse")
    load_warehouse(staging, target)
    release = reload_with_updates(
        staging, read_input(spark, data_dir, ORDER_UPDATES), target
    )
    return release.row_counts(table.name for table in STAR_TABLES)
