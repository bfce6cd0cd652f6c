"""Warehouse jobs that read a data directory, write to temporary storage and return the results read back."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.postal_codes import repair_known_towns
from tillhouse.sources.inputs import read_orders
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target, publish_and_read_back
from tillhouse.staging.load import Staging
from tillhouse.warehouse import customer_history, dimensions, fact, tables, totals
from tillhouse.warehouse.load import load_warehouse, build_temp_star_schema


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and return row counts for the eight star schema tables and the quarantine table."""
    warehouse = load_warehouse(
        Staging.read(spark, data_dir), Target.scratch(spark, "warehouse", "scratch_dw")
    )
    return warehouse.row_counts(
        table.name for table in (*tables.STAR_TABLES, tables.REJECTED_LINES)
    )


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension, extending the default range to cover all order and ship dates."""
    date_range = dimensions.expand_date_range(read_orders(spark, data_dir))
    return publish_and_read_back(
        tables.CALENDAR_DIM.name, dimensions.calendar_dim(spark, date_range)
    )


def geography_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from delivery locations with their regions and managers."""
    return _build_dimension(spark, data_dir, tables.GEOGRAPHY_DIM)


def shipping_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping dimension from the distinct ship modes."""
    return _build_dimension(spark, data_dir, tables.SHIPPING_DIM)


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the distinct combinations of customer ID, name and segment."""
    return _build_dimension(spark, data_dir, tables.CUSTOMER_DIM)


def customer_history_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name and segment."""
    release = customer_history.publish_history(
        read_orders(spark, data_dir), Target.scratch(spark, "history")
    )
    return release.read(customer_history.HISTORY)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension. An ID reused for different products yields multiple rows."""
    return _build_dimension(spark, data_dir, tables.PRODUCT_DIM)


def discount_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the discount dimension from the distinct discount levels."""
    return _build_dimension(spark, data_dir, tables.DISCOUNT_DIM)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per valid order line, with date keys, return status and dimension keys."""
    warehouse = load_warehouse(
        Staging.read(spark, data_dir), Target.scratch(spark, "warehouse")
    )
    return warehouse.read(tables.SALES_FACT).drop("month_id")


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that fail validation for the fact table, with the rejection reason."""
    orders, _, people = Staging.read(spark, data_dir)
    validated_lines = fact.validate_lines(repair_known_towns(orders), people)
    return publish_and_read_back(
        tables.REJECTED_LINES.name, validated_lines.rejected().drop("month_id")
    )


def inspect_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales fact rows with the table's total row count."""
    return totals.read_table_with_row_count(
        build_temp_star_schema(spark, data_dir), tables.SALES_FACT.name
    )


def warehouse_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate warehouse profit and sales by ISO year."""
    return totals.yearly_totals(build_temp_star_schema(spark, data_dir))


def manager_quarter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers within each quarter by profit net of returns."""
    return totals.manager_quarters(build_temp_star_schema(spark, data_dir))


def _build_dimension(spark: SparkSession, data_dir: str, dimension: Table) -> DataFrame:
    orders, _, people = Staging.read(spark, data_dir)
    with Target.scratch(spark, dimension.name).draft() as draft:
        dimensions.replace_dimension(
            draft, dimension, repair_known_towns(orders), people
        )
    return draft.read(dimension)
