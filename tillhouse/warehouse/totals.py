"""Table listings and aggregate queries over the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, rank, trunc, when

from tillhouse.functions.measures import money_totals, total
from tillhouse.functions.ratios import round_amount
from tillhouse.operators.lookups import with_total_count
from tillhouse.sources.release import Release
from tillhouse.warehouse.extract import with_order_day
from tillhouse.warehouse.tables import GEOGRAPHY_DIM, NOT_RETURNED_STATUS, SALES_FACT


def read_table_with_row_count(
    warehouse: Release, table_name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Read a warehouse table and prepend its row count as a `total_rows` column."""
    df = with_total_count(warehouse.read(table_name).drop("month_id"))
    return df.orderBy(*map(asc_nulls_last, order_by)) if order_by else df


def daily_totals(warehouse: Release) -> DataFrame:
    """Aggregate `sales` and `profit` by order date, then join the calendar dimension."""
    fact_df = warehouse.read(SALES_FACT).withColumnRenamed("sales_amount", "sales")
    return with_order_day(
        fact_df.groupBy("order_date_id").agg(*money_totals()), warehouse
    )


def yearly_totals(warehouse: Release) -> DataFrame:
    """Aggregate profit and sales by ISO year for dashboard reconciliation."""
    agg_exprs = (
        round_amount(F.sum(column), 1).alias(column) for column in ("profit", "sales")
    )
    return daily_totals(warehouse).groupBy("year").agg(*agg_exprs).orderBy("year")


def manager_quarters(warehouse: Release) -> DataFrame:
    """Aggregate sales and profit by manager and quarter, with a quarterly rank (`place`) by profit net of returns."""
    fact_df = warehouse.read(SALES_FACT).join(
        warehouse.read(GEOGRAPHY_DIM), GEOGRAPHY_DIM.key
    )
    return (
        with_order_day(fact_df.withColumnRenamed("sales_amount", "sales"), warehouse)
        .groupBy(trunc("date", "quarter").alias("quarter_start"), "manager_name")
        .agg(
            *money_totals(),
            total(when(col("status_id") == NOT_RETURNED_STATUS, col("profit"))).alias(
                "net_profit"
            )
        )
        .withColumn(
            "place",
            rank().over(
                Window.partitionBy("quarter_start").orderBy(desc("net_profit"))
            ),
        )
    )
