"""Monthly and yearly KPIs with year-over-year comparisons.

The monthly reports lag by twelve rows, which is one year unless a month has no orders. Percent change
uses the signed prior value, so a prior loss flips its sign. `dashboards.trends.signed_growth` aligns by date
and divides by the absolute prior value instead. All metrics are rounded once, from exact values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, trunc

from tillhouse.functions.dates import order_month
from tillhouse.functions.ratios import (
    percent_change,
    ratio,
    ratio_percent_change,
    round_amount,
)
from tillhouse.operators.periods import with_lagged_values


def monthly_profit(orders: DataFrame) -> DataFrame:
    """Compute total profit per month."""
    return _by_month(orders, F.sum("profit").alias("profit")).select(
        "order_month",
        round_amount("profit", 1).alias("profit_by_month"),
        round_amount("prior_profit", 1).alias("profit_prev_period"),
        percent_change("profit", "prior_profit").alias("percent_difference"),
    )


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Count distinct orders per month."""
    return _monthly_distinct(orders, "order_id", "orders")


def monthly_customers(orders: DataFrame) -> DataFrame:
    """Count distinct customers per month."""
    return _monthly_distinct(orders, "customer_id", "customers")


def monthly_discount(orders: DataFrame) -> DataFrame:
    """Compute the unweighted mean order line discount per month, as a percentage."""
    monthly_df = _by_month(
        orders,
        (F.sum("discount") * 100).alias("points"),
        count("discount").alias("lines"),
    )
    return _ratio_report(
        monthly_df, "points", "lines", "discount_by_month", "discount_prev_period"
    )


def monthly_sales_per_customer(orders: DataFrame) -> DataFrame:
    """Compute average sales per distinct customer for each month."""
    monthly_df = _by_month(
        orders,
        F.sum("sales").alias("sales"),
        count_distinct("customer_id").alias("customers"),
    )
    return _ratio_report(
        monthly_df,
        "sales",
        "customers",
        "customer_sales_by_month",
        "customer_sales_prev",
    )


def yearly_kpis(orders: DataFrame) -> DataFrame:
    """Compute profit, sales, orders and margin per calendar year. Margin change is relative, not percentage points."""
    yearly_df = orders.groupBy(trunc("order_date", "year").alias("year")).agg(
        F.sum("profit").alias("profit"),
        F.sum("sales").alias("sales"),
        count_distinct("order_id").alias("orders"),
    )
    return (
        with_lagged_values(yearly_df, "year", 1)
        .select(
            "year",
            round_amount("profit", 1).alias("profit"),
            percent_change("profit", "prior_profit").alias("profit_change"),
            round_amount("sales", 1).alias("sales"),
            percent_change("sales", "prior_sales").alias("sales_change"),
            "orders",
            percent_change("orders", "prior_orders").alias("orders_change"),
            ratio(col("profit") * 100, "sales").alias("profit_margin"),
            ratio_percent_change(
                ("profit", "sales"), ("prior_profit", "prior_sales")
            ).alias("profit_margin_change"),
        )
        .orderBy(asc_nulls_last("year"))
    )


def _by_month(orders: DataFrame, *aggregates: Column) -> DataFrame:
    monthly_df = orders.groupBy(order_month()).agg(*aggregates)
    return with_lagged_values(monthly_df, "order_month", 12).orderBy(
        asc_nulls_last("order_month")
    )


def _monthly_distinct(orders: DataFrame, column: str, metric_name: str) -> DataFrame:
    return _by_month(orders, count_distinct(column).alias("number")).select(
        "order_month",
        col("number").alias(f"{metric_name}_by_month"),
        col("prior_number").alias(f"{metric_name}_prev_period"),
        percent_change("number", "prior_number").alias("percent_difference"),
    )


def _ratio_report(
    monthly_df: DataFrame,
    numerator: str,
    denominator: str,
    alias: str,
    prior_alias: str,
) -> DataFrame:
    current_cols = (numerator, denominator)
    prior_cols = (f"prior_{numerator}", f"prior_{denominator}")
    return monthly_df.select(
        "order_month",
        ratio(*current_cols).alias(alias),
        ratio(*prior_cols).alias(prior_alias),
        ratio_percent_change(current_cols, prior_cols).alias("percent_difference"),
    )
