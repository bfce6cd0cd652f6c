"""Profit reports by period, category, product, manager and discount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    desc,
    desc_nulls_first,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    trunc,
    year,
)

from tillhouse.functions.dates import DateRange, period_start
from tillhouse.functions.measures import line_count, money_totals, all_not_null
from tillhouse.functions.ratios import percent, round_amount
from tillhouse.sources.inputs import MONEY_TOTAL


def profit_by_period(
    orders: DataFrame, grains: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Roll up profit to each time grain in `grains` from a single daily aggregation."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start("order_date", grain).alias("period_start"),
        )
        for grain in grains
    )
    return (
        orders.groupBy("order_date")
        .agg(F.sum("profit").alias("profit"))
        .select(inline(array(*periods)), "profit")
        .groupBy("grain", "period_start")
        .agg(round_amount(F.sum("profit"), 2).alias("profit_sum"))
        .orderBy("grain", asc_nulls_last("period_start"))
    )


def by_category(orders: DataFrame, date_range: DateRange) -> DataFrame:
    """Sum sales and profit by month, category and subcategory within `date_range`, sorted by descending profit."""
    return (
        orders.filter(date_range.contains())
        .groupBy(
            trunc("order_date", "month").alias("order_year_month"),
            "category",
            "subcategory",
        )
        .agg(
            round_amount(F.sum("sales"), 2).alias("sales_sum"),
            round_amount(F.sum("profit"), 2).alias("profit_sum"),
        )
        .orderBy(
            desc_nulls_first("profit_sum"),
            asc_nulls_last("category"),
            asc_nulls_last("subcategory"),
        )
    )


def top_daily_product_profits(
    orders: DataFrame, date_range: DateRange, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` highest single-day product profits. A product can appear more than once."""
    return (
        orders.filter(date_range.contains() & isnotnull("profit"))
        .groupBy("product_name", "order_date")
        .agg(F.sum("profit").alias("profit"))
        .orderBy(desc("profit"), asc_nulls_last("product_name"), "order_date")
        .limit(top_n)
        .select("product_name", round_amount("profit", 2).alias("profit_sum"))
    )


def top_products_per_year(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most profitable products of each year.

    Spark applies the limit on `place` in every task before the shuffle, so each year's window
    partition receives a few rows per task rather than all products.
    """
    rank_window = Window.partitionBy("year").orderBy(desc("profit"), "product_name")
    return (
        orders.filter(all_not_null(["order_date", "product_name", "profit"]))
        .groupBy(year("order_date").alias("year"), "product_name")
        .agg(F.sum("profit").alias("profit"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "year",
            "place",
            "product_name",
            round_amount("profit", 2).alias("profit_sum"),
        )
    )


def profit_by_manager(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Rank managers by the profit of their regions. Every row of `people` contributes, including duplicates."""
    return (
        orders.groupBy("region")
        .agg(F.sum("profit").alias("profit"))
        .join(people, "region")
        .groupBy("person")
        .agg(F.sum("profit").cast(MONEY_TOTAL).alias("profit_manager"))
        .orderBy(desc_nulls_first("profit_manager"), asc_nulls_last("person"))
    )


def profit_by_discount_level(orders: DataFrame) -> DataFrame:
    """Summarize profit and loss by category and discount. The margin is total profit as a percentage of total sales."""
    return (
        orders.groupBy("category", "discount")
        .agg(
            line_count(),
            count_if(col("profit") < 0).alias("loss_lines"),
            *money_totals()
        )
        .withColumn("profit_margin", percent("profit", "sales"))
    )
