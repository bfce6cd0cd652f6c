"""Reports on sales and profit lost to returned orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.functions.ratios import percent
from tillhouse.operators.lookups import skew_safe_join
from tillhouse.sources.inputs import MONEY_TOTAL
from tillhouse.staging.enrich import returned_orders, with_returned


def sales_with_return_records(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Sum sales and count lines for orders with a return record, by state and return flag, highest sales first.

    Every flag value, including `No`, gets its own row, but the flag column is dropped from the output.
    `summarize_return_losses` counts only orders that were actually returned.
    """
    return_flags = returns.select("order_id", "returned").distinct()
    return (
        skew_safe_join(orders, return_flags, "order_id", "inner")
        .groupBy("state", "returned")
        .agg(
            F.sum("sales").alias("returned_sales_sum"),
            count("returned").alias("returned_order_count"),
        )
        .drop("returned")
        .orderBy(
            desc_nulls_first("returned_sales_sum"),
            asc_nulls_last("state"),
            desc("returned_order_count"),
        )
    )


def summarize_return_losses(
    orders: DataFrame, returns: DataFrame, by: str = "state"
) -> DataFrame:
    """Compute the returned order count, return rate, and lost sales and profit for each value of `by`."""
    order_totals = orders.groupBy(by, "order_id").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )
    loss_exprs = (
        total(when(col("returned"), col(measure)))
        .cast(MONEY_TOTAL)
        .alias(f"lost_{measure}")
        for measure in ("sales", "profit")
    )
    return (
        with_returned(order_totals, returned_orders(returns))
        .groupBy(by)
        .agg(
            count("order_id").alias("order_count"),
            count_if("returned").alias("returned_orders"),
            percent(count_if("returned"), count("order_id")).alias("return_percent"),
            *loss_exprs,
        )
    )
