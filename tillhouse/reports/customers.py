"""Customer sales reports: acquisition, retention, churn and sales distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    year,
)

from tillhouse.functions.dates import DateRange
from tillhouse.functions.measures import all_not_null, coalesce_zero, total
from tillhouse.sources.inputs import MONEY_TOTAL

# The percentile sketch's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def yearly_change(orders: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return each customer's yearly and prior-year sales, with a status of `gained`, `kept` or `lost`."""
    yearly_sales = (
        orders.filter(
            isnotnull("customer_id")
            & DateRange.years(first_year - 1, last_year).contains()
        )
        .groupBy("customer_id", year("order_date").alias("year"))
        .agg(total("sales").alias("sales"))
    )
    # Emit each total as `sales` for its year and `prior_sales` for the next, so churned customers also get a row.
    stacked_sales = expr(
        "stack(2, year, sales, NULL, year + 1, NULL, sales) AS (year, sales, prior_sales)"
    )
    status = (
        when(isnull("prior_sales"), "gained")
        .when(isnull("sales"), "lost")
        .otherwise("kept")
    )
    return (
        yearly_sales.select("customer_id", stacked_sales)
        .filter(col("year").between(first_year, last_year))
        .groupBy("customer_id", "year")
        .agg(F.max("sales").alias("sales"), F.max("prior_sales").alias("prior_sales"))
        .select(
            "customer_id",
            "year",
            coalesce_zero("sales"),
            coalesce_zero("prior_sales"),
            (coalesce_zero("sales") - coalesce_zero("prior_sales"))
            .cast(MONEY_TOTAL)
            .alias("sales_change"),
            status.alias("status"),
        )
    )


def sales_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of total sales per customer, by year and segment.

    Mergeable sketches avoid sorting each group. The sketches store doubles, so each percentile
    value is joined back to the customer totals to recover the exact decimal amount.
    """
    customer_totals = (
        orders.filter(all_not_null(["order_date", "customer_id", "sales"]))
        .groupBy(year("order_date").alias("year"), "segment", "customer_id")
        .agg(F.sum("sales").alias("customer_sales"))
        .select(struct("year", "segment").alias("cohort"), "customer_sales")
        .withColumn("value", col("customer_sales").cast("double"))
    )
    percentiles_expr = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    cohort_percentiles = (
        customer_totals.groupBy("cohort")
        .agg(
            count("*").alias("customer_count"),
            map_from_arrays(lit(list(percentiles)), percentiles_expr).alias("picks"),
        )
        .select(
            "cohort", "customer_count", explode("picks").alias("percentile", "value")
        )
    )
    return (
        customer_totals.join(cohort_percentiles, ["cohort", "value"])
        .groupBy("cohort.year", "cohort.segment", "percentile", "customer_count")
        .agg(F.min("customer_sales").alias("customer_sales"))
    )
