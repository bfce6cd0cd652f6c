"""Forecast a year of monthly sales per category from the trend and seasonality of prior years.

The yearly total follows an exponential trend and is allocated to months by their historical share of
sales. A single category's history is noisy, so its growth and shares are shrunk toward the overall estimates.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    make_date,
    regr_slope,
    try_divide,
    when,
)

from tillhouse.functions.dates import DateRange, order_month
from tillhouse.functions.measures import coalesce_zero, total
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.target import Target

log = logging.getLogger(__name__)

FORECAST_TABLE = "sales_forecast"
ERRORS_TABLE = "sales_forecast_errors"

# Weight of the category-level estimate when blending it with the overall estimate.
CATEGORY_WEIGHT = 0.5
# Maximum deviation of a category's log growth from overall growth. A partial first year would inflate it.
GROWTH_SPREAD = 0.5
MONTHS = range(1, 13)


def forecast_year(orders: DataFrame, year: int, history_years: int = 3) -> DataFrame:
    """Return `forecast_sales` for each category and month of `year`, fitted on prior years only.

    Includes `actual_sales` and `prior_sales` (the same month of the previous year) for comparison.
    A category with no positive sales in its history gets a forecast of 0.
    """
    monthly_sales = materialize(
        orders.filter(
            isnotnull("category")
            & DateRange.years(year - history_years, year).contains()
        )
        .groupBy("category", order_month())
        .agg(total("sales").alias("sales")),
        "monthly-sales",
    )
    history = monthly_sales.filter(F.year("order_month") < year)
    overall_fit = _fit_trend_and_seasonality(history, []).first()
    overall_growth = overall_fit.growth or 0.0
    overall_shares = lit(
        [1 / 12 if share is None else share for share in overall_fit.shares]
    )

    category_growth = coalesce("growth", lit(overall_growth))
    blended_growth = overall_growth + CATEGORY_WEIGHT * _clamp(
        category_growth - overall_growth, GROWTH_SPREAD
    )
    month = col("month")
    blended_share = CATEGORY_WEIGHT * element_at("shares", month) + (
        1 - CATEGORY_WEIGHT
    ) * element_at(overall_shares, month)
    yearly_total = exp(col("level") + blended_growth * (year - col("middle_year")))
    forecast = (
        _fit_trend_and_seasonality(history, ["category"])
        .withColumn("month", explode(lit(list(MONTHS))))
        .select(
            "category",
            make_date(lit(year), month, lit(1)).alias("order_month"),
            coalesce(F.round(yearly_total * blended_share, 2), lit(0.0)).alias(
                "forecast_sales"
            ),
        )
    )
    join_keys = ["category", "order_month"]
    prior_sales = monthly_sales.selectExpr(
        "category", "add_months(order_month, 12) AS order_month", "sales AS prior_sales"
    )
    return (
        forecast.join(
            monthly_sales.withColumnRenamed("sales", "actual_sales"), join_keys, "left"
        )
        .join(prior_sales, join_keys, "left")
        .select(
            *join_keys,
            coalesce_zero("actual_sales"),
            "forecast_sales",
            coalesce_zero("prior_sales"),
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute total absolute error per category for the forecast and a seasonal naive (prior-year) baseline."""
    actual = col("actual_sales").cast("double")
    return forecast.groupBy("category").agg(
        F.sum(actual).alias("actual_sales"),
        F.sum(F.abs(col("forecast_sales") - actual)).alias("forecast_error"),
        F.sum(F.abs(col("prior_sales").cast("double") - actual)).alias("repeat_error"),
    )


def publish_forecast(orders: DataFrame, year: int, target: Target) -> Release:
    """Publish the forecast for `year` and its errors. The errors are only meaningful once the year is complete."""
    with target.draft() as draft:
        draft.replace(FORECAST_TABLE, forecast_year(orders, year))
        draft.replace(ERRORS_TABLE, compute_forecast_errors(draft.read(FORECAST_TABLE)))
    total_errors = (
        draft.read(ERRORS_TABLE)
        .agg(total("forecast_error"), total("repeat_error"))
        .first()
    )
    log.info(
        "Absolute error for %d: %.0f, against %.0f for repeating the year before.",
        year,
        *total_errors,
    )
    return draft


def _fit_trend_and_seasonality(
    history: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Fit a log-linear trend to each group's yearly totals and compute each month's share of its sales.

    Years without positive sales are excluded from the trend because their logarithm is undefined.
    A group with no positive sales gets nulls.
    """
    sales = greatest(col("sales").cast("double"), lit(0.0))
    monthly_totals = (
        total(when(F.month("order_month") == month, sales)).alias(f"month_{month}")
        for month in MONTHS
    )
    return (
        history.groupBy(*group_cols, F.year("order_month").alias("year"))
        .agg(F.sum(sales).alias("sales"), *monthly_totals)
        .groupBy(*group_cols)
        .agg(
            regr_slope(F.log("sales"), "year").alias("growth"),
            avg(F.log("sales")).alias("level"),
            avg(when(col("sales") > 0, col("year"))).alias("middle_year"),
            array(
                *(
                    try_divide(F.sum(f"month_{month}"), F.sum("sales"))
                    for month in MONTHS
                )
            ).alias("shares"),
        )
    )


def _clamp(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))
