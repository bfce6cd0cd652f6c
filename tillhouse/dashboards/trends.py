"""Time series for charts. Periods are matched by date, so gaps never misalign a comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    expr,
    isnotnull,
    lag,
    lit,
    when,
    year,
)

from tillhouse.dashboards.breakdowns import kpis_by_level
from tillhouse.functions.dates import DateRange, order_month, year_month
from tillhouse.functions.measures import line_count, money_totals, coalesce_zero, total
from tillhouse.functions.ratios import percent
from tillhouse.operators.periods import pad_missing_periods, with_prior_year_values
from tillhouse.sources.inputs import MONEY_TOTAL


def signed_growth(
    lines_df: DataFrame, group_cols: Sequence[str], metric_name: str, metric: Column
) -> DataFrame:
    """Compute monthly year-over-year growth relative to the absolute prior value, so -40 to 60 is +250%."""
    monthly_df = (
        lines_df.filter(isnotnull("order_date"))
        .groupBy(*group_cols, order_month())
        .agg(metric.alias(metric_name))
    )
    comparison_df = with_prior_year_values(
        monthly_df,
        [*group_cols, F.month("order_month")],
        year("order_month"),
        [metric_name],
    )
    prior_value = col(f"prior_{metric_name}")
    return comparison_df.withColumn(
        "growth_percent", percent(col(metric_name) - prior_value, F.abs(prior_value))
    )


def build_dense_monthly_series(
    lines_df: DataFrame, group_col: str, date_range: DateRange
) -> DataFrame:
    """Aggregate line count, sales and profit per group and month in `date_range`, zero-filling months without orders."""
    # Map out-of-range lines to a null month so their group still gets zero-filled rows.
    month = when(date_range.contains(), order_month()).alias("order_month")
    monthly_df = (
        lines_df.filter(isnotnull(group_col))
        .groupBy(group_col, month)
        .agg(line_count(), *money_totals())
    )
    return (
        pad_missing_periods(monthly_df, group_col, "order_month", date_range.months())
        .groupBy(group_col, "order_month")
        .agg(total("line_count").alias("line_count"), *_sum_amounts("sales", "profit"))
    )


def yearly_changes(lines_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate sales, profit, orders and customers per group and calendar year, with year-over-year differences."""
    change_cols = {
        "sales": "sales_change",
        "profit": "profit_change",
        "order_count": "orders_change",
        "customer_count": "customers_change",
    }
    yearly_df = kpis_by_level(
        lines_df.withColumn("year", year("order_date")), {"year": [*group_cols, "year"]}
    ).drop("level")
    dtypes = dict(yearly_df.dtypes)
    return with_prior_year_values(
        yearly_df, group_cols, col("year"), list(change_cols)
    ).select(
        *yearly_df.columns,
        *(
            expr(f"{kpi} - prior_{kpi}").cast(dtypes[kpi]).alias(change_col)
            for kpi, change_col in change_cols.items()
        ),
    )


def monthly_trend_with_selection(
    lines_df: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return sales and profit for all months, plus totals within `date_range` (null for months outside it)."""
    selection_aggs = (
        F.sum(when(date_range.contains(), coalesce_zero(amount_col))).alias(
            f"selected_{amount_col}"
        )
        for amount_col in ("sales", "profit")
    )
    monthly_df = (
        lines_df.filter(isnotnull("order_date"))
        .groupBy(order_month())
        .agg(*money_totals(), *selection_aggs)
    )
    return monthly_df.select(
        year_month("order_month").alias("year_month"), *monthly_df.columns[1:]
    )


def year_to_date(
    lines_df: DataFrame, group_col: str, first_year: int, last_year: int
) -> DataFrame:
    """Compute daily year-to-date sales and distinct customers per group, with prior-year values.

    A customer is counted on the day of their first order of the year, which turns the running
    distinct count into a running sum. 29 February is compared with 28 February of the prior year.
    """
    date_range = DateRange.years(first_year - 1, last_year)
    as_of_date = when(date_range.contains(), col("order_date")).alias("as_of_date")
    lines_df = lines_df.filter(isnotnull(group_col)).select(
        group_col, as_of_date, "customer_id", "sales"
    )
    daily_sales_df = lines_df.groupBy(group_col, "as_of_date").agg(
        F.sum("sales").alias("sales")
    )
    first_orders_df = (
        lines_df.dropna(subset=["as_of_date", "customer_id"])
        .groupBy(group_col, year("as_of_date"), "customer_id")
        .agg(F.min("as_of_date").alias("as_of_date"))
        .select(group_col, "as_of_date", lit(1).alias("customers"))
    )
    ytd_window = Window.partitionBy(group_col, year("as_of_date")).orderBy("as_of_date")
    ytd_df = (
        pad_missing_periods(daily_sales_df, group_col, "as_of_date", date_range.days())
        .unionByName(first_orders_df, allowMissingColumns=True)
        .groupBy(group_col, "as_of_date")
        .agg(total("sales").alias("sales"), total("customers").alias("customers"))
        .select(
            group_col,
            "as_of_date",
            F.sum("sales").over(ytd_window).cast(MONEY_TOTAL).alias("ytd_sales"),
            F.sum("customers").over(ytd_window).alias("ytd_customers"),
        )
    )
    # The series has one row per day, so the prior-year lag is 365 rows, or 366 across a leap day.
    daily_window = Window.partitionBy(group_col).orderBy("as_of_date")
    spans_leap_day = datediff("as_of_date", add_months("as_of_date", -12)) == 366
    prior_year_cols = {
        f"prior_{name}": when(
            spans_leap_day, lag(name, 366).over(daily_window)
        ).otherwise(lag(name, 365).over(daily_window))
        for name in ("ytd_sales", "ytd_customers")
    }
    return ytd_df.withColumns(prior_year_cols).filter(year("as_of_date") >= first_year)


def _sum_amounts(*amount_cols: str) -> list[Column]:
    return [
        total(amount_col).cast(MONEY_TOTAL).alias(amount_col)
        for amount_col in amount_cols
    ]
