"""Report queries that run on a data directory for the standard reporting periods."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import DateRange
from tillhouse.reports import customers, profit, returns, shipping, year_over_year
from tillhouse.sources.inputs import PEOPLE, RETURNS, read_input, read_orders

REPORT_MONTH = DateRange.month(2019, 3)
REPORT_YEAR = DateRange.years(2018)


def profit_monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly profit year over year."""
    return year_over_year.monthly_profit(read_orders(spark, data_dir))


def orders_monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly order counts year over year."""
    return year_over_year.monthly_orders(read_orders(spark, data_dir))


def customers_monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly customer counts year over year."""
    return year_over_year.monthly_customers(read_orders(spark, data_dir))


def discount_monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly average discount year over year."""
    return year_over_year.monthly_discount(read_orders(spark, data_dir))


def sales_per_customer_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales per customer year over year."""
    return year_over_year.monthly_sales_per_customer(read_orders(spark, data_dir))


def kpi_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly profit, sales, order count and margin, each with its percent change."""
    return year_over_year.yearly_kpis(read_orders(spark, data_dir))


def profit_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by month and by year."""
    return profit.profit_by_period(read_orders(spark, data_dir))


def category_sales_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit by category and subcategory for the report month."""
    return profit.by_category(read_orders(spark, data_dir), REPORT_MONTH)


def top_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest single-day product profits in the report year."""
    return profit.top_daily_product_profits(read_orders(spark, data_dir), REPORT_YEAR)


def top_products_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable products of each year."""
    return profit.top_products_per_year(read_orders(spark, data_dir))


def manager_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regional managers by profit."""
    return profit.profit_by_manager(
        read_orders(spark, data_dir), read_input(spark, data_dir, PEOPLE)
    )


def discount_level_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and margin by category and discount."""
    return profit.profit_by_discount_level(read_orders(spark, data_dir))


def returns_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by state for orders that have a return record."""
    return returns.sales_with_return_records(
        read_orders(spark, data_dir), read_input(spark, data_dir, RETURNS)
    )


def lost_profit_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's return rate and the sales and profit lost to returns."""
    return returns.summarize_return_losses(
        read_orders(spark, data_dir), read_input(spark, data_dir, RETURNS)
    )


def weekly_shipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order counts and days to ship by week and ship mode."""
    return shipping.weekly_delays(read_orders(spark, data_dir))


def customer_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's sales year over year for 2017 through 2019."""
    return customers.yearly_change(read_orders(spark, data_dir), 2017, 2019)


def approx_customer_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 50th, 90th and 99th percentiles of sales per customer, by year and segment."""
    return customers.sales_percentiles(read_orders(spark, data_dir))
