"""Dashboard queries that run against a data directory with the default selections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.dashboards import (
    breakdowns,
    filters,
    pages,
    saved_views,
    scorecards,
    selection_pages,
    sketches,
    trends,
)
from tillhouse.functions.dates import DateRange
from tillhouse.functions.measures import total
from tillhouse.sources.inputs import DASHBOARD_VIEWS, read_input, read_orders
from tillhouse.sources.target import Target, publish_and_read_back

DEFAULT_DASHBOARD = pages.Dashboard()


def month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seven KPIs for the selected month and regions with the prior year."""
    return DEFAULT_DASHBOARD.month_scorecard(read_orders(spark, data_dir))


def signed_profit_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly year-over-year profit growth per subcategory, correctly signed for negative baselines."""
    return DEFAULT_DASHBOARD.signed_profit_growth(read_orders(spark, data_dir))


def dense_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly time series per state, zero-filling months without orders."""
    return DEFAULT_DASHBOARD.dense_monthly_series(read_orders(spark, data_dir))


def category_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by category and subcategory, pivoted by year."""
    return DEFAULT_DASHBOARD.category_year_pivot(read_orders(spark, data_dir))


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs and their year-over-year changes by region and segment."""
    return DEFAULT_DASHBOARD.yearly_trends(read_orders(spark, data_dir))


def trend_with_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full monthly trend with separate totals for the selected date range."""
    return DEFAULT_DASHBOARD.trend_with_selection(read_orders(spark, data_dir))


def date_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate KPIs at year, month and day grain."""
    return DEFAULT_DASHBOARD.date_drilldown(read_orders(spark, data_dir))


def metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit by state and by month in long format."""
    return DEFAULT_DASHBOARD.metrics_by_dimension(read_orders(spark, data_dir))


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Devices order lines for Private and Small Firm customers in two regions, July 2018 to June 2019."""
    column_filters = {
        "segment": ["Private", "Small Firm"],
        "region": ["Coast", "Lakes"],
        "category": ["Devices"],
    }
    return filters.filter_lines(
        read_orders(spark, data_dir),
        column_filters,
        DateRange(date(2018, 7, 1), date(2019, 6, 30)),
    )


def top_bottom_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines for the top ten and bottom ten customers by profit."""
    ranked_df = filters.filter_top_bottom_lines(
        read_orders(spark, data_dir), "customer_id", total("profit"), 10
    )
    customer_profit = col("metric").alias("customer_profit")
    return ranked_df.select(
        "side",
        "place",
        "customer_id",
        customer_profit,
        "row_id",
        "order_date",
        "sales",
        "profit",
    )


def cross_filter_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four charts for 2019, cross-filtered by segment, category and region."""
    lines_df = filters.filter_lines(
        read_orders(spark, data_dir), days=DateRange.years(2019)
    )
    chart_filters = {
        "segment": ["Enterprise"],
        "category": ["Devices"],
        "region": ["Coast"],
    }
    return filters.cross_filtered_charts(
        lines_df, ["segment", "category", "region", "state"], chart_filters
    )


def range_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seven KPIs per category for mid-February through August 2019 with the same period in 2018."""
    date_range = DateRange(date(2019, 2, 15), date(2019, 8, 31))
    return scorecards.build_scorecard(
        read_orders(spark, data_dir), date_range, by=["category"]
    ).drop("difference")


def publish_selection_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top and bottom ten members by profit for six charts per saved view."""
    lines_df = read_orders(spark, data_dir)
    views_df = read_input(spark, data_dir, DASHBOARD_VIEWS)
    return selection_pages.publish_pages(
        lines_df, views_df, Target.scratch(spark, "pages")
    ).read(selection_pages.PAGES)


def saved_view_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved view's KPIs for its date range and the same range in the prior year."""
    return saved_views.build_view_scorecards(
        read_orders(spark, data_dir), read_input(spark, data_dir, DASHBOARD_VIEWS)
    )


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a cube of monthly KPIs for every combination of segment, region and category filters."""
    cube_df = breakdowns.filter_cube(
        read_orders(spark, data_dir), ["segment", "region", "category"]
    )
    return publish_and_read_back("filter_cube", cube_df)


def year_to_date_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily year-to-date sales and customer counts per region with the prior year."""
    return trends.year_to_date(
        read_orders(spark, data_dir),
        "region",
        DEFAULT_DASHBOARD.first_year,
        DEFAULT_DASHBOARD.last_year,
    )


def approx_distinct_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sketches, then estimate distinct orders and customers per region by month, year and all time."""
    sketches_df = publish_and_read_back(
        "monthly_sketches",
        sketches.monthly_sketches(read_orders(spark, data_dir), ["region"]),
    )
    return sketches.estimate_distinct_counts(sketches_df, ["region"])
