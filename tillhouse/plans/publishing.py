"""Publish the reports and dashboard tables. Each set is written concurrently and published atomically."""

from pyspark.sql import DataFrame

from tillhouse.dashboards.pages import Dashboard
from tillhouse.functions.dates import DateRange
from tillhouse.reports import profit, returns, year_over_year
from tillhouse.sources.release import Release
from tillhouse.sources.target import Target
from tillhouse.staging.load import Staging


def publish_reports(
    staging: Staging, target: Target, month: DateRange, year: DateRange
) -> Release:
    """Replace the eleven KPI reports. `month` filters the category report and `year` filters the product ranking."""
    orders = staging.orders
    return target.publish(
        {
            "profit_monthly_yoy": year_over_year.monthly_profit(orders),
            "kpi_yearly": year_over_year.yearly_kpis(orders),
            "orders_monthly_yoy": year_over_year.monthly_orders(orders),
            "discount_monthly_yoy": year_over_year.monthly_discount(orders),
            "customers_monthly_yoy": year_over_year.monthly_customers(orders),
            "sales_per_customer_yoy": year_over_year.monthly_sales_per_customer(orders),
            "returns_by_state": returns.sales_with_return_records(
                orders, staging.returns
            ),
            "profit_dynamics": profit.profit_by_period(orders),
            "category_sales_profit": profit.by_category(orders, month),
            "top_product_days": profit.top_daily_product_profits(orders, year),
            "manager_profit": profit.profit_by_manager(orders, staging.people),
        }
    )


def publish_dashboard(
    orders: DataFrame, target: Target, dashboard: Dashboard
) -> Release:
    """Replace the eight dashboard tables, using the month and other selections in `dashboard`."""
    return target.publish(dashboard.tables(orders))
