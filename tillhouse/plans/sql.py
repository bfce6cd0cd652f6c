"""Independent DuckDB reference queries that compute the expected pipeline results for the tests."""

from tillhouse.dashboards import sql as dashboards
from tillhouse.incremental.sql import ALL_RETURNS, UPSERT_STAGING_ORDERS
from tillhouse.reports import sql as reports
from tillhouse.staging.sql import parsed_lines
from tillhouse.warehouse.sql import IN_CALENDAR, STAR_ROW_COUNTS, build_load_ctes


def _row_counts_sql(label_col: str, **queries: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_col}, count(*) AS row_count FROM ({query})"
        for name, query in queries.items()
    )


def _staged_feed_sql(feed: str) -> str:
    return f"(FROM ({parsed_lines(feed)}) WHERE reason IS NULL)"


PUBLISH_KPI_REPORTS = _row_counts_sql(
    "report",
    profit_monthly_yoy=reports.PROFIT_MONTHLY_YOY,
    kpi_yearly=reports.KPI_YEARLY,
    orders_monthly_yoy=reports.ORDERS_MONTHLY_YOY,
    discount_monthly_yoy=reports.DISCOUNT_MONTHLY_YOY,
    customers_monthly_yoy=reports.CUSTOMERS_MONTHLY_YOY,
    sales_per_customer_yoy=reports.SALES_PER_CUSTOMER_YOY,
    returns_by_state=reports.RETURNS_BY_STATE,
    profit_dynamics=reports.PROFIT_DYNAMICS,
    category_sales_profit=reports.CATEGORY_SALES_PROFIT,
    top_product_days=reports.TOP_PRODUCT_DAYS,
    manager_profit=reports.MANAGER_PROFIT,
)

PUBLISH_DASHBOARD_TABLES = _row_counts_sql(
    "table_name",
    month_scorecard=dashboards.MONTH_SCORECARD,
    signed_profit_growth=dashboards.SIGNED_PROFIT_GROWTH,
    dense_monthly_series=dashboards.DENSE_MONTHLY_SERIES,
    category_year_pivot=dashboards.CATEGORY_YEAR_PIVOT,
    yearly_trends=dashboards.YEARLY_TRENDS,
    trend_with_selection=dashboards.TREND_WITH_SELECTION,
    date_drilldown=dashboards.DATE_DRILLDOWN,
    metrics_by_dimension=dashboards.METRICS_BY_DIMENSION,
)

FILES_TO_DASHBOARD = f"""
    {build_load_ctes(_staged_feed_sql("orders"), _staged_feed_sql("returns"), _staged_feed_sql("people"))}
    SELECT strftime(order_date, '%Y-%m') AS year_month, manager_name, returned, count(*) AS line_count,
        count(DISTINCT order_id) AS order_count, {reports.TOTALS}
    FROM loaded WHERE {IN_CALENDAR} GROUP BY ALL
"""

FULL_REFRESH_WAREHOUSE = (
    f"{build_load_ctes(orders=f'({UPSERT_STAGING_ORDERS})')} {STAR_ROW_COUNTS}"
)

_CALENDAR_YEAR = f"if({IN_CALENDAR}, isoyear(order_date), NULL)::INT AS year"
AUDIT_PUBLISHED_WAREHOUSE = f"""
    {build_load_ctes(orders=f"({UPSERT_STAGING_ORDERS})")}
    SELECT year, count(*) - count(returned) AS source_rows, count(returned) AS fact_rows,
        count(*) FILTER (returned) AS returned_rows,
        count(*) FILTER (NOT {IN_CALENDAR.replace("order_date", "ship_date")}) AS stray_ship_dates,
        coalesce(sum(profit), 0)::DECIMAL(28, 1) AS profit, coalesce(sum(sales), 0)::DECIMAL(28, 1) AS sales
    FROM (SELECT {_CALENDAR_YEAR} FROM repaired UNION ALL BY NAME SELECT {_CALENDAR_YEAR}, * FROM loaded)
    GROUP BY year
"""

_EXPORTED = f"SELECT * EXCLUDE (copies, reason) FROM loaded WHERE {IN_CALENDAR}"
REFRESH_DASHBOARD_FEED = f"""
    SELECT row_id, change_type, strftime(latest.order_date, '%Y-%m') AS year_month, latest.sales AS sales_amount,
        latest.profit AS profit, latest.returned AS returned
    FROM (
        SELECT row_id, if(b.order_id IS NULL, a, b) AS latest,
            CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed'
                 WHEN a <> b THEN 'changed' ELSE 'same' END AS change_type
        FROM ({build_load_ctes()} {_EXPORTED}) a
        FULL JOIN ({build_load_ctes(f"({UPSERT_STAGING_ORDERS})", ALL_RETURNS)} {_EXPORTED}) b USING (row_id)
    )
"""
