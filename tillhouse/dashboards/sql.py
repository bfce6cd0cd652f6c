"""Independent DuckDB SQL reference implementations of the dashboard queries, used by the tests."""

from tillhouse.reports.sql import COUNTS, MONTH, TOTALS, total

_DATED_ORDERS = "(FROM stg_orders WHERE order_date IS NOT NULL)"
_YEAR_MONTH = "strftime(order_date, '%Y-%m')"


def _kpis_sql(predicate: str) -> str:
    sales = total("sales", predicate)
    profit = total("profit", predicate)
    customer_count = f"count(DISTINCT customer_id) FILTER ({predicate})"
    return f"""[
        {sales}::DOUBLE, {profit}, count(DISTINCT order_id) FILTER ({predicate}), {customer_count},
        100 * sum(discount) FILTER ({predicate}) / count(discount) FILTER ({predicate}),
        {sales} / nullif({customer_count}, 0), 100 * {profit} / nullif({sales}, 0)
    ]"""


def _scorecard_columns_sql(current_predicate: str, prior_predicate: str) -> str:
    return f"""
        unnest(['sales', 'profit', 'orders', 'customers', 'average_discount', 'sales_per_customer', 'profit_margin'])
            AS metric,
        unnest({_kpis_sql(current_predicate)}) AS current_value, unnest({_kpis_sql(prior_predicate)}) AS prior_value
    """


MONTH_SCORECARD = f"""
    SELECT *, current_value - prior_value AS difference
    FROM (
        SELECT {_scorecard_columns_sql(f"{_YEAR_MONTH} = '2019-03'", f"{_YEAR_MONTH} = '2018-03'")}
        FROM stg_orders WHERE region IN ('Coast', 'Plains')
    )
"""

RANGE_VS_PRIOR_YEAR = f"""
    SELECT *, (current_value - prior_value) * 100 / nullif(abs(prior_value), 0) AS change_percent,
        CASE sign(current_value - prior_value) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS direction
    FROM (
        SELECT category, {_scorecard_columns_sql("year(order_date) = 2019", "year(order_date) = 2018")}
        FROM stg_orders
        WHERE year(order_date) IN (2018, 2019) AND strftime(order_date, '%m-%d') BETWEEN '02-15' AND '08-31'
        GROUP BY category
    )
"""

SIGNED_PROFIT_GROWTH = f"""
    WITH months AS (SELECT subcategory, {MONTH} AS order_month, {total("profit")} AS profit FROM {_DATED_ORDERS} GROUP BY ALL)
    SELECT m.*, p.profit AS prior_profit, (m.profit - p.profit) * 100 / nullif(abs(p.profit), 0) AS growth_percent
    FROM months m LEFT JOIN months p
        ON p.subcategory IS NOT DISTINCT FROM m.subcategory AND p.order_month = m.order_month - INTERVAL 1 YEAR
"""

DENSE_MONTHLY_SERIES = f"""
    SELECT s.state, s.month::DATE AS order_month, count(row_id) AS line_count, {TOTALS}
    FROM (
        SELECT state, unnest(generate_series(DATE '2016-01-01', DATE '2019-12-01', INTERVAL 1 MONTH)) AS month
        FROM (SELECT DISTINCT state FROM stg_orders WHERE state IS NOT NULL)
    ) s
    LEFT JOIN stg_orders o ON o.state = s.state AND {MONTH} = s.month
    GROUP BY ALL
"""

_PIVOT_COLUMNS = ", ".join(
    f"(sum({amount_col}) FILTER (year(order_date) = {year}))::DECIMAL(28, 4) AS {amount_col}_{year}"
    for amount_col in ("sales", "profit")
    for year in range(2016, 2020)
)
CATEGORY_YEAR_PIVOT = f"""
    SELECT category, subcategory, {_PIVOT_COLUMNS},
        (profit_2017 - profit_2016)::DECIMAL(28, 4) AS profit_change_2017,
        (profit_2018 - profit_2017)::DECIMAL(28, 4) AS profit_change_2018,
        (profit_2019 - profit_2018)::DECIMAL(28, 4) AS profit_change_2019
    FROM stg_orders WHERE year(order_date) BETWEEN 2016 AND 2019 GROUP BY category, subcategory
"""

YEARLY_TRENDS = f"""
    WITH years AS (SELECT region, segment, year(order_date)::INT AS year, {TOTALS}, {COUNTS} FROM {_DATED_ORDERS} GROUP BY ALL)
    SELECT y.*, (y.sales - p.sales)::DECIMAL(28, 4) AS sales_change,
        (y.profit - p.profit)::DECIMAL(28, 4) AS profit_change,
        y.order_count - p.order_count AS orders_change, y.customer_count - p.customer_count AS customers_change
    FROM years y LEFT JOIN years p
        ON p.region IS NOT DISTINCT FROM y.region AND p.segment IS NOT DISTINCT FROM y.segment AND p.year = y.year - 1
"""

TREND_WITH_SELECTION = f"""
    SELECT {_YEAR_MONTH} AS year_month, {TOTALS},
        if(bool_or(chosen), {total("sales", "chosen")}, NULL) AS selected_sales,
        if(bool_or(chosen), {total("profit", "chosen")}, NULL) AS selected_profit
    FROM (SELECT *, order_date BETWEEN DATE '2019-02-15' AND DATE '2019-04-14' AS chosen FROM {_DATED_ORDERS})
    GROUP BY ALL
"""

DATE_DRILLDOWN = f"""
    SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, {TOTALS}, {COUNTS}
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM {_DATED_ORDERS}) GROUP BY ALL
"""

METRICS_BY_DIMENSION = f"""
    SELECT dimension, member, metric, amount
    FROM (
        SELECT 'state' AS dimension, state AS member, {TOTALS} FROM stg_orders GROUP BY 2
        UNION ALL SELECT 'year_month', {_YEAR_MONTH}, {TOTALS} FROM stg_orders GROUP BY 2
    ) UNPIVOT (amount FOR metric IN (sales, profit))
"""

SLICE_SALES = """
    FROM stg_orders
    WHERE segment IN ('Private', 'Small Firm') AND region IN ('Coast', 'Lakes') AND category = 'Devices'
        AND order_date BETWEEN DATE '2018-07-01' AND DATE '2019-06-30'
"""

TOP_BOTTOM_FILTER = f"""
    WITH ranked AS (
        SELECT side, row_number() OVER (
            PARTITION BY side ORDER BY if(side = 'top', -customer_profit, customer_profit), customer_id)::INT AS place,
            customer_id, customer_profit
        FROM (
            SELECT customer_id, {total("profit")} AS customer_profit, unnest(['top', 'bottom']) AS side
            FROM stg_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
        )
    )
    SELECT ranked.*, row_id, order_date, sales, profit FROM ranked JOIN stg_orders USING (customer_id) WHERE place <= 10
"""

CROSS_FILTER_CHARTS = f"""
    SELECT chart, member, {TOTALS}, count(DISTINCT order_id) AS order_count
    FROM (
        SELECT *, unnest(['segment', 'category', 'region', 'state']) AS chart,
            unnest([segment, category, region, state]) AS member
        FROM stg_orders WHERE year(order_date) = 2019
    )
    WHERE (chart = 'segment' OR segment = 'Enterprise') AND (chart = 'category' OR category = 'Devices')
        AND (chart = 'region' OR region = 'Coast')
    GROUP BY ALL
"""

_VIEW_PREDICATE = " AND ".join(
    f"(coalesce(len({list_col}), 0) = 0 OR ({column} IS NOT NULL AND list_contains({list_col}, {column})))"
    for column, list_col in (
        ("segment", "segments"),
        ("region", "regions"),
        ("state", "states"),
        ("category", "categories"),
        ("ship_mode", "ship_modes"),
    )
)


def _view_kpis_sql(prefix: str, years_back: int) -> str:
    date_predicate = f"""
        (date_from IS NULL OR order_date >= date_from - INTERVAL {years_back} YEAR)
        AND (date_to IS NULL OR order_date <= date_to - INTERVAL {years_back} YEAR)
    """
    return f"""
        {total("sales", date_predicate)} AS {prefix}sales, {total("profit", date_predicate)} AS {prefix}profit,
        count(DISTINCT order_id) FILTER ({date_predicate}) AS {prefix}order_count
    """


SAVED_VIEW_SCORECARDS = f"""
    SELECT view_id, {_view_kpis_sql("", 0)}, {_view_kpis_sql("prior_", 1)}
    FROM dashboard_views LEFT JOIN {_DATED_ORDERS} ON {_VIEW_PREDICATE} GROUP BY view_id
"""

DASHBOARD_FILTER_CUBE = f"""
    SELECT {_YEAR_MONTH} AS year_month, grouping(segment) = 0 AS by_segment, grouping(region) = 0 AS by_region,
        grouping(category) = 0 AS by_category, segment, region, category, {TOTALS}, {COUNTS}
    FROM {_DATED_ORDERS} GROUP BY year_month, CUBE (segment, region, category)
"""


def _year_to_date_sql(prefix: str, date_expr: str) -> str:
    from_clause = f"""
        FROM stg_orders o WHERE o.region = d.region AND year(order_date) = year({date_expr}) AND order_date <= {date_expr}
    """
    return f"""
        (SELECT {total("sales")} {from_clause}) AS {prefix}ytd_sales,
        (SELECT count(DISTINCT customer_id) {from_clause}) AS {prefix}ytd_customers
    """


YEAR_TO_DATE_VS_PRIOR_YEAR = f"""
    SELECT region, as_of_date, {_year_to_date_sql("", "as_of_date")}, {_year_to_date_sql("prior_", "as_of_date - INTERVAL 1 YEAR")}
    FROM (
        SELECT region, unnest(generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY))::DATE AS as_of_date
        FROM (SELECT DISTINCT region FROM stg_orders WHERE region IS NOT NULL)
    ) d
"""

# Exact distinct counts, used to validate the sketch estimates.
EXACT_DISTINCT_COUNTS = f"""
    SELECT region, grain, period_start, {COUNTS}
    FROM (
        SELECT *, unnest(['month', 'year', 'all']) AS grain,
            unnest([{MONTH}, date_trunc('year', order_date)::DATE, NULL]) AS period_start
        FROM {_DATED_ORDERS}
    )
    GROUP BY ALL
"""


def _chart_members_sql(chart: str) -> str:
    filter_list_cols = {
        "segment": "segments",
        "region": "regions",
        "state": "states",
        "category": "categories",
    }
    predicates = (
        f"(coalesce(len({list_col}), 0) = 0 OR list_contains({list_col}, {column}))"
        for column, list_col in (filter_list_cols | {"ship_mode": "ship_modes"}).items()
        if column != chart
    )
    return f"""
        SELECT view_id, '{chart}' AS chart, {chart} AS member, {TOTALS}, count(DISTINCT order_id) AS order_count
        FROM dashboard_views JOIN stg_orders
            ON order_date BETWEEN coalesce(date_from, order_date) AND coalesce(date_to, order_date)
        WHERE {chart} IS NOT NULL AND {" AND ".join(predicates)} GROUP BY ALL
    """


_PAGE_CHARTS = ("segment", "region", "state", "category", "ship_mode", "product_name")
PUBLISH_SELECTION_PAGES = f"""
    SELECT *, row_number() OVER (PARTITION BY view_id, chart ORDER BY profit DESC, member) AS top_place,
        row_number() OVER (PARTITION BY view_id, chart ORDER BY profit, member) AS bottom_place
    FROM ({" UNION ALL ".join(map(_chart_members_sql, _PAGE_CHARTS))}) QUALIFY least(top_place, bottom_place) <= 10
"""
