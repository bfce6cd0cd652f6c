"""DuckDB reference queries for the model outputs that the tests can verify exactly."""

from tillhouse.reports.sql import MONTH, total

DISCOUNT_MARGIN_FIT = """
    SELECT subcategory, count(*) AS line_count,
        if(count(DISTINCT discount) > 1, regr_intercept(profit / sales, discount), NULL) AS intercept,
        if(count(DISTINCT discount) > 1, regr_slope(profit / sales, discount), NULL) AS slope,
        if(intercept > 0.000001 AND slope < -0.000001, -intercept / slope, NULL) AS break_even_discount
    FROM stg_orders WHERE subcategory IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL AND sales > 0
    GROUP BY subcategory
"""

FORECAST_YEAR_ACTUALS = f"""
    SELECT c.category, c.month::DATE AS order_month, {total("sales")} AS actual_sales
    FROM (
        SELECT category, unnest(generate_series(DATE '2019-01-01', DATE '2019-12-01', INTERVAL 1 MONTH)) AS month
        FROM (SELECT DISTINCT category FROM stg_orders WHERE year(order_date) BETWEEN 2016 AND 2018)
        WHERE category IS NOT NULL
    ) c
    LEFT JOIN stg_orders o ON o.category = c.category AND {MONTH} = c.month
    GROUP BY ALL
"""

SCORED_ORDER_OUTCOMES = """
    SELECT order_id, EXISTS (FROM stg_returns r WHERE r.order_id = o.order_id AND returned = 'Yes') AS returned
    FROM stg_orders o WHERE order_id IS NOT NULL GROUP BY order_id HAVING year(min(order_date)) = 2019
"""
