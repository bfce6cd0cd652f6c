"""Independent DuckDB SQL reference implementations of the report queries, used by the tests."""

MONTH = "date_trunc('month', order_date)::DATE"
COUNTS = "count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count"


def total(amount: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28, 4)"


TOTALS = f"{total('sales')} AS sales, {total('profit')} AS profit"


def _scaled_sum(amount: str) -> str:
    return f"(sum({amount}) * 10000)::HUGEINT"


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of integers rounded to one decimal place. DuckDB would divide decimals as doubles."""
    rounded_tenths = f"(20 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({rounded_tenths}))::DECIMAL(30, 0) * 0.1)::DECIMAL(28, 1)"


def _percent_change_sql(numerator: str, denominator: str, offset: int) -> str:
    """Build SQL for the percent change in `numerator / denominator` from `offset` rows earlier in window `w`."""
    prior_numerator = f"lag({numerator}, {offset}) OVER w"
    prior_denominator = f"nullif(lag({denominator}, {offset}) OVER w, 0)"
    return _rounded_ratio_sql(
        f"100 * ({numerator} * {prior_denominator} - {prior_numerator} * {denominator})",
        f"{prior_numerator} * {denominator}",
    )


def _monthly_yoy_sql(
    numerator: str,
    denominator: str,
    alias: str,
    prior_alias: str,
    is_count: bool = False,
) -> str:
    metric_expr = "n" if is_count else _rounded_ratio_sql("n", "d")
    return f"""
        SELECT order_month, {metric_expr} AS {alias}, lag({metric_expr}, 12) OVER w AS {prior_alias},
            {_percent_change_sql("n", "d", 12)} AS percent_difference
        FROM (SELECT {MONTH} AS order_month, {numerator} AS n, {denominator} AS d FROM stg_orders GROUP BY 1)
        WINDOW w AS (ORDER BY order_month NULLS LAST) ORDER BY order_month NULLS LAST
    """


PROFIT_MONTHLY_YOY = _monthly_yoy_sql(
    _scaled_sum("profit"), "10000", "profit_by_month", "profit_prev_period"
)
ORDERS_MONTHLY_YOY = _monthly_yoy_sql(
    "count(DISTINCT order_id)",
    "1",
    "orders_by_month",
    "orders_prev_period",
    is_count=True,
)
CUSTOMERS_MONTHLY_YOY = _monthly_yoy_sql(
    "count(DISTINCT customer_id)",
    "1",
    "customers_by_month",
    "customers_prev_period",
    is_count=True,
)
DISCOUNT_MONTHLY_YOY = _monthly_yoy_sql(
    _scaled_sum("discount"),
    "100 * count(discount)",
    "discount_by_month",
    "discount_prev_period",
)
SALES_PER_CUSTOMER_YOY = _monthly_yoy_sql(
    _scaled_sum("sales"),
    "10000 * count(DISTINCT customer_id)",
    "customer_sales_by_month",
    "customer_sales_prev",
)

KPI_YEARLY = f"""
    SELECT year, {_rounded_ratio_sql("p", "10000")} AS profit, {_percent_change_sql("p", "1", 1)} AS profit_change,
        {_rounded_ratio_sql("s", "10000")} AS sales, {_percent_change_sql("s", "1", 1)} AS sales_change,
        orders, {_percent_change_sql("orders", "1", 1)} AS orders_change,
        {_rounded_ratio_sql("100 * p", "s")} AS profit_margin, {_percent_change_sql("p", "s", 1)} AS profit_margin_change
    FROM (
        SELECT date_trunc('year', order_date)::DATE AS year, {_scaled_sum("profit")} AS p, {_scaled_sum("sales")} AS s,
            count(DISTINCT order_id) AS orders
        FROM stg_orders GROUP BY 1
    )
    WINDOW w AS (ORDER BY year NULLS LAST) ORDER BY year NULLS LAST
"""

PROFIT_DYNAMICS = """
    SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, sum(profit)::DECIMAL(28, 2) AS profit_sum
    FROM (SELECT *, unnest(['month', 'year']) AS grain FROM stg_orders)
    GROUP BY ALL ORDER BY grain, period_start NULLS LAST
"""

CATEGORY_SALES_PROFIT = f"""
    SELECT {MONTH} AS order_year_month, category, subcategory,
        sum(sales)::DECIMAL(28, 2) AS sales_sum, sum(profit)::DECIMAL(28, 2) AS profit_sum
    FROM stg_orders WHERE strftime(order_date, '%Y-%m') = '2019-03'
    GROUP BY ALL ORDER BY profit_sum DESC NULLS FIRST, category NULLS LAST, subcategory NULLS LAST
"""

TOP_PRODUCT_DAYS = """
    SELECT product_name, sum(profit)::DECIMAL(28, 2) AS profit_sum
    FROM stg_orders WHERE year(order_date) = 2018 AND profit IS NOT NULL
    GROUP BY product_name, order_date ORDER BY sum(profit) DESC, product_name NULLS LAST, order_date LIMIT 10
"""

TOP_PRODUCTS_YEARLY = """
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY profit DESC, product_name)::INT AS place,
        product_name, profit::DECIMAL(28, 2) AS profit_sum
    FROM (SELECT year(order_date)::INT AS year, product_name, sum(profit) AS profit FROM stg_orders GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL QUALIFY place <= 10
"""

MANAGER_PROFIT = """
    SELECT person, sum(profit)::DECIMAL(28, 4) AS profit_manager
    FROM stg_orders JOIN stg_people USING (region)
    GROUP BY ALL ORDER BY profit_manager DESC NULLS FIRST, person NULLS LAST
"""

DISCOUNT_LEVEL_PROFIT = f"""
    SELECT *, 100 * profit / nullif(sales, 0) AS profit_margin
    FROM (
        SELECT category, discount, count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines, {TOTALS}
        FROM stg_orders GROUP BY ALL
    )
"""

RETURNS_BY_STATE = """
    SELECT state, sum(sales)::DECIMAL(28, 4) AS returned_sales_sum, count(returned) AS returned_order_count
    FROM stg_orders JOIN (SELECT DISTINCT * FROM stg_returns) USING (order_id)
    GROUP BY state, returned ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST, 3 DESC
"""

LOST_PROFIT_BY_STATE = f"""
    SELECT state, count(DISTINCT order_id) AS order_count, count(DISTINCT order_id) FILTER (back) AS returned_orders,
        100 * returned_orders / nullif(order_count, 0) AS return_percent,
        {total("sales", "back")} AS lost_sales, {total("profit", "back")} AS lost_profit
    FROM (SELECT *, order_id IN (SELECT order_id FROM stg_returns WHERE returned = 'Yes') AS back FROM stg_orders)
    GROUP BY state
"""

WEEKLY_SHIPPING_SUMMARY = """
    SELECT isoyear(order_date)::INT AS year, week(order_date)::INT AS week, ship_mode,
        count(DISTINCT order_id) AS order_count, count(*) AS line_count, count(*) - count(delay) AS unknown_lines,
        avg(delay) AS mean_days, max(delay)::INT AS max_days
    FROM (SELECT *, if(ship_date >= order_date, ship_date - order_date, NULL) AS delay FROM stg_orders)
    WHERE order_date IS NOT NULL GROUP BY ALL
"""

CUSTOMER_YEARLY_CHANGE = f"""
    SELECT customer_id, y AS year, {total("sales", "later")} AS sales, {total("sales", "NOT later")} AS prior_sales,
        {total("if(later, sales, -sales)")} AS sales_change,
        CASE WHEN bool_and(later) THEN 'gained' WHEN bool_or(later) THEN 'kept' ELSE 'lost' END AS status
    FROM (
        SELECT *, year(order_date) = y AS later FROM (SELECT *, unnest([2017, 2018, 2019]) AS y FROM stg_orders)
        WHERE customer_id IS NOT NULL AND year(order_date) IN (y - 1, y)
    )
    GROUP BY customer_id, y
"""

# Exact per-customer totals underlying the approximate percentiles.
CUSTOMER_YEAR_TOTALS = """
    SELECT year(order_date) AS year, segment, sum(sales) AS customer_sales
    FROM stg_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND sales IS NOT NULL
    GROUP BY 1, 2, customer_id
"""
