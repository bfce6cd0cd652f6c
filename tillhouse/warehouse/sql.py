"""Independent DuckDB SQL reference implementations of the warehouse queries, used by the tests.

Surrogate key assignment is arbitrary, so the queries omit those columns.
"""

from tillhouse.staging.sql import ORDER_COLUMNS

IN_CALENDAR = "order_date BETWEEN DATE '2000-01-01' AND DATE '2030-01-01'"
DATE_KEYS = """
    strftime(order_date, '%Y%m%d')::INT AS order_date_id, strftime(ship_date, '%Y%m%d')::INT AS ship_date_id
"""


def build_load_ctes(
    orders: str = "stg_orders", returns: str = "stg_returns", people: str = "stg_people"
) -> str:
    """Build a WITH clause with CTEs for the `repaired`, `screened` and `loaded` lines and each dimension's members."""
    return f"""
        WITH repaired AS (
            SELECT * REPLACE (
                CASE WHEN postal_code IS NULL AND city = 'Burlington' AND state = 'Vermont' THEN '05401'
                     ELSE postal_code END AS postal_code)
            FROM (SELECT {ORDER_COLUMNS} FROM {orders})
        ),
        screened AS (
            SELECT c.*, m.manager_name,
                CASE WHEN count(*) OVER (PARTITION BY row_id) > 1 THEN 'duplicate_key'
                     WHEN {ORDER_COLUMNS.replace(",", " IS NULL OR")} IS NULL THEN 'null_value'
                     WHEN coalesce(managers, 0) = 0 THEN 'no_manager'
                     WHEN managers > 1 THEN 'several_managers' END AS reason
            FROM (SELECT *, count(*) AS copies FROM repaired GROUP BY ALL) c
            LEFT JOIN (
                SELECT region AS managed, min(person) AS manager_name, count(DISTINCT person) AS managers
                FROM {people} GROUP BY ALL
            ) m ON managed = region
        ),
        loaded AS (
            SELECT *, EXISTS (FROM {returns} r WHERE r.order_id = s.order_id AND r.returned = 'Yes') AS returned
            FROM screened s WHERE reason IS NULL
        ),
        shipping_dim AS (SELECT DISTINCT ship_mode FROM repaired WHERE ship_mode IS NOT NULL),
        discount_dim AS (
            SELECT DISTINCT discount AS discount_percent, NULL::VARCHAR AS discount_descr
            FROM repaired WHERE discount IS NOT NULL
        ),
        customer_dim AS (
            FROM (SELECT DISTINCT customer_id, customer_name, segment FROM repaired) WHERE COLUMNS(*) IS NOT NULL
        ),
        product_dim AS (
            FROM (SELECT DISTINCT product_id, product_name, category, subcategory FROM repaired)
            WHERE COLUMNS(*) IS NOT NULL
        ),
        geography_dim AS (
            FROM (
                SELECT DISTINCT country, city, state, postal_code, region, person AS manager_name
                FROM repaired JOIN {people} USING (region)
            )
            WHERE COLUMNS(*) IS NOT NULL
        )
    """


STAR_ROW_COUNTS = """
    SELECT 'calendar_dim' AS table_name, DATE '2030-01-01' - DATE '2000-01-01' + 1 AS row_count
    UNION ALL SELECT 'order_status_dim', 2
    UNION ALL SELECT 'shipping_dim', count(*) FROM shipping_dim
    UNION ALL SELECT 'discount_dim', count(*) FROM discount_dim
    UNION ALL SELECT 'customer_dim', count(*) FROM customer_dim
    UNION ALL SELECT 'product_dim', count(*) FROM product_dim
    UNION ALL SELECT 'geography_dim', count(*) FROM geography_dim
    UNION ALL SELECT 'sales_fact', count(*) FROM loaded
"""

BUILD_WAREHOUSE = f"{build_load_ctes()} {STAR_ROW_COUNTS} UNION ALL SELECT 'rejected_lines', count(reason) FROM screened"

CALENDAR_DIM = """
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS date, isoyear(d)::INT AS year,
        strftime(d, '%Y-%m') AS year_month, quarter(d)::INT AS quarter, month(d)::INT AS month,
        week(d)::INT AS week, strftime(d, '%w') AS week_day
    FROM (
        SELECT unnest(generate_series(
            least(min(order_date), min(ship_date), DATE '2000-01-01'),
            greatest(max(order_date), max(ship_date), DATE '2030-01-01'), INTERVAL 1 DAY)) AS d
        FROM stg_orders
    )
"""

GEOGRAPHY_MEMBERS = f"{build_load_ctes()} FROM geography_dim"
SHIPPING_MEMBERS = f"{build_load_ctes()} FROM shipping_dim"
CUSTOMER_MEMBERS = f"{build_load_ctes()} FROM customer_dim"
PRODUCT_MEMBERS = f"{build_load_ctes()} FROM product_dim"
DISCOUNT_MEMBERS = f"{build_load_ctes()} FROM discount_dim"

LOADED_MEASURES = f"""
    SELECT row_id, order_id, {DATE_KEYS}, sales AS sales_amount, quantity, profit, if(returned, 1, 2) AS status_id
    FROM loaded
"""
FACT_MEASURES = f"{build_load_ctes()} {LOADED_MEASURES}"

CUSTOMER_HISTORY_DIM = """
    WITH days AS (
        SELECT customer_id, order_date, customer_name, segment FROM stg_orders
        WHERE customer_id || customer_name || segment || order_date IS NOT NULL
        GROUP BY customer_id, order_date, customer_name, segment
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, order_date ORDER BY count(*) DESC, max(row_id) DESC, customer_name, segment) = 1
    ), starts AS (
        FROM days QUALIFY [customer_name, segment]
            IS DISTINCT FROM lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY order_date)
    ), versions AS (
        SELECT customer_id, (row_number() OVER by_date)::INT AS version_no, customer_name, segment,
            order_date AS valid_from, lead(order_date) OVER by_date - 1 AS valid_to
        FROM starts WINDOW by_date AS (PARTITION BY customer_id ORDER BY order_date)
    )
    SELECT *, (
        SELECT count(*) FROM stg_orders o
        WHERE o.customer_id = v.customer_id AND order_date BETWEEN valid_from AND coalesce(valid_to, order_date)
    ) AS line_count
    FROM versions v
"""

REJECTED_ORDER_LINES = f"{build_load_ctes()} SELECT {ORDER_COLUMNS}, reason, copies FROM screened WHERE reason IS NOT NULL"

CHECK_WAREHOUSE_KEYS = f"""
    {build_load_ctes()}
    SELECT *, 0::BIGINT AS repeated_keys, 0::BIGINT AS rows_with_nulls, (
        SELECT count(*) FROM (SELECT order_date FROM loaded UNION SELECT ship_date FROM loaded)
        WHERE table_name = 'calendar_dim' AND NOT {IN_CALENDAR}
    ) AS missing_keys
    FROM ({STAR_ROW_COUNTS})
"""

WAREHOUSE_YEARLY_TOTALS = f"""
    {build_load_ctes()}
    SELECT isoyear(order_date)::INT AS year,
        sum(profit)::DECIMAL(28, 1) AS profit, sum(sales)::DECIMAL(28, 1) AS sales
    FROM loaded WHERE {IN_CALENDAR} GROUP BY ALL ORDER BY year
"""

MANAGER_QUARTER_SCORECARD = f"""
    {build_load_ctes()}
    SELECT *, rank() OVER (PARTITION BY quarter_start ORDER BY net_profit DESC)::INT AS place
    FROM (
        SELECT date_trunc('quarter', order_date)::DATE AS quarter_start, manager_name,
            sum(sales)::DECIMAL(28, 4) AS sales, sum(profit)::DECIMAL(28, 4) AS profit,
            sum(if(returned, 0, profit))::DECIMAL(28, 4) AS net_profit
        FROM loaded WHERE {IN_CALENDAR} GROUP BY ALL
    )
"""

FLAT_EXTRACT = f"""
    {build_load_ctes()}
    SELECT row_id, order_id, order_date, strftime(order_date, '%Y-%m') AS year_month, ship_date AS shipping_date,
        sales AS sales_amount, quantity, profit, returned, ship_mode, country, city, state, postal_code, region,
        manager_name, product_id, product_name, category, subcategory, customer_id, customer_name, segment,
        discount AS discount_percent
    FROM loaded WHERE {IN_CALENDAR}
"""

EXPORT_EXTRACT_CSV = f"""
    SELECT year_month, count(*) AS line_count,
        sum(sales_amount)::DECIMAL(28, 4) AS sales, sum(profit)::DECIMAL(28, 4) AS profit,
        count(*) FILTER (returned) AS returned_lines, count(*) FILTER (postal_code LIKE '0%') AS zero_led_codes,
        sum(length(product_name) + length(customer_name))::BIGINT AS name_chars
    FROM ({FLAT_EXTRACT}) GROUP BY ALL
"""
