"""Independent DuckDB SQL reference implementations of the merge queries, used by the tests."""

from tillhouse.reports.sql import TOTALS
from tillhouse.staging.sql import ORDER_COLUMNS
from tillhouse.warehouse.sql import DATE_KEYS, LOADED_MEASURES, build_load_ctes

LATEST_UPDATES = """
    FROM order_updates QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

UPSERT_STAGING_ORDERS = f"""
    SELECT *, 'kept' AS origin FROM stg_orders WHERE row_id NOT IN (SELECT row_id FROM order_updates)
    UNION ALL
    SELECT {ORDER_COLUMNS}, if(row_id IN (SELECT row_id FROM stg_orders), 'updated', 'inserted') FROM ({LATEST_UPDATES})
"""

EXTENDED_CUSTOMER_MEMBERS = """
    SELECT customer_id, customer_name, segment, bool_and(from_update) AS is_new
    FROM (
        SELECT customer_id, customer_name, segment, false AS from_update FROM stg_orders
        UNION ALL SELECT customer_id, customer_name, segment, true FROM order_updates
    )
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""

MERGE_UPDATES_INTO_WAREHOUSE = f"""
    {build_load_ctes(orders=f"({UPSERT_STAGING_ORDERS})")}
    SELECT row_id, {DATE_KEYS}, sales AS sales_amount, quantity, profit, returned, ship_mode, postal_code,
        manager_name, product_id, product_name, customer_id, segment, discount AS discount_percent
    FROM loaded
"""

ALL_RETURNS = (
    "(FROM stg_returns UNION ALL SELECT returned, order_id FROM return_updates)"
)
MERGE_RETURNS_INTO_WAREHOUSE = (
    f"{build_load_ctes(returns=ALL_RETURNS)} {LOADED_MEASURES}"
)

_REPAIRED_QUARANTINE = f"""(
    {build_load_ctes()}
    SELECT * REPLACE (
        coalesce(postal_code, (
            SELECT first(a.postal_code ORDER BY population DESC NULLS LAST, a.postal_code) FROM postal_areas a
            WHERE a.city = s.city AND a.state = s.state
        )) AS postal_code,
        coalesce((
            SELECT if(count(DISTINCT p.region) = 1, min(p.region), NULL) FROM stg_people p
            WHERE lower(trim(p.region, ' ')) = lower(trim(s.region, ' '))
        ), region) AS region)
    FROM screened s WHERE reason IS NOT NULL
)"""
RELOAD_REJECTED_LINES = f"""
    {build_load_ctes(orders=_REPAIRED_QUARANTINE)}
    SELECT row_id, order_id, postal_code, region, sales, profit, if(reason IS NULL, manager_name, NULL) AS manager_name,
        coalesce(reason, 'loaded') AS outcome
    FROM screened
"""

REFRESH_MONTHLY_SUMMARY = f"""
    WITH touched AS (
        SELECT order_date FROM ({LATEST_UPDATES})
        UNION SELECT order_date FROM stg_orders WHERE row_id IN (SELECT row_id FROM order_updates)
    )
    SELECT *, EXISTS (FROM touched WHERE strftime(order_date, '%Y-%m') = year_month) AS refreshed
    FROM (
        SELECT strftime(order_date, '%Y-%m') AS year_month, category, {TOTALS}, count(DISTINCT order_id) AS order_count
        FROM ({UPSERT_STAGING_ORDERS}) WHERE order_date IS NOT NULL GROUP BY ALL
    )
"""
