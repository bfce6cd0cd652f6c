"""Independent DuckDB SQL reference queries for the final results of the streaming jobs, used by the tests."""

from tillhouse.incremental.sql import LATEST_UPDATES
from tillhouse.reports.sql import COUNTS, MONTH, TOTALS, total
from tillhouse.staging.sql import LOAD_STAGING, ORDER_COLUMNS, parsed_lines

STREAM_LOAD_ORDER_FILES = f"""
    SELECT file_name, loaded_lines, rejected_lines, {total("sales", "reason IS NULL")} AS sales
    FROM ({LOAD_STAGING}) LEFT JOIN ({parsed_lines("orders")}) USING (feed, file_name)
    WHERE feed = 'orders' GROUP BY ALL
"""

STREAM_ORDER_UPSERTS = f"SELECT update_id, {ORDER_COLUMNS} FROM ({LATEST_UPDATES})"

STREAM_HOURLY_UPDATE_ACTIVITY = f"""
    SELECT changed_at::DATE AS change_date, hour(changed_at)::INT AS change_hour, count(*) AS update_count,
        count(*) FILTER (backdated) AS backdated_updates, {total("sales", "backdated")} AS backdated_sales
    FROM (SELECT DISTINCT *, order_date < date_trunc('month', changed_at) AS backdated FROM order_updates)
    GROUP BY ALL
"""

STREAM_MONTHLY_KPIS = f"""
    SELECT {MONTH} AS order_month, count(*) AS line_count, {TOTALS}, {COUNTS} FROM stg_orders GROUP BY ALL
"""

STREAM_RETURNED_LINES = """
    SELECT DISTINCT row_id, order_id, state, sales, profit
    FROM stg_orders WHERE order_id IN (SELECT order_id FROM stg_returns WHERE returned = 'Yes')
"""
