"""Independent DuckDB SQL reference implementations of the staging queries, used by the tests."""

from tillhouse.sources.inputs import ORDERS
from tillhouse.staging.parse import FEEDS

ORDER_COLUMNS = ", ".join(ORDERS.columns)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]{1,4})?"


def parsed_lines(feed: str) -> str:
    """Return SQL that parses a feed's data lines into typed columns, with a `reason` for each malformed line."""
    types = FEEDS[feed].types
    fields = list(enumerate(types.items(), 1))
    typed_columns = ", ".join(
        f"TRY_CAST(f[{pos}] AS {dtype}) AS {name}" for pos, (name, dtype) in fields
    )
    type_checks = " ".join(
        f"""WHEN f[{pos}] IS NOT NULL AND (
                NOT regexp_full_match(f[{pos}], '{_TYPE_PATTERNS.get(dtype, _DECIMAL_PATTERN)}')
                OR TRY_CAST(f[{pos}] AS {dtype}) IS NULL OR f[{pos}] LIKE '0000-%') THEN 'invalid_{name}'"""
        for pos, (name, dtype) in fields
        if dtype != "string"
    )
    return f"""
        SELECT line_id, feed, file_name, line_no::BIGINT AS line_no, line_text, {typed_columns},
            CASE WHEN NOT regexp_full_match(line_text || ',', '({_FIELD_PATTERN},)*') THEN 'bad_quoting'
                 WHEN len(f) <> {len(types)} THEN 'wrong_field_count' {type_checks} END AS reason
        FROM (
            SELECT *, [
                nullif(CASE WHEN x LIKE '"%' THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')
                FOR x IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)
            ] AS f
            FROM landing_lines
            WHERE feed = '{feed}' AND line_text NOT IN ('', '{",".join(types)}')
        )
    """


_LANDING_COLUMNS = "line_id, feed, file_name, line_no, line_text"
_DATA_LINES = f"""
    {" UNION ALL ".join(f"SELECT {_LANDING_COLUMNS}, reason FROM ({parsed_lines(feed)})" for feed in FEEDS)}
    UNION ALL
    SELECT {_LANDING_COLUMNS}, 'unknown_feed' FROM landing_lines
    WHERE feed NOT IN ('orders', 'returns', 'people') AND line_text <> ''
"""

LOAD_STAGING = f"""
    SELECT l.feed, l.file_name, count(*) AS total_lines, count(*) - count(d.line_id) AS skipped_lines,
        count(d.line_id) - count(reason) AS loaded_lines, count(reason) AS rejected_lines
    FROM landing_lines l LEFT JOIN ({_DATA_LINES}) d ON d.line_id = l.line_id
    GROUP BY ALL
"""

LOAD_STAGING_ORDERS = f"SELECT line_id, {ORDER_COLUMNS} FROM ({parsed_lines('orders')}) WHERE reason IS NULL"

MALFORMED_LANDING_LINES = f"SELECT * FROM ({_DATA_LINES}) WHERE reason IS NOT NULL"

LOOKUP_MANAGER_AND_RETURN = """
    SELECT row_id, order_id, region, sales, profit,
        (SELECT min(person) FROM stg_people p WHERE p.region = o.region) AS manager_name,
        (SELECT coalesce(min(returned) FILTER (returned = 'Yes'), min(returned))
         FROM stg_returns r WHERE r.order_id = o.order_id) AS returned
    FROM stg_orders o
"""
