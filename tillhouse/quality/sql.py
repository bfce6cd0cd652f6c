"""Independent DuckDB SQL reference implementations of the data quality queries, used by the tests."""

from tillhouse.quality.spellings import LABEL_COLUMNS
from tillhouse.sources.inputs import ORDERS, PEOPLE
from tillhouse.warehouse.sql import IN_CALENDAR, build_load_ctes
from tillhouse.warehouse.tables import ORDER_MAX_LENGTHS, PEOPLE_MAX_LENGTHS

CHECK_NOT_NULL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_rows,
        count(*) AS total_rows, null_rows = 0 AS passed
    FROM {table.name}
    """ for table in (ORDERS, PEOPLE) for column in table.columns)

CHECK_PRIMARY_KEY = """
    SELECT row_id, count(*) AS copies, count(DISTINCT o) AS versions, versions > 1 AS conflicting
    FROM stg_orders o GROUP BY row_id HAVING copies > 1
"""


def _bound_check(table: str, column: str, is_text: bool, bound: int) -> str:
    size_expr, operator = (
        (f"length(rtrim({column}, ' '))", ">") if is_text else (f"abs({column})", ">=")
    )
    return f"""
        SELECT '{column}' AS column_name, {bound} AS bound, count(*) FILTER ({size_expr} {operator} {bound}) AS violations,
            max({size_expr})::DECIMAL(18, 4) AS largest
        FROM {table}
    """


CHECK_TYPE_BOUNDS = " UNION ALL ".join(
    _bound_check(table.name, column, table.types[column] == "string", bound)
    for table, bounds in ((ORDERS, ORDER_MAX_LENGTHS), (PEOPLE, PEOPLE_MAX_LENGTHS))
    for column, bound in bounds.items()
)

AUDIT_GEOGRAPHY_NULLS = """
    SELECT DISTINCT country, city, state, postal_code, region, person AS manager_name
    FROM stg_orders JOIN stg_people USING (region)
    WHERE country || city || postal_code IS NULL
"""

AUDIT_ORDER_DATES = f"""
    SELECT row_id, order_date, ship_date,
        CASE WHEN order_date IS NULL THEN 'order_date_missing'
             WHEN NOT {IN_CALENDAR} THEN 'order_date_outside'
             WHEN ship_date IS NULL THEN 'ship_date_missing'
             WHEN ship_date < DATE '2000-01-01' OR ship_date > DATE '2030-01-01' THEN 'ship_date_outside'
             WHEN ship_date < order_date THEN 'ships_before_order' END AS problem
    FROM stg_orders WHERE problem IS NOT NULL
"""

AUDIT_RETURNS = """
    SELECT * FROM (
        SELECT *, (SELECT count(*) FROM stg_orders o WHERE o.order_id = r.order_id) AS order_lines
        FROM (
            SELECT order_id, count(*) AS record_count, count(DISTINCT [returned]) AS flag_count,
                count(*) FILTER (returned = 'Yes') > 0 AS is_returned
            FROM stg_returns GROUP BY order_id
        ) r
    )
    WHERE record_count > 1 OR NOT is_returned OR order_lines = 0
"""

_PRODUCTS = """
    FROM (SELECT product_id, product_name, category, subcategory, count(*) AS line_count FROM stg_orders GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL
"""

DUPLICATE_PRODUCT_IDS = f"""
    SELECT * EXCLUDE (line_count), count(*) OVER (PARTITION BY product_id) AS variants, line_count
    FROM ({_PRODUCTS}) QUALIFY variants > 1
"""

AMBIGUOUS_CUSTOMER_KEYS = """
    SELECT customer_id, customer_name, segment,
        count(*) OVER (PARTITION BY customer_id, customer_name) AS segment_count,
        count(*) AS line_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM stg_orders WHERE customer_id || customer_name || segment IS NOT NULL
    GROUP BY customer_id, customer_name, segment QUALIFY segment_count > 1
"""

AMBIGUOUS_LOCATION_KEYS = f"""
    {build_load_ctes()}
    SELECT country, city, state, postal_code, count(DISTINCT region) AS region_count,
        count(DISTINCT (person, region)) FILTER (person IS NOT NULL) AS dimension_rows,
        count(DISTINCT line) AS line_count
    FROM (SELECT *, row_number() OVER () AS line FROM repaired) LEFT JOIN stg_people USING (region)
    WHERE country || city || state || postal_code IS NOT NULL
    GROUP BY ALL HAVING dimension_rows <> 1
"""

# Runs the joins of an unvalidated load and counts the fact rows produced per line.
RECONCILE_ROW_COUNTS = f"""
    {build_load_ctes()},
    yields AS (
        SELECT line, count(*) AS yielded
        FROM (SELECT *, row_number() OVER () AS line FROM repaired)
        LEFT JOIN (SELECT DISTINCT * FROM stg_returns) USING (order_id)
        JOIN (
            SELECT DISTINCT country, city, state, postal_code, region AS place_region, person
            FROM repaired JOIN stg_people USING (region)
        ) USING (country, city, state, postal_code)
        JOIN (SELECT DISTINCT customer_id, customer_name, segment AS seen_in FROM repaired)
            USING (customer_id, customer_name)
        WHERE ship_mode || discount || product_id || product_name || category || subcategory IS NOT NULL
        GROUP BY line
    )
    SELECT *, lost_rows = 0 AND multiplied_rows = 0 AS passed
    FROM (
        SELECT (SELECT count(*) FROM stg_orders) AS staging_rows, coalesce(sum(yielded), 0)::BIGINT AS fact_rows,
            (SELECT count(*) FROM stg_orders) - count(*) AS lost_rows, count(*) FILTER (yielded > 1) AS multiplied_rows
        FROM yields
    )
"""

LOST_AND_MULTIPLIED_LINES = f"""
    {build_load_ctes()}
    SELECT row_id, flags, places, segments, if(described, flags * places * segments, 0) AS fact_rows
    FROM (
        SELECT row_id,
            ship_mode || discount || product_id || product_name || category || subcategory IS NOT NULL AS described,
            greatest((SELECT count(DISTINCT r) FROM stg_returns r WHERE r.order_id = o.order_id), 1) AS flags,
            (SELECT count(DISTINCT p) FROM repaired l JOIN stg_people p ON p.region = l.region
             WHERE l.country = o.country AND l.city = o.city AND l.state = o.state
                AND l.postal_code = o.postal_code) AS places,
            (SELECT count(DISTINCT [c.segment]) FROM repaired c
             WHERE c.customer_id = o.customer_id AND c.customer_name = o.customer_name) AS segments
        FROM repaired o
    )
    WHERE fact_rows <> 1
"""

RECONCILE_YEARLY_TOTALS = f"""
    {build_load_ctes()},
    sides AS (
        SELECT 'raw' AS side, year(order_date) AS year, sales, profit FROM stg_orders WHERE order_date IS NOT NULL
        UNION ALL SELECT 'covered', year(order_date), sales, profit FROM loaded WHERE {IN_CALENDAR}
        UNION ALL SELECT 'iso', isoyear(order_date), sales, profit FROM loaded WHERE {IN_CALENDAR}
    )
    SELECT year::INT AS year, metric,
        coalesce(sum(amount) FILTER (side = 'raw'), 0)::DECIMAL(28, 4) AS staging_total,
        coalesce(sum(amount) FILTER (side = 'covered'), 0)::DECIMAL(28, 4) AS covered_total,
        coalesce(sum(amount) FILTER (side = 'iso'), 0)::DECIMAL(28, 4) AS warehouse_total,
        (staging_total - covered_total)::DECIMAL(28, 4) AS dropped,
        (warehouse_total - covered_total)::DECIMAL(28, 4) AS shifted
    FROM sides UNPIVOT INCLUDE NULLS (amount FOR metric IN (sales, profit))
    GROUP BY 1, 2
"""

REPAIR_POSTAL_CODES = f"{build_load_ctes()} FROM repaired"

FILL_POSTAL_CODES_BY_POPULATION = """
    SELECT row_id, city, state, coalesce(postal_code, area_code) AS postal_code,
        stg_orders.postal_code IS NULL AND area_code IS NOT NULL AS was_filled
    FROM stg_orders LEFT JOIN (
        SELECT city, state, first(postal_code ORDER BY population DESC NULLS LAST, postal_code) AS area_code
        FROM postal_areas GROUP BY ALL
    ) USING (city, state)
"""

CLEAN_PRODUCT_IDS = f"""
    SELECT row_id, product_id, product_name, variant_no
    FROM stg_orders LEFT JOIN (
        SELECT *, row_number() OVER (
            PARTITION BY product_id ORDER BY line_count DESC, product_name, category, subcategory)::INT AS variant_no
        FROM ({_PRODUCTS})
    ) USING (product_id, product_name, category, subcategory)
"""

PRODUCT_IDENTITY_GROUPS = """
    WITH RECURSIVE pairs AS (SELECT DISTINCT product_id, product_name FROM stg_orders WHERE product_id IS NOT NULL),
    reached(product_id, other_id) AS (
        SELECT product_id, product_id FROM pairs
        UNION
        SELECT r.product_id, b.product_id
        FROM reached r JOIN pairs a ON a.product_id = r.other_id JOIN pairs b ON b.product_name = a.product_name
    ),
    members AS (SELECT product_id, min(other_id) AS group_id FROM reached GROUP BY ALL)
    SELECT product_id, group_id, group_ids, group_names
    FROM members JOIN (
        SELECT group_id, count(DISTINCT product_id) AS group_ids, count(DISTINCT product_name) AS group_names
        FROM members JOIN pairs USING (product_id) GROUP BY ALL
    ) USING (group_id)
"""

AUDIT_ORDER_CONSISTENCY = """
    SELECT order_id, count(*) AS line_count, count(DISTINCT order_date) AS date_count,
        count(DISTINCT customer_id) AS customer_count,
        greatest(
            count(DISTINCT (country, city, state, postal_code))
                FILTER (country || city || state || postal_code IS NOT NULL),
            count(DISTINCT country), count(DISTINCT city), count(DISTINCT state), count(DISTINCT postal_code)
        ) AS place_count
    FROM stg_orders WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING date_count > 1 OR customer_count > 1 OR place_count > 1
"""

AUDIT_REGION_MANAGERS = """
    SELECT region,
        CASE WHEN count(DISTINCT person) = 0 THEN 'no_manager' WHEN count(DISTINCT person) > 1 THEN 'several_managers'
             WHEN count(row_id) = 0 THEN 'no_orders' END AS problem,
        count(DISTINCT person) AS managers, count(row_id) AS line_count,
        coalesce(sum(sales), 0)::DECIMAL(28, 4) AS sales
    FROM (FROM stg_orders UNION ALL BY NAME FROM stg_people) WHERE region IS NOT NULL
    GROUP BY region HAVING problem IS NOT NULL
"""

RESTORE_POSTAL_ZEROS = """
    SELECT row_id, city, state, coalesce(original, postal_code) AS postal_code,
        coalesce(original <> lines.postal_code, false) AS was_restored
    FROM (
        SELECT *, (
            SELECT if(count(DISTINCT a.postal_code) = 1, min(a.postal_code), NULL) FROM postal_areas a
            WHERE a.city = o.city AND a.state = o.state
                AND ltrim(a.postal_code[:-2], '0') || a.postal_code[-1] = o.postal_code
        ) AS original
        FROM stg_orders o
    ) lines
"""

SPELLING_VARIANTS = f"""
    SELECT column_name, spelling, first(spelling) OVER same_label AS standard, count(*) AS line_count
    FROM stg_orders UNPIVOT (spelling FOR column_name IN ({", ".join(LABEL_COLUMNS)}))
    GROUP BY column_name, spelling
    WINDOW same_label AS (
        PARTITION BY column_name, lower(trim(spelling, ' '))
        ORDER BY count(*) DESC, spelling <> trim(spelling, ' '),
            spelling IN (lower(spelling), upper(spelling)), spelling
    )
    QUALIFY spelling <> standard
"""

_STANDARDIZED = ", ".join(
    f"coalesce((SELECT standard FROM variants WHERE column_name = '{name}' AND spelling = {name}), {name}) AS {name}"
    for name in LABEL_COLUMNS
)
STANDARDIZE_SPELLINGS = f"WITH variants AS ({SPELLING_VARIANTS}) SELECT * REPLACE ({_STANDARDIZED}) FROM stg_orders"
