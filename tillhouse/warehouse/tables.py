"""Warehouse table definitions and column limits."""

from datetime import date

from tillhouse.functions.dates import DateRange
from tillhouse.sources.inputs import (
    CUSTOMER,
    FRACTION,
    LOCATION,
    MONEY,
    ORDERS,
    PRODUCT,
    RETURNS,
)
from tillhouse.sources.table import Table

CALENDAR_DAYS = DateRange(date(2000, 1, 1), date(2030, 1, 1))
RETURNED_STATUS = 1
NOT_RETURNED_STATUS = 2
# For tables that grow with order line volume. The Parquet v2 writer enables delta encoding.
COMPRESSED_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def _texts(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


CALENDAR_DIM = Table(
    "calendar_dim",
    {
        "date_id": "int",
        "date": "date",
        "year": "int",
        "year_month": "string",
        "quarter": "int",
        "month": "int",
        "week": "int",
        "week_day": "string",
    },
    key="date_id",
)
ORDER_STATUS_DIM = Table(
    "order_status_dim", {"status_id": "int", "returned": "boolean"}, key="status_id"
)
SHIPPING_DIM = Table(
    "shipping_dim", {"ship_id": "bigint", "ship_mode": "string"}, key="ship_id"
)
DISCOUNT_DIM = Table(
    "discount_dim",
    {"discount_id": "bigint", "discount_percent": FRACTION, "discount_descr": "string"},
    key="discount_id",
    optional=("discount_descr",),
)
GEOGRAPHY_DIM = Table(
    "geography_dim",
    {"geo_id": "bigint", **_texts(*LOCATION, "region", "manager_name")},
    key="geo_id",
)
PRODUCT_DIM = Table(
    "product_dim",
    {"prod_id": "bigint", **_texts(*PRODUCT)},
    key="prod_id",
    options=COMPRESSED_PARQUET_OPTIONS,
)
CUSTOMER_DIM = Table(
    "customer_dim",
    {"cust_id": "bigint", **_texts(*CUSTOMER)},
    key="cust_id",
    options=COMPRESSED_PARQUET_OPTIONS,
)

# Dimensions derived from the order lines, smallest first.
SMALL_DIMENSIONS = (SHIPPING_DIM, DISCOUNT_DIM, GEOGRAPHY_DIM)
GROWING_DIMENSIONS = (PRODUCT_DIM, CUSTOMER_DIM)
LINE_DIMENSIONS = (*SMALL_DIMENSIONS, *GROWING_DIMENSIONS)

# Order line tables are partitioned by order month so corrections rewrite only the affected partitions.
SALES_FACT = Table(
    "sales_fact",
    {
        "row_id": "bigint",
        "order_id": "string",
        "order_date_id": "int",
        "ship_date_id": "int",
        "sales_amount": MONEY,
        "quantity": "int",
        "profit": MONEY,
        "status_id": "int",
        "ship_id": "bigint",
        "geo_id": "bigint",
        "prod_id": "bigint",
        "cust_id": "bigint",
        "discount_id": "bigint",
        "month_id": "int",
    },
    key="row_id",
    partition="month_id",
    references={
        **dict.fromkeys(["order_date_id", "ship_date_id"], CALENDAR_DIM.name),
        **{
            dimension.key: dimension.name
            for dimension in (ORDER_STATUS_DIM, *LINE_DIMENSIONS)
        },
    },
    # Dictionary encoding would store each order ID in full, even though adjacent IDs share a long prefix.
    options={
        **COMPRESSED_PARQUET_OPTIONS,
        "parquet.enable.dictionary#order_id": "false",
    },
)
REJECTED_LINES = Table(
    "rejected_lines",
    {**ORDERS.types, "reason": "string", "copies": "bigint", "month_id": "int"},
    partition="month_id",
    options=COMPRESSED_PARQUET_OPTIONS,
)
# Tracks applied updates so a late-arriving older version cannot overwrite a newer one.
APPLIED_UPDATES = Table(
    "applied_updates",
    {"row_id": "bigint", "changed_at": "timestamp_ntz", "update_id": "bigint"},
)
# Returns merged since the last full load, retained so they also apply to lines updated or inserted later.
LATE_RETURNS = Table("late_returns", RETURNS.types)
# Quarantined lines that were repaired and loaded, retained so audits can explain differences from staging.
REPAIRED_LINES = Table("repaired_lines", ORDERS.types)

STAR_TABLES = (CALENDAR_DIM, ORDER_STATUS_DIM, *LINE_DIMENSIONS, SALES_FACT)

# String length and numeric range limits by staging column, declared for consumers that copy the
# warehouse into a SQL database. Values over the limit are reported but still loaded.
ORDER_MAX_LENGTHS = {
    "order_id": 50,
    "ship_mode": 20,
    "customer_id": 8,
    "customer_name": 50,
    "segment": 30,
    "country": 30,
    "city": 30,
    "state": 25,
    "postal_code": 10,
    "region": 20,
    "product_id": 50,
    "category": 20,
    "subcategory": 25,
    "product_name": 130,
    "sales": 100_000,
    "discount": 100_000,
    "profit": 100_000,
}
PEOPLE_MAX_LENGTHS = {"person": 50}
