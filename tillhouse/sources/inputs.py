"""Schemas and readers for raw inputs. Each is stored as a `<name>.parquet` file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.table import Table

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"
FRACTION = "decimal(9,4)"

ORDERS = Table(
    "stg_orders",
    {
        "row_id": "bigint",
        "order_id": "string",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "string",
        "customer_id": "string",
        "customer_name": "string",
        "segment": "string",
        "country": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "region": "string",
        "product_id": "string",
        "category": "string",
        "subcategory": "string",
        "product_name": "string",
        "sales": MONEY,
        "quantity": "int",
        "discount": FRACTION,
        "profit": MONEY,
    },
)
RETURNS = Table("stg_returns", {"returned": "string", "order_id": "string"})
PEOPLE = Table("stg_people", {"person": "string", "region": "string"})
ORDER_UPDATES = Table(
    "order_updates",
    {"update_id": "bigint", "changed_at": "timestamp_ntz", **ORDERS.types},
)
RETURN_UPDATES = Table(
    "return_updates",
    {"return_id": "bigint", "received_at": "timestamp_ntz", **RETURNS.types},
)
LANDING_LINES = Table(
    "landing_lines",
    {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
)
POSTAL_AREAS = Table(
    "postal_areas",
    {"postal_code": "string", "city": "string", "state": "string", "population": "int"},
)
DASHBOARD_VIEWS = Table(
    "dashboard_views",
    {
        "view_id": "bigint",
        "date_from": "date",
        "date_to": "date",
        "segments": "array<string>",
        "regions": "array<string>",
        "states": "array<string>",
        "categories": "array<string>",
        "ship_modes": "array<string>",
    },
)

# Order line columns that form the natural keys of a location, a customer and a product.
LOCATION = ("country", "city", "state", "postal_code")
CUSTOMER = ("customer_id", "customer_name", "segment")
PRODUCT = ("product_id", "product_name", "category", "subcategory")

# The only flag value that marks an order as returned.
RETURNED_FLAG = "Yes"

# Approximate micro-batch size when processing a backlog. Limits the progress lost if a stream is interrupted.
BATCH_BYTES = 100 * 2**30


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, ORDERS)


def stream_input(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream. Files added to its directory arrive as new micro-batches."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    reader = spark.readStream.schema(table.ddl).options(**rate_limit)
    # The streaming file source rejects a plain file path, so use a glob that matches either a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")
