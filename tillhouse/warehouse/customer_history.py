"""SCD Type 2 customer dimension, in which a customer id and an order date resolve to exactly one name and segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    last,
    lead,
    struct,
    when,
)

from tillhouse.functions.dates import month_key
from tillhouse.functions.measures import line_count, all_not_null, total
from tillhouse.operators.constraints import require_equal
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import ORDERS
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target

DAY = ["customer_id", "order_date"]
PROFILE_COLUMNS = ["customer_name", "segment"]

HISTORY = Table(
    "customer_history_dim",
    {
        "customer_id": "string",
        "version_no": "int",
        **dict.fromkeys(PROFILE_COLUMNS, "string"),
        "valid_from": "date",
        "valid_to": "date",
        "line_count": "bigint",
    },
)
VERSIONED_LINES = Table(
    "versioned_order_lines",
    {**ORDERS.types, "version_no": "int", "month_id": "int"},
    partition="month_id",
)


def publish_history(orders: DataFrame, target: Target) -> Release:
    """Overwrite the customer history and the order lines tagged with the `version_no` valid on their date, if any.

    A version is valid from its first order date until the day before the next version; the latest is open-ended.
    Nothing is published if lines are dropped or duplicated, or if the history's line counts do not reconcile.
    """
    with target.draft() as draft:
        daily_versions = materialize(assign_daily_versions(orders), "customer-days")
        lines = orders.join(daily_versions.select(*DAY, "version_no"), DAY, "left")
        staged_count, *_ = run_concurrently(
            target.spark,
            orders.count,
            lambda: draft.replace(HISTORY, _build_versions(daily_versions)),
            lambda: draft.replace(
                VERSIONED_LINES, lines.withColumn("month_id", month_key("order_date"))
            ),
        )
        written_counts = (
            draft.read(VERSIONED_LINES).agg(count("*"), count("version_no")).first()
        )
        history_line_count = draft.read(HISTORY).agg(total("line_count")).first()[0]
        require_equal(
            "All lines, and those with a version",
            tuple(written_counts),
            (staged_count, history_line_count),
        )
    return draft


def assign_daily_versions(orders: DataFrame) -> DataFrame:
    """Return `version_no` and `line_count` per customer and order date, starting at the first complete profile.

    A day's profile is its most frequent name and segment pair. Ties are broken by highest row id, then by code point
    order. Lines are aggregated by day first, so each window partition has at most one row per calendar day.
    """
    sort_key = struct(
        -col("line_count"),
        bitwise_not("last_row"),
        struct(*PROFILE_COLUMNS).alias("profile"),
    )
    daily_profiles = (
        orders.filter(all_not_null(DAY))
        .groupBy(*DAY, *PROFILE_COLUMNS)
        .agg(line_count(), F.max("row_id").alias("last_row"))
        .groupBy(*DAY)
        .agg(
            F.min(when(all_not_null(PROFILE_COLUMNS), sort_key))["profile"].alias(
                "profile"
            ),
            F.sum("line_count").alias("line_count"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("order_date")
    previous_profile = last("profile", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_profiles.withColumn(
            "opens", isnotnull("profile") & ~col("profile").eqNullSafe(previous_profile)
        )
        .withColumn("version_no", count_if("opens").over(window))
        .filter("version_no > 0")
    )


def _build_versions(daily_versions: DataFrame) -> DataFrame:
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version_no")
    )
    return (
        daily_versions.groupBy("customer_id", "version_no")
        .agg(
            F.max("profile").alias("profile"),
            F.min("order_date").alias("valid_from"),
            F.sum("line_count").alias("n"),
        )
        .select(
            "*",
            "profile.*",
            date_sub(next_valid_from, 1).alias("valid_to"),
            col("n").alias("line_count"),
        )
    )
