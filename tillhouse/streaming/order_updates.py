"""Streaming jobs that consume the change feed of corrected and late-arriving order lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.incremental.current_orders import apply_updates
from tillhouse.sources.inputs import MONEY_TOTAL
from tillhouse.sources.release import DraftRelease
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target
from tillhouse.streaming.sightings import deduplicate_stream
from tillhouse.streaming.sink import upsert_running_totals, publish_batches

HOURLY_ACTIVITY = Table(
    "hourly_update_activity",
    {
        "change_date": "date",
        "change_hour": "int",
        "update_count": "bigint",
        "backdated_updates": "bigint",
        "backdated_sales": MONEY_TOTAL,
    },
)


def start_upserts(
    updates: DataFrame,
    target: Target,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start upserting each line's latest version into `current_orders`. Stateless, as the table tracks versions."""
    return publish_batches(
        updates, target, "order_upserts", partial(apply_updates, buckets=buckets), every
    )


def start_hourly_activity(
    updates: DataFrame, target: Target, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts total and backdated updates per event-time hour.

    A backdated update restates an earlier month. Updates delivered more than once are counted only once.
    """
    # Duplicate deliveries of an update are identical, so the values can come from any of them.
    aggregates = [
        F.max(column).alias(column) for column in ("changed_at", "order_date", "sales")
    ]
    new_updates = deduplicate_stream(updates, ["update_id"], aggregates)
    return publish_batches(
        new_updates, target, "hourly_activity", _count_by_hour, every, "update"
    )


def _count_by_hour(draft: DraftRelease, updates: DataFrame) -> None:
    change_date = col("changed_at").cast("date")
    is_backdated = col("order_date") < trunc(change_date, "month")
    increments = updates.select(
        change_date.alias("change_date"),
        hour("changed_at").alias("change_hour"),
        lit(1).alias("update_count"),
        when(is_backdated, 1).alias("backdated_updates"),
        when(is_backdated, col("sales")).alias("backdated_sales"),
    )
    upsert_running_totals(
        draft, HOURLY_ACTIVITY, ["change_date", "change_hour"], increments
    )
