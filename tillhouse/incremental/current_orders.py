"""Maintain a table with the current version of every order line.

The table is partitioned by order month and by a hash bucket of the row id. A merge looks up each line only
in its own bucket, and rewrites only the partitions that lose or gain a line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import month_key
from tillhouse.incremental.versions import (
    VERSION,
    distinct_partitions,
    latest_versions,
    overlay,
)
from tillhouse.operators.lookups import skew_safe_semi_join
from tillhouse.sources.inputs import ORDER_UPDATES
from tillhouse.sources.release import DraftRelease, Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target

MAX_BUCKETS = 1000
BUCKETS_METADATA_KEY = "order_buckets"

# `origin` is `kept` for an unchanged staged line, `updated` once it is replaced, and `inserted` for a line
# that was never staged. `kept` lines have no version. Bucket 7 of March 2019 has the `part_id` 201903007.
CURRENT_ORDERS = Table(
    "current_orders",
    {**ORDER_UPDATES.types, "origin": "string", "part_id": "bigint"},
    optional=VERSION,
    partition="part_id",
)


def initialize_orders(
    orders: DataFrame, target: Target, buckets: int | None = None
) -> Release:
    """Overwrite the table with the staged lines, using `buckets` buckets per month (default: one per two cores)."""
    with target.draft() as draft:
        draft.notes.pop(BUCKETS_METADATA_KEY, None)
        initial_rows = orders.withColumns(
            {
                "origin": lit("kept"),
                "part_id": _partition_id(_resolve_bucket_count(draft, buckets)),
            }
        )
        draft.replace(CURRENT_ORDERS, initial_rows)
    return draft


def upsert(updates: DataFrame, target: Target) -> Release:
    """Merge `updates` into the table atomically. Readers see the previous snapshot until the merge completes."""
    with target.draft() as draft:
        apply_updates(draft, updates)
    return draft


def apply_updates(
    draft: DraftRelease, updates: DataFrame, buckets: int | None = None
) -> None:
    """Merge the `updates` that are newer than the stored lines. `buckets` applies only to a new table."""
    buckets = _resolve_bucket_count(draft, buckets)
    stored_orders = draft.read_or_empty(CURRENT_ORDERS)
    partition_col = col("part_id")
    latest_updates = materialize(
        latest_versions(updates).withColumn("part_id", _partition_id(buckets)),
        "latest-versions",
    )
    bucket = pmod(partition_col, lit(MAX_BUCKETS))
    stored_versions = (
        skew_safe_semi_join(
            stored_orders.filter(
                bucket.isin(distinct_partitions(latest_updates, bucket))
            ),
            latest_updates.select("row_id"),
        )
        .groupBy("row_id")
        .agg(
            F.max(struct(*VERSION)).alias("stored_version"),
            bool_or(col("origin") != "inserted").alias("was_staged"),
            collect_set(partition_col).alias("old_parts"),
        )
    )
    changes = materialize(
        latest_updates.join(stored_versions, "row_id", "left")
        .filter(isnull("stored_version") | (struct(*VERSION) > col("stored_version")))
        .withColumn("origin", when(col("was_staged"), "updated").otherwise("inserted")),
        "changed-lines",
    )
    affected_partitions = distinct_partitions(
        changes, explode(array_append(coalesce("old_parts", array()), partition_col))
    )
    draft.replace_partitions(
        CURRENT_ORDERS,
        overlay(stored_orders.filter(partition_col.isin(affected_partitions)), changes),
        affected_partitions,
    )


def _resolve_bucket_count(draft: DraftRelease, requested_buckets: int | None) -> int:
    """Return the table's bucket count, which is fixed and recorded in the metadata on the first write."""
    if requested_buckets is not None and not 1 <= requested_buckets <= MAX_BUCKETS:
        raise ValueError(f"A month can have from 1 to {MAX_BUCKETS} buckets.")
    default_buckets = min(
        max(draft.spark.sparkContext.defaultParallelism // 2, 1), MAX_BUCKETS
    )
    return draft.notes.setdefault(
        BUCKETS_METADATA_KEY, requested_buckets or default_buckets
    )


def _partition_id(buckets: int) -> Column:
    return month_key("order_date").cast("bigint") * MAX_BUCKETS + pmod(
        xxhash64("row_id"), lit(buckets)
    )
