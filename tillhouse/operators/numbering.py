"""Gapless row numbering that avoids moving an entire table or group to a single partition.

The operators split the rows into buckets, number each bucket independently and offset the numbers
by the row counts of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tillhouse.operators.lookups import null_safe_join
from tillhouse.sources.scratch import materialize

NUM_KEY_BUCKETS = 16384


def with_dense_key(
    members: DataFrame, output_col: str, after: Column | int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys to distinct rows from `after + 1`, in an arbitrary but deterministic order.

    Rows are bucketed by a hash of their values. The keys therefore depend only on the set of rows, not on
    its partitioning, and a retried task assigns the same keys.
    """
    value_cols = members.columns
    bucketed = members.withColumn(
        "_slice", pmod(xxhash64(*value_cols), lit(NUM_KEY_BUCKETS))
    )
    numbered = _number_bucketed_rows(bucketed, [], value_cols, output_col)
    return numbered.select((col(output_col) + after).alias(output_col), *value_cols)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `row_number()` per key, sorted by `order_by`, distributing large groups across tasks.

    The buckets are range partitions. Spark resamples their boundaries on every evaluation, so they
    are materialized before being counted.
    """
    return _number_bucketed_rows(
        _assign_range_buckets(df, [*keys, *order_by]), keys, order_by, output_col
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of `amount_col`, sorted by `order_by` and bucketed as in `with_position`."""
    return _number_bucketed_rows(
        _assign_range_buckets(df, order_by), [], order_by, output_col, amount_col
    )


def _assign_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id()),
        "sorted-slices",
    )


def _number_bucketed_rows(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    amount_col: str | None = None,
) -> DataFrame:
    group_cols = [*keys, "_slice"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only one key can continue into a bucket from earlier buckets, so there is at most one offset per bucket.
    offsets = (
        bucketed.groupBy(*group_cols)
        .agg((F.sum(amount_col) if amount_col else count("*")).alias("_rows"))
        .select(*group_cols, F.sum("_rows").over(offset_window).alias("_offset"))
        .filter(isnotnull("_offset"))
    )
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = bucketed.withColumn(
        output_col,
        (F.sum(amount_col) if amount_col else row_number()).over(running_window),
    )
    return (
        null_safe_join(numbered, broadcast(offsets), group_cols, "left")
        .withColumn(output_col, col(output_col) + coalesce("_offset", lit(0)))
        .drop("_slice", "_offset")
    )
