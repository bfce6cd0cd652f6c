"""Skew-safe streaming deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Emit one row per key in the batch where it first appears, with `aggregates` computed over that batch.

    Requires update output mode. Unlike `dropDuplicates`, which shuffles every duplicate of a key to
    one task, this partially aggregates duplicates within each task, so hot keys do not cause skew.
    In a stream, `current_timestamp` is the batch timestamp and stays the same on replay.
    """
    is_first_batch = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_first_batch.alias("is_new"), *aggregates)
        .filter("is_new")
        .drop("is_new")
    )
