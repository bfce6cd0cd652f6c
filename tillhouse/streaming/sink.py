"""An idempotent `foreachBatch` sink that applies each micro-batch to a target exactly once."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import total
from tillhouse.incremental.versions import distinct_partitions
from tillhouse.session import default_settings
from tillhouse.sources.release import DraftRelease
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def publish_batches(
    stream: DataFrame,
    target: Target,
    name: str,
    process_batch: Callable[[DraftRelease, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` for each micro-batch and publishes the draft as a release.

    `every` is the trigger interval, such as "1 minute". Without it, the query processes all available
    data and stops. Each release records its batch id, so a batch replayed after a restart is not
    applied twice. The checkpoint is stored in the target because neither is usable without the other.
    """
    checkpoint_dir = f"_checkpoints/{name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(target.root.read_text(f"{checkpoint_dir}/metadata"))["id"]
        last_commit = target.current().notes.get(name, {"query": query_id, "batch": -1})
        if last_commit["query"] != query_id:
            raise RuntimeError(
                f"The checkpoint of {name} was lost. Use a new target, or rows would be doubled."
            )
        if batch_id <= last_commit["batch"]:
            # A replayed batch must still be evaluated so that the query's state advances.
            batch.write.format("noop").mode("append").save()
            return
        with target.draft() as draft:
            process_batch(draft, batch)
            for table in list(draft.tables.values()):
                if not table.partition:
                    draft.gather(table)
            draft.notes[name] = {"query": query_id, "batch": batch_id}

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(target.spark, _state_settings(target.spark)):
        return writer.start(checkpointLocation=f"{target.root.path}/{checkpoint_dir}")


def upsert_running_totals(
    draft: DraftRelease, table: Table, keys: Sequence[str], increments: DataFrame
) -> None:
    """Add `increments` to a table of running totals, summing every column that is not in `keys`.

    If the table is partitioned, only the affected partitions are read and rewritten.
    """

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = (
            total(column).alias(column)
            for column in table.columns
            if column not in keys
        )
        return table.conform(df.groupBy(*keys).agg(*sums))

    existing_totals = draft.read_or_empty(table)
    if not table.partition:
        draft.replace(
            table, sum_by_key(existing_totals.union(table.conform(increments)))
        )
        return
    increments = materialize(sum_by_key(increments), "increments")
    affected_partitions = distinct_partitions(increments, table.partition)
    existing_totals = existing_totals.filter(
        col(table.partition).isin(affected_partitions)
    )
    draft.replace_partitions(
        table, sum_by_key(existing_totals.union(increments)), affected_partitions
    )


def get_or_persist_setting(
    target: Target, name: str, requested: int | None, usual: int
) -> int:
    """Return a setting that the stream's state depends on, persisting it in the target on the first start.

    `usual` is the default value. Raises `ValueError` if `requested` conflicts with the persisted value.
    """
    path = f"_checkpoints/{name}.setting"
    if not target.root.exists(path):
        target.root.create_text(path, str(requested or usual))
    persisted = int(target.root.read_text(path))
    if requested not in (None, persisted):
        raise ValueError(
            f"This target was started with {name} = {persisted}, which cannot change."
        )
    return persisted


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions that a new streaming query would use."""
    key = "spark.sql.shuffle.partitions"
    return int(
        spark.conf.get(key, None)
        or _state_settings(spark).get(key)
        or spark.conf.get(key)
    )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for stateful queries.

    Each shuffle partition opens its own state stores, so local mode uses one partition per core instead of 200.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return STATE_SETTINGS
    return {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
    }
