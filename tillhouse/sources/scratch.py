"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory deleted at process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillhouse-", ignore_cleanup_errors=True, delete=False
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in scratch storage."""
    return f"{get_shared_folder(spark)}/tillhouse/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable]:
    """Store data materialized inside the block in a temporary directory that is deleted on exit.

    Yields a function that runs a callable in the outer context. With `workspace(spark) as run_outside`,
    data written by `run_outside(materialize, rows, purpose)` outlives the block.
    """
    outer_context = copy_context()
    with Folder(
        spark, f"{get_shared_folder(spark)}/tillhouse"
    ).temporary_subfolder() as workspace_dir:
        token = _workspace.set(workspace_dir)
        try:
            yield outer_context.run
        finally:
            _workspace.reset(token)


def materialize(
    rows: DataFrame, purpose: str, partition: str | None = None
) -> DataFrame:
    """Write `rows` to scratch storage, optionally partitioned by the `partition` column, and read them back.

    This truncates the lineage, gives downstream readers a stable snapshot and provides accurate size
    statistics, so Spark can choose between a broadcast join and a shuffle join.
    Outside a `workspace` the files are retained, since the result may be read at any later time.
    """
    spark = rows.sparkSession
    workspace_dir = _workspace.get()
    path = (
        f"{workspace_dir}/{purpose}-{uuid.uuid4().hex}"
        if workspace_dir
        else new_scratch_path(spark, purpose)
    )
    rows.write.parquet(path, partitionBy=partition)
    return spark.read.schema(rows.schema).parquet(path)
