"""Releases: versioned snapshots of a set of tables, tracked in manifest files.

Spark writes each change to a new directory. Each release has a small manifest listing the directories in use:

    <target>/sales_fact/run=20200131T020000-5f3a9c1e/month_id=202001/part-....parquet
    <target>/_releases/00000007.json
"""

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.sources.csv_files import EXPORT_OPTIONS
from tillhouse.sources.folder import Folder
from tillhouse.sources.table import Table

RELEASES = "_releases"
FORMAT_OPTIONS = {"parquet": {}, "csv": EXPORT_OPTIONS}
# Key in `notes` that holds a path glob for each table whose files were moved to a fixed location.
HANDED_OVER = "handed_over"
COALESCED_FOLDERS = 8


class NotPublished(LookupError):
    """Raised when a release does not contain the requested table."""


def release_file_path(version: int) -> str:
    return f"{RELEASES}/{version:08d}.json"


class Release:
    """A snapshot of tables that were published together. Release 0 is empty.

    `folders` lists each table's data directories relative to its base path. `notes` holds metadata recorded by jobs.
    """

    def __init__(self, spark: SparkSession, root: Folder, version: int):
        self.spark = spark
        self.root = root
        self.number = version
        manifest = (
            json.loads(root.read_text(release_file_path(version))) if version else {}
        )
        self.tables = {
            name: Table(**fields) for name, fields in manifest.get("tables", {}).items()
        }
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.notes: dict = manifest.get("notes", {})

    def read(self, table: Table | str) -> DataFrame:
        table_name = table if isinstance(table, str) else table.name
        if table_name not in self.tables:
            raise NotPublished(
                f"No table {table_name} has been published in {self.root.path}."
            )
        table = self.tables[table_name]
        if table_name in self.notes.get(HANDED_OVER, {}):
            return self.spark.read.load(
                self.paths(table_name),
                table.format,
                table.ddl,
                **FORMAT_OPTIONS[table.format],
            )
        return self._read_folders(table, self.folders[table_name])

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table) if table.name in self.tables else table.empty(self.spark)
        )

    def paths(self, table_name: str) -> list[str]:
        """Return a table's data paths, for tools that read the files directly."""
        if pattern := self.notes.get(HANDED_OVER, {}).get(table_name):
            return [pattern]
        return [
            f"{self.root.path}/{table_name}/{folder}"
            for folder in self.folders[table_name]
        ]

    def size(self, table_name: str) -> int:
        """Return the total size in bytes of a table's data directories."""
        return sum(
            self.root.size(f"{table_name}/{folder}")
            for folder in self.folders[table_name]
        )

    def row_counts(self, table_names: Iterable[str]) -> DataFrame:
        """Return `table_name` and `row_count` for each table, counted from its data files."""
        row_count = count("*").alias("row_count")
        count_dfs = (
            self.read(name).agg(lit(name).alias("table_name"), row_count)
            for name in table_names
        )
        return reduce(DataFrame.union, count_dfs)

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        base = f"{self.root.path}/{table.name}"
        options = {"basePath": base, **FORMAT_OPTIONS[table.format]}
        reader = self.spark.read.schema(f"{table.ddl}, run string").options(**options)
        return reader.load(
            [f"{base}/{folder}" for folder in folders], table.format
        ).selectExpr(*table.quoted_columns)


class DraftRelease(Release):
    """An unpublished release that is being written. Reads include its uncommitted changes.

    Different tables may be written from different threads.
    """

    def replace(
        self, table: Table | str, df: DataFrame, arranged: bool = False
    ) -> None:
        """Overwrite an entire table. If `table` is a name, the schema is taken from `df`.

        Set `arranged` to skip the shuffle when `df` is already clustered so that each task holds few table partitions.
        """
        self._write(
            Table.like(table, df) if isinstance(table, str) else table,
            df,
            kept=[],
            arranged=arranged,
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the new rows, read back from storage."""
        return self._read_folders(
            table, self._write(table, df, kept=self.folders.get(table.name, []))
        )

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection,
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions, even those with no rows in `df`. Other partitions keep their files."""
        replaced_values = {str(value) for value in partitions}
        existing_dirs = [
            path
            for folder in self.folders.get(table.name, [])
            for path in self._partitions(table, folder)
        ]
        retained_dirs = [
            path
            for path in existing_dirs
            if path.rpartition("=")[2] not in replaced_values
        ]
        self._write(table, df, retained_dirs, arranged=arranged)

    def gather(self, table: Table) -> None:
        """Run tiered compaction to limit the directory count of a table with frequent appends.

        Eight directories at one level are merged into one at the next level. A million appends
        therefore leave at most 49 directories, and each row is rewritten up to six times.
        """
        while (
            len(latest_dirs := self.folders[table.name][-COALESCED_FOLDERS:])
            == COALESCED_FOLDERS
        ):
            levels = {int(folder.partition("-g")[2] or 0) for folder in latest_dirs}
            if len(levels) > 1:
                return
            df = self._read_folders(table, latest_dirs).hint("rebalance")
            self._write(
                table,
                df,
                self.folders[table.name][:-COALESCED_FOLDERS],
                f"-g{levels.pop() + 1}",
            )

    def clear(self, table: Table) -> None:
        self.tables[table.name], self.folders[table.name] = table, []

    def publish(self) -> None:
        """Commit this draft as the current release. Raises `FileExistsError` if another writer published first."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest_json = json.dumps(
            {"tables": tables, "folders": self.folders, "notes": self.notes}, indent=1
        )
        self.root.create_text(release_file_path(self.number + 1), manifest_json)
        self.number += 1

    def _write(
        self,
        table: Table,
        df: DataFrame,
        kept: list[str],
        suffix: str = "",
        arranged: bool = False,
    ) -> list[str]:
        run_dir = (
            f"run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}{suffix}"
        )
        df = table.conform(df)
        if table.partition and not arranged:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            df = df.hint("rebalance", table.partition)
        if table.partition and table.key:
            # Replaces the writer's implicit sort by partition. Sorted keys have small deltas, so they compress well.
            df = df.sortWithinPartitions(table.partition, table.key)
        path = f"{self.root.path}/{table.name}/{run_dir}"
        options = {**FORMAT_OPTIONS[table.format], **table.options}
        df.write.options(**options).save(
            path, table.format, partitionBy=table.partition
        )
        added_dirs = (
            [run_dir] if not table.partition or self._partitions(table, run_dir) else []
        )
        self.tables[table.name], self.folders[table.name] = table, kept + added_dirs
        self.notes.get(HANDED_OVER, {}).pop(table.name, None)
        return added_dirs

    def _partitions(self, table: Table, folder: str) -> list[str]:
        """List the partition directories of a run, or just `folder` if it is already a partition directory."""
        if "/" in folder:
            return [folder]
        names = self.root.names(f"{table.name}/{folder}")
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{table.partition}=")
        ]
