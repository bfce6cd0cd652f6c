"""Atomic table updates using the write-audit-publish pattern.

A job writes its tables to new directories, validates them, and only then publishes them as a
release. Until then readers see the previous release, so an interrupted run has no visible effect and
a retry creates no duplicates. Published directories are never overwritten or deleted here; a retention
job can get cleanup candidates from `Target.unused_folders`. A target supports one writer at a time.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources.folder import Folder
from tillhouse.sources.release import RELEASES, DraftRelease, Release, release_file_path
from tillhouse.sources.scratch import new_scratch_path, workspace
from tillhouse.sources.views import register_views


class Target:
    """An output directory that jobs publish tables to.

    If `namespace` is set, Parquet tables are also registered as catalog views. The namespace is
    stored in the release metadata, so later releases update the views too.
    """

    def __init__(self, spark: SparkSession, path: str, namespace: str | None = None):
        self.spark = spark
        self.root = Folder(spark, path)
        self.namespace = namespace
        self._latest_seen = 0

    @classmethod
    def scratch(
        cls, spark: SparkSession, purpose: str, namespace: str | None = None
    ) -> "Target":
        """Create an empty target in the shared checkpoint directory, for one-off runs."""
        return cls(spark, new_scratch_path(spark, purpose), namespace)

    def subtarget(self, name: str) -> "Target":
        """Return the target for a subdirectory, with `name` appended to the namespace if one is set."""
        return Target(
            self.spark,
            f"{self.root.path}/{name}",
            self.namespace and f"{self.namespace}_{name}",
        )

    def current(self) -> Release:
        """Return the latest release, or an empty release if nothing has been published."""
        return Release(self.spark, self.root, self._latest_number())

    @contextmanager
    def draft(self) -> Iterator[DraftRelease]:
        """Yield a draft release and publish its changes atomically if the block exits without an error."""
        draft = DraftRelease(self.spark, self.root, self._latest_number())
        namespace = draft.notes["namespace"] = self.namespace or draft.notes.get(
            "namespace"
        )
        with workspace(self.spark):
            yield draft
        draft.publish()
        if namespace:
            register_views(draft, namespace)

    def publish(self, results: Mapping[str, DataFrame]) -> Release:
        """Concurrently overwrite one table per named DataFrame and publish them as a single release."""
        with self.draft() as draft:
            run_concurrently(
                self.spark,
                *(partial(draft.replace, name, df) for name, df in results.items()),
            )
        return draft

    def compact(self, table_name: str) -> Release:
        """Rewrite a table to compact the small files left by repeated appends."""
        with self.draft() as draft:
            df = draft.read(table_name)
            draft.replace(draft.tables[table_name], df.hint("rebalance"))
        return draft

    def unused_folders(self, keep_releases: int = 2) -> list[str]:
        """List run and partition directories that no retained release references. Call only while no job is writing."""
        if keep_releases < 1:
            raise ValueError("The current release must be kept.")
        releases = [
            Release(self.spark, self.root, version)
            for version in self._release_numbers()[-keep_releases:]
        ]
        used_dirs = {
            f"{name}/{folder}"
            for rel in releases
            for name in rel.tables
            for folder in rel.folders[name]
        }
        used_parents = {folder.rpartition("/")[0] for folder in used_dirs}

        def find_unused(parent: str) -> Iterator[str]:
            for folder in (
                f"{parent}/{name}" for name in self.root.names(parent) if "=" in name
            ):
                if folder not in used_dirs:
                    yield from (
                        find_unused(folder)
                        if folder in used_parents
                        else [f"{self.root.path}/{folder}"]
                    )

        return [
            folder
            for name in sorted(self.current().tables)
            for folder in find_unused(name)
        ]

    def _latest_number(self) -> int:
        """Return the latest release number. Avoids relisting manifests, since a stream adds one per micro-batch."""
        version = self._latest_seen or max(self._release_numbers(), default=0)
        while self.root.exists(release_file_path(version + 1)):
            version += 1
        self._latest_seen = version
        return version

    def _release_numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self.root.names(RELEASES)
            if name.endswith(".json")
        ]


def publish_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    """Publish `df` as a table in a scratch target and read it back."""
    return (
        Target.scratch(df.sparkSession, table_name)
        .publish({table_name: df})
        .read(table_name)
    )
