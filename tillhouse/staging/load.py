"""Load the typed staging tables, quarantine malformed lines and reconcile line counts in a per-file ledger."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from tillhouse.operators.constraints import CheckFailed
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import land_files, list_ignored_files
from tillhouse.sources.inputs import LANDING_LINES, ORDERS, PEOPLE, RETURNS, read_input
from tillhouse.sources.release import Release
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target
from tillhouse.staging.parse import (
    FEEDS,
    SKIPPED,
    malformed_lines,
    parse_lines,
    valid_records,
)

REQUIRED_FEEDS = {"orders", "people"}

# Staged rows keep their source line ID and file name for lineage.
STAGED = {
    feed: Table(table.name, {"line_id": "bigint", "file_name": "string", **table.types})
    for feed, table in FEEDS.items()
}
MALFORMED_LINES = Table("malformed_lines", {**LANDING_LINES.types, "reason": "string"})
FILE_LEDGER = Table(
    "file_ledger",
    {
        "feed": "string",
        "file_name": "string",
        "total_lines": "bigint",
        "skipped_lines": "bigint",
        "loaded_lines": "bigint",
        "rejected_lines": "bigint",
    },
)


class Staging(NamedTuple):
    """The three staging tables used as input to the warehouse and the reports."""

    orders: DataFrame
    returns: DataFrame
    people: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Staging":
        return cls(
            *(read_input(spark, data_dir, table) for table in (ORDERS, RETURNS, PEOPLE))
        )

    @classmethod
    def of(cls, release: Release) -> "Staging":
        return cls(
            *(
                release.read(table).select(*table.columns)
                for table in (ORDERS, RETURNS, PEOPLE)
            )
        )


def load_delivery(
    delivery: DataFrame | str, target: Target, feeds: Sequence[str] | None = None
) -> Release:
    """Overwrite the staging tables from a DataFrame of landing lines or a directory of CSV files.

    Malformed lines are quarantined in `malformed_lines`, and `file_ledger` records each file's line
    counts by outcome. Nothing is published unless the counts reconcile for every file.
    If `feeds` is given, only those feeds are loaded and all other lines are ignored.

    A directory must contain valid orders and people, unless `feeds` excludes them. Ignored files are recorded in
    the ledger under the feed `unread`, but one with a feed prefix, such as the partial upload
    `orders_7.csv.part`, fails the load.
    """
    spark = target.spark
    is_dataframe = isinstance(delivery, DataFrame)
    ignored_files = [] if is_dataframe else list_ignored_files(spark, delivery)
    if invalid_files := [
        name
        for name in ignored_files
        if name.lstrip("_.").lower().startswith(tuple(feeds or FEEDS))
    ]:
        raise CheckFailed(
            f"These files seem to belong to a feed but cannot be read as CSV files: {invalid_files}"
        )
    with target.draft() as draft:
        lines = delivery if is_dataframe else land_files(spark, delivery)
        if feeds:
            lines = lines.filter(col("feed").isin(*feeds))
        feeds, parsed_df = feeds or list(FEEDS), parse_lines(lines)
        run_concurrently(
            spark,
            *(
                partial(draft.replace, STAGED[feed], valid_records(parsed_df, feed))
                for feed in feeds
            ),
            lambda: draft.replace(MALFORMED_LINES, malformed_lines(parsed_df)),
        )
        draft.replace(
            FILE_LEDGER, _build_ledger(lines, parsed_df, ignored_files, draft, feeds)
        )
        _validate_ledger(
            draft.read(FILE_LEDGER),
            set() if is_dataframe else REQUIRED_FEEDS & set(feeds),
        )
    return draft


def _build_ledger(
    lines: DataFrame,
    parsed_df: DataFrame,
    ignored_files: list[str],
    release: Release,
    feeds: Sequence[str],
) -> DataFrame:
    """Count lines per file. Totals come from the input; loaded and rejected counts come from the written tables."""

    def tag_outcome(df: DataFrame, outcome: str) -> DataFrame:
        return df.select("feed", "file_name", lit(outcome).alias("outcome"))

    ignored_file_col = explode(lit(ignored_files).cast("array<string>")).alias(
        "file_name"
    )
    outcome_dfs = [
        tag_outcome(lines, "total"),
        tag_outcome(parsed_df.filter(col("outcome") == SKIPPED), "skipped"),
        tag_outcome(release.read(MALFORMED_LINES), "rejected"),
        *(
            tag_outcome(
                release.read(STAGED[feed]).withColumn("feed", lit(feed)), "loaded"
            )
            for feed in feeds
        ),
        tag_outcome(
            release.spark.sql("SELECT 'unread' AS feed").select(
                "feed", ignored_file_col
            ),
            "unread",
        ),
    ]
    outcome_names = ("total", "skipped", "loaded", "rejected")
    count_exprs = (
        count_if(col("outcome") == name).alias(f"{name}_lines")
        for name in outcome_names
    )
    return (
        reduce(DataFrame.union, outcome_dfs)
        .groupBy("feed", "file_name")
        .agg(*count_exprs)
    )


def _validate_ledger(ledger: DataFrame, required_feeds: set[str]) -> None:
    if mismatch := ledger.filter(
        "loaded_lines <> total_lines - skipped_lines - rejected_lines"
    ).first():
        raise CheckFailed(
            f"The rows written do not account for a file's lines: {mismatch}"
        )
    for feed in sorted(required_feeds):
        if ledger.filter((col("feed") == feed) & (col("loaded_lines") > 0)).isEmpty():
            raise CheckFailed(
                f"The delivery holds no valid line of {feed}, and loading it would empty the warehouse."
            )
