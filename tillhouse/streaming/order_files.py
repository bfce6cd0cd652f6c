"""Streaming ingestion of order files into staging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import MONEY_TOTAL
from tillhouse.sources.release import DraftRelease
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target
from tillhouse.staging.load import MALFORMED_LINES, STAGED
from tillhouse.staging.parse import malformed_lines, parse_lines, valid_records
from tillhouse.streaming.sink import upsert_running_totals, publish_batches

# Partition the totals by a hash of the file name so that a batch rewrites only the buckets containing its files.
FILE_BUCKETS = 64
FILE_TOTALS = Table(
    "order_file_totals",
    {
        "file_name": "string",
        "loaded_lines": "bigint",
        "rejected_lines": "bigint",
        "sales": MONEY_TOTAL,
        "bucket": "int",
    },
    partition="bucket",
)


def start_loading(
    landed_lines: DataFrame, target: Target, every: str | None = None
) -> StreamingQuery:
    """Start a query that stages valid order lines, quarantines malformed ones and maintains per-file totals.

    All three tables are updated in a single release, so they are always consistent.
    """
    return publish_batches(
        landed_lines.filter(col("feed") == "orders"),
        target,
        "order_files",
        _load_batch,
        every,
    )


def _load_batch(draft: DraftRelease, lines: DataFrame) -> None:
    parsed = parse_lines(lines)
    increments = parsed.select(
        "file_name",
        pmod(xxhash64("file_name"), lit(FILE_BUCKETS)).alias("bucket"),
        when(col("outcome") == "orders", 1).alias("loaded_lines"),
        when(isnotnull("reason"), 1).alias("rejected_lines"),
        when(col("outcome") == "orders", col("orders.sales")).alias("sales"),
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(STAGED["orders"], valid_records(parsed, "orders")),
        lambda: draft.append(MALFORMED_LINES, malformed_lines(parsed)),
        lambda: upsert_running_totals(
            draft, FILE_TOTALS, ["file_name", "bucket"], increments
        ),
    )
