"""Line-level CSV ingestion and CSV export options."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
)

from tillhouse.sources.folder import Folder
from tillhouse.sources.inputs import LANDING_LINES
from tillhouse.sources.scratch import materialize

# RFC 4180 quoting without trimming, to preserve backslashes, leading/trailing whitespace and line breaks.
# Multiline CSV files are not splittable (one task reads each file), so cap the records per file.
EXPORT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "maxRecordsPerFile": "1000000",
}

# The files to ingest, as a regex and as a Spark glob filter. Spark already ignores names starting with "_" or ".".
CSV_NAME = re.compile(r"[^_.].*\.csv(\.gz)?", re.IGNORECASE)
CSV_FILTER = "*.{[cC][sS][vV],[cC][sS][vV].[gG][zZ]}"


def list_ignored_files(spark: SparkSession, delivery_dir: str) -> list[str]:
    """List the file names in a delivery that `land_files` ignores."""
    return [
        name
        for name in Folder(spark, delivery_dir).names()
        if not CSV_NAME.fullmatch(name)
    ]


def land_files(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Read a delivery's `*.csv` and `*.csv.gz` files as landing lines, with file name and line number.

    The feed is the alphabetic prefix of the file name, so `orders_000017.csv` belongs to `orders`. Names
    are matched case-insensitively. Large files are read in parallel splits, so each line number is the
    line's position within its split plus the line count of the file's preceding splits.
    """
    raw_df = spark.read.text(str(delivery_dir), pathGlobFilter=CSV_FILTER)
    if raw_df.isEmpty():
        # The delivery is probably late. Loading it would overwrite valid tables with empty ones.
        raise FileNotFoundError(f"{delivery_dir} holds no CSV lines.")
    lines = materialize(
        raw_df.select(
            monotonically_increasing_id().alias("line_id"),
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        ),
        "landed-lines",
    )
    offset_window = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        lines.groupBy("file_name", "split_start")
        .agg(F.min("line_id").alias("first_id"), count("*").alias("lines"))
        .withColumn(
            "lines_before", coalesce(F.sum("lines").over(offset_window), lit(0))
        )
        .withColumn("feed", lower(regexp_extract("file_name", "^[A-Za-z]*", 0)))
    )
    joined_df = lines.join(
        materialize(split_offsets, "file-splits"), ["file_name", "split_start"]
    )
    return LANDING_LINES.conform(
        joined_df.withColumn("line_no", expr("lines_before + line_id - first_id + 1"))
    )
