"""Parse landing lines into typed records and assign rejection reasons to malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from tillhouse.functions.csv_fields import split_csv_fields, parse_field
from tillhouse.session import default_settings
from tillhouse.sources.inputs import LANDING_LINES, ORDERS, PEOPLE, RETURNS
from tillhouse.sources.scratch import materialize

FEEDS = {"orders": ORDERS, "returns": RETURNS, "people": PEOPLE}
SKIPPED = "skipped"
REJECTED = "rejected"

# Whole-stage codegen fuses parsing into a method above the JVM's 8,000-byte JIT limit, which would run interpreted.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each landing line once and materialize the result, partitioned by `outcome` for partition pruning.

    Empty lines and headers are `skipped`; headers can appear anywhere because files may be concatenated. Malformed
    lines are `rejected` and keep their `line_text` along with a `reason`. For valid lines, the outcome is the feed
    name and the parsed record is stored in a struct column of the same name.
    """
    feed = col("feed")
    text = col("line_text")
    fields = col("fields")
    headers = (
        when(feed == name, ",".join(table.columns)) for name, table in FEEDS.items()
    )
    is_skipped = (text == "") | text.eqNullSafe(coalesce(*headers))
    split_df = lines.select(
        *LANDING_LINES.columns,
        is_skipped.alias(SKIPPED),
        split_csv_fields(text).alias("fields"),
    )
    record_cols = {
        name: when(feed == name, _parse_record(name, fields)) for name in FEEDS
    }
    feed_errors = (
        when(feed == name, _rejection_reason(name, fields)) for name in FEEDS
    )
    reason = coalesce(when(~feed.isin(*FEEDS), "unknown_feed"), *feed_errors)
    typed_df = split_df.withColumns(record_cols).withColumn(
        "reason", when(~col(SKIPPED), reason)
    )
    has_error = isnotnull("reason")
    outcome = when(col(SKIPPED), SKIPPED).when(has_error, REJECTED).otherwise(feed)
    parsed_df = typed_df.withColumns(
        {"line_text": when(has_error, text), "outcome": outcome}
    ).drop("fields", SKIPPED)
    with default_settings(lines.sparkSession, CODEGEN_SETTINGS):
        return materialize(parsed_df, "parsed-lines", partition="outcome")


def valid_records(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's typed records with their source `line_id` and `file_name`."""
    return parsed_df.filter(col("outcome") == feed).select(
        "line_id", "file_name", f"{feed}.*"
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines and lines from unknown feeds, with their rejection `reason`."""
    return parsed_df.filter(col("outcome") == REJECTED).select(
        *LANDING_LINES.columns, "reason"
    )


def _parse_record(feed: str, fields: Column) -> Column:
    columns = enumerate(FEEDS[feed].types.items())
    return struct(
        *(
            parse_field(get(fields, index), sql_type).alias(name)
            for index, (name, sql_type) in columns
        )
    )


def _rejection_reason(feed: str, fields: Column) -> Column:
    schema = FEEDS[feed].types
    reason = when(isnull(fields), "bad_quoting").when(
        size(fields) != len(schema), "wrong_field_count"
    )
    for index, (name, sql_type) in enumerate(schema.items()):
        if sql_type != "string":
            reason = reason.when(
                isnull(f"{feed}.{name}") & (get(fields, index) != ""), f"invalid_{name}"
            )
    return reason
