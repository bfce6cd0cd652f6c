"""Data quality checks for constraints that a database enforces on insert but Parquet does not."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    grouping,
    inline,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tillhouse.functions.measures import any_null, total
from tillhouse.operators.lookups import skew_safe_semi_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table

# Number of consecutive integer keys per bucket in `repeated_keys`.
NEIGHBOURS = 8


class CheckFailed(RuntimeError):
    """Raised when a job's output fails validation. Nothing is published."""


def require_equal(description: str, actual, expected) -> None:
    if actual != expected:
        raise CheckFailed(f"{description}: found {actual}, expected {expected}")


def count_nulls(df: DataFrame) -> DataFrame:
    """Return `column_name`, `null_rows` and `total_rows` for every column in a single scan."""
    column_stats = (
        struct(
            lit(column).alias("column_name"),
            (count("*") - count(column)).alias("null_rows"),
            count("*").alias("total_rows"),
        )
        for column in df.columns
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def count_bound_violations(df: DataFrame, bounds: Mapping[str, int]) -> DataFrame:
    """Return `column_name`, `bound`, `violations` and the `largest` size for each bounded column in a single scan."""
    return aggregate_bound_violations(compute_bound_stats(df, bounds), bounds)


def compute_bound_stats(
    df: DataFrame,
    bounds: Mapping[str, int],
    group_cols: Sequence[str] = (),
    again_by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's row count (`rows`) and the column statistics used by `aggregate_bound_violations`.

    A string's length must not exceed its bound, ignoring trailing spaces as in a SQL `varchar`.
    A number's absolute value must be strictly less than its bound.
    `again_by` adds a second grouping set to the same scan; its groups are flagged in the `again` column.
    """
    dtypes = dict(df.dtypes)
    size_exprs = []
    agg_exprs = ["count(*) AS rows"]
    for column, bound in bounds.items():
        size_expr, op = (
            (f"length(rtrim(`{column}`))", ">")
            if dtypes[column] == "string"
            else (f"abs(`{column}`)", ">=")
        )
        size_exprs.append(f"{size_expr} AS `size_{column}`")
        agg_exprs.append(
            f"count_if(`size_{column}` {op} {bound}) AS `violations_{column}`"
        )
        agg_exprs.append(f"max(`size_{column}`) AS `largest_{column}`")
    sizes = df.selectExpr(*group_cols, *again_by, *size_exprs)
    if not again_by:
        return sizes.groupBy(*group_cols).agg(*map(expr, agg_exprs))
    is_second_grouping = (grouping(again_by[0]) == 0).alias("again")
    return sizes.groupingSets([group_cols, again_by], *group_cols, *again_by).agg(
        is_second_grouping, *map(expr, agg_exprs)
    )


def aggregate_bound_violations(
    bound_stats: DataFrame, bounds: Mapping[str, int]
) -> DataFrame:
    """Aggregate all groups from `compute_bound_stats` into the report returned by `count_bound_violations`."""
    column_stats_sql = ", ".join(
        f"struct('{column}' AS column_name, {bound} AS bound, coalesce(sum(`violations_{column}`), 0) AS violations, "
        f"cast(max(`largest_{column}`) AS decimal(18,4)) AS largest)"
        for column, bound in bounds.items()
    )
    return bound_stats.selectExpr(f"array({column_stats_sql}) AS columns").select(
        inline("columns")
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of `key`. Only the key column is read and shuffled.

    Partial aggregation on a nearly unique key does not reduce the shuffle, so consecutive integer keys are
    grouped into buckets, with one counter per key.
    """
    is_integral = isinstance(df.select(key).schema[0].dataType, IntegralType)
    counts = (
        _count_keys_with_neighbours(df, key) if is_integral else df.groupBy(key).count()
    )
    return materialize(counts.filter("count > 1").select(key), "repeated-keys")


def get_distinct_versions(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct rows matching `keys`, with each row's occurrence count in `copies`."""
    return (
        skew_safe_semi_join(df, keys)
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )


def check_key_integrity(tables: Sequence[tuple[Table, DataFrame]]) -> DataFrame:
    """Check the primary keys, required columns and foreign keys of related tables in one aggregation.

    Keys must be integers. Returns one row per table, including empty tables: `table_name`,
    `row_count`, `repeated_keys`, `rows_with_nulls`, and `missing_keys` (referenced but absent).
    Keys are shuffled as bitmaps, with 64 consecutive keys per row. A table is rescanned to count
    duplicate keys only if it has more rows than distinct keys.
    """
    table_names = [table.name for table, _ in tables]

    def explode_keys(table: Table, df: DataFrame) -> DataFrame:
        key_cols = [table.key, *table.references]
        owner_indices = [
            table_names.index(name) for name in (table.name, *table.references.values())
        ]
        exploded_keys = posexplode(array(*key_cols).cast("array<bigint>")).alias(
            "place", "key"
        )
        is_primary_key = col("place") == 0
        return (
            df.withColumn("has_null", any_null(table.required))
            .select("has_null", exploded_keys)
            .select(
                get(lit(owner_indices), "place").alias("owner"),
                "key",
                is_primary_key.cast("int").alias("rows"),
                (is_primary_key & col("has_null")).cast("int").alias("rows_with_nulls"),
            )
        )

    def build_table_report(stats: Row) -> Column:
        table, df = tables[stats.owner]
        duplicate_keys = (
            df.groupBy(col(table.key).alias("key")).count().filter("count > 1")
        )
        metrics = {
            "row_count": stats.row_count,
            "repeated_keys": (
                duplicate_keys.count() if stats.row_count > stats.distinct_keys else 0
            ),
            "rows_with_nulls": stats.rows_with_nulls,
            "missing_keys": stats.mentioned_keys - stats.distinct_keys,
        }
        columns = (
            lit(value).cast("bigint").alias(name) for name, value in metrics.items()
        )
        return struct(lit(table.name).alias("table_name"), *columns)

    spark = tables[0][1].sparkSession
    key_mask = expr("shiftleft(1L, int(key & 63))")
    placeholder_rows = spark.range(len(table_names), numPartitions=1).selectExpr(
        "int(id)", "null", "0", "0"
    )
    key_bitmaps = (
        reduce(
            DataFrame.union,
            [*(explode_keys(table, df) for table, df in tables), placeholder_rows],
        )
        .groupBy("owner", shiftright("key", 6))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("rows_with_nulls").alias("rows_with_nulls"),
            bit_or(when(col("rows") > 0, key_mask)).alias("present"),
            bit_or(key_mask).alias("mentioned"),
        )
    )
    table_stats = key_bitmaps.groupBy("owner").agg(
        total("rows").alias("row_count"),
        total("rows_with_nulls").alias("rows_with_nulls"),
        total(bit_count("present")).alias("distinct_keys"),
        total(bit_count("mentioned")).alias("mentioned_keys"),
    )
    return spark.range(1, numPartitions=1).select(
        inline(array(*map(build_table_report, sorted(table_stats.collect()))))
    )


def _count_keys_with_neighbours(df: DataFrame, key: str) -> DataFrame:
    """Return the row `count` for each `key` value, including null. Absent keys in the same bucket get a count of 0."""
    bucket_offset = coalesce(pmod(key, lit(NEIGHBOURS)), lit(0))
    counters = array(
        *(count_if(col("place") == offset) for offset in range(NEIGHBOURS))
    )
    return (
        df.select(
            (col(key) - bucket_offset).alias("first"), bucket_offset.alias("place")
        )
        .groupBy("first")
        .agg(counters.alias("counters"))
        .select("first", posexplode("counters").alias("place", "count"))
        .select(
            (col("first") + col("place"))
            .cast(df.select(key).schema[0].dataType)
            .alias(key),
            "count",
        )
    )
