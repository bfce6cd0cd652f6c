"""Approximate distinct order and customer counts from compact monthly sketches.

Exact distinct counts are not additive, so each new period requires rescanning the order lines.
HyperLogLog sketches are mergeable: once stored, they can be rolled up over any range of months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import order_month, period_start

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
REGISTER_BITS = 14
SKETCH_COLUMNS = {"orders": "order_id", "customers": "customer_id"}


def monthly_sketches(lines_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build HyperLogLog sketches of order IDs and customer IDs per group and month."""
    # The sketch ignores empty strings, so hash the IDs to integers first.
    sketch_aggs = (
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), REGISTER_BITS).alias(
            name
        )
        for name, column in SKETCH_COLUMNS.items()
    )
    return (
        lines_df.filter(isnotnull("order_date"))
        .groupBy(*group_cols, order_month())
        .agg(*sketch_aggs)
    )


def estimate_distinct_counts(
    sketches_df: DataFrame,
    group_cols: Sequence[str],
    grains: Sequence[str] = ("month", "year", "all"),
) -> DataFrame:
    """Estimate distinct orders and customers per group and period. The `all` grain has a null `period_start`."""
    period_structs = (
        struct(
            lit(grain).alias("grain"),
            (
                lit(None).cast("date")
                if grain == "all"
                else period_start("order_month", grain)
            ).alias("period_start"),
        )
        for grain in grains
    )
    return (
        sketches_df.select(*group_cols, inline(array(*period_structs)), *SKETCH_COLUMNS)
        .groupBy(*group_cols, "grain", "period_start")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in SKETCH_COLUMNS
            )
        )
    )
