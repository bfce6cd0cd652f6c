"""Reconcile row counts and totals between staging and the warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from tillhouse.functions.measures import money_totals, all_not_null, total
from tillhouse.operators.lookups import skew_safe_join
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import CUSTOMER, LOCATION, MONEY_TOTAL, PRODUCT
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.totals import daily_totals

CUSTOMER_KEY = ("customer_id", "customer_name")


def count_unvalidated_fact_rows(
    lines: DataFrame, returns: DataFrame, people: DataFrame
) -> DataFrame:
    """Count the `fact_rows` that each line would produce in an unvalidated load.

    Such a load joins returns by order, geography by location and customers by id and name, and none
    of these join keys is unique. The fan-out is the product of their match counts (`flags`, `places`
    and `segments`), so the duplicated rows are never materialized.
    """

    def count_distinct_by_key(
        df: DataFrame, join_keys: tuple[str, ...], count_column: str
    ) -> DataFrame:
        return (
            df.filter(all_not_null(join_keys))
            .distinct()
            .groupBy(*join_keys)
            .agg(count("*").alias(count_column))
        )

    location_regions = (
        lines.select(*LOCATION, "region").filter(all_not_null(LOCATION)).distinct()
    )
    manager_counts = skew_safe_join(
        location_regions,
        count_distinct_by_key(
            people.select("region", "person"), ("region",), "managers"
        ),
        "region",
        "inner",
    )
    geography_counts = manager_counts.groupBy(*LOCATION).agg(
        F.sum("managers").alias("places")
    )
    segment_counts = count_distinct_by_key(
        lines.select(*CUSTOMER), CUSTOMER_KEY, "segments"
    )
    geography_counts, segment_counts = run_concurrently(
        lines.sparkSession,
        lambda: materialize(geography_counts, "places"),
        lambda: materialize(segment_counts, "segments"),
    )
    joined = skew_safe_join(
        lines.withColumn("described", all_not_null(["ship_mode", "discount", *PRODUCT]))
        .join(geography_counts, list(LOCATION), "left")
        .join(segment_counts, list(CUSTOMER_KEY), "left"),
        count_distinct_by_key(
            returns.select("order_id", "returned"), ("order_id",), "flags"
        ),
        "order_id",
    )
    return joined.fillna({"flags": 1, "places": 0, "segments": 0}).selectExpr(
        "row_id",
        "flags",
        "places",
        "segments",
        "if(described, flags * places * segments, 0) AS fact_rows",
    )


def summarize_unvalidated_load(
    lines: DataFrame, returns: DataFrame, people: DataFrame
) -> DataFrame:
    """Summarize `count_unvalidated_fact_rows` in one row.

    Dropped and duplicated lines can cancel out, so they are counted separately.
    """
    fact_rows = col("fact_rows")
    counts = count_unvalidated_fact_rows(lines, returns, people).agg(
        count("*").alias("staging_rows"),
        total(fact_rows).alias("fact_rows"),
        count_if(fact_rows == 0).alias("lost_rows"),
        count_if(fact_rows > 1).alias("multiplied_rows"),
    )
    return counts.withColumn("passed", expr("lost_rows = 0 AND multiplied_rows = 0"))


def compute_yearly_differences(orders: DataFrame, warehouse: Release) -> DataFrame:
    """Reconcile each year's raw sales and profit with the warehouse totals.

    `dropped` is the amount on lines that were not loaded or fall outside the calendar. `shifted` is
    the net amount reassigned from other years because the calendar uses ISO years.
    """

    def tag_source(name: str, daily_df: DataFrame, year: Column) -> DataFrame:
        return daily_df.select(
            lit(name).alias("side"), year.alias("year"), "sales", "profit"
        )

    staging_daily = (
        orders.filter(isnotnull("order_date"))
        .groupBy("order_date")
        .agg(*money_totals())
    )
    warehouse_daily = daily_totals(warehouse)
    sources = {
        "staging_total": (staging_daily, F.year("order_date")),
        "covered_total": (warehouse_daily, F.year("date")),
        "warehouse_total": (warehouse_daily, col("year")),
    }
    total_exprs = (
        total(when(col("side") == name, col("amount"))).cast(MONEY_TOTAL).alias(name)
        for name in sources
    )
    return (
        reduce(
            DataFrame.union,
            (
                tag_source(name, daily_df, year)
                for name, (daily_df, year) in sources.items()
            ),
        )
        .unpivot(["side", "year"], ["sales", "profit"], "metric", "amount")
        .groupBy("year", "metric")
        .agg(*total_exprs)
        .withColumn("dropped", expr("staging_total - covered_total").cast(MONEY_TOTAL))
        .withColumn(
            "shifted", expr("warehouse_total - covered_total").cast(MONEY_TOTAL)
        )
    )
