"""Pivot tables, drill-downs and precomputed filter combinations."""

from collections.abc import Mapping, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    inline,
    isnotnull,
    lit,
    struct,
)

from tillhouse.functions.dates import DateRange, order_month, year_month
from tillhouse.functions.measures import Metrics, alias_metrics
from tillhouse.operators.rollups import totals_by_level, totals_by_period

AMOUNT_COLUMNS = ("sales", "profit")
DISTINCT_COUNT_COLUMNS = {"order_count": "order_id", "customer_count": "customer_id"}


def kpis_by_level(
    lines_df: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute sales, profit and exact distinct order and customer counts per named grouping set, excluding null order dates."""
    return totals_by_level(
        lines_df.filter(isnotnull("order_date")),
        grouping_sets,
        AMOUNT_COLUMNS,
        DISTINCT_COUNT_COLUMNS,
    )


def pivot_by_year(
    lines_df: DataFrame,
    group_columns: Sequence[str],
    years: range,
    metrics: Metrics,
    changes: Sequence[str] = (),
) -> DataFrame:
    """Pivot by year, producing a `<metric>_<year>` column for each metric and year. Empty cells are null.

    Metrics listed in `changes` also get `<metric>_change_<year>`, the year-over-year difference.
    """
    pivoted_df = (
        lines_df.filter(DateRange.years(years[0], years[-1]).contains())
        .groupBy(*group_columns, F.year("order_date").alias("year"))
        .agg(struct(*alias_metrics(metrics)).alias("cell"))
        .groupBy(*group_columns)
        .pivot("year", list(years))
        .agg(first("cell"))
    )
    metric_types = {
        field.name: field.dataType for field in pivoted_df.schema[-1].dataType
    }
    metric_columns = (
        col(f"{year}.{name}").alias(f"{name}_{year}")
        for name in metrics
        for year in years
    )
    yoy_columns = (
        (col(f"{year}.{name}") - col(f"{prev_year}.{name}"))
        .cast(metric_types[name])
        .alias(f"{name}_change_{year}")
        for name in changes
        for prev_year, year in pairwise(years)
    )
    return pivoted_df.select(*group_columns, *metric_columns, *yoy_columns)


def kpis_by_date_grain(
    lines_df: DataFrame, grains: Sequence[str] = ("year", "month", "day")
) -> DataFrame:
    """Compute KPIs with exact distinct counts at each date grain. `grains` must form a hierarchy, coarsest first."""
    rollup_df = totals_by_period(
        lines_df.filter(isnotnull("order_date")),
        "order_date",
        grains,
        AMOUNT_COLUMNS,
        DISTINCT_COUNT_COLUMNS,
    )
    return rollup_df.select(
        col("level").alias("grain"),
        coalesce(*reversed(grains)).alias("period_start"),
        *AMOUNT_COLUMNS,
        *DISTINCT_COUNT_COLUMNS,
    )


def filter_cube(lines_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute monthly KPIs for every subset of `dimensions`. `by_<dimension>` distinguishes null values from subtotals."""
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouping_sets = {
        str(index): ["order_month", *subset] for index, subset in enumerate(subsets)
    }
    grouping_flags = (
        col("level")
        .isin([name for name, columns in grouping_sets.items() if dimension in columns])
        .alias(f"by_{dimension}")
        for dimension in dimensions
    )
    cube_df = kpis_by_level(lines_df.select("*", order_month()), grouping_sets)
    return cube_df.select(
        year_month("order_month").alias("year_month"),
        *grouping_flags,
        *dimensions,
        *AMOUNT_COLUMNS,
        *DISTINCT_COUNT_COLUMNS,
    )


def unpivot_metrics(
    lines_df: DataFrame, dimensions: Mapping[str, Column], metrics: Metrics
) -> DataFrame:
    """Aggregate and unpivot to one `amount` per `dimension`, `member` and `metric`, for charts with a metric selector."""
    member_structs = (
        struct(lit(name).alias("dimension"), column.cast("string").alias("member"))
        for name, column in dimensions.items()
    )
    return (
        lines_df.select(inline(array(*member_structs)), "*")
        .groupBy("dimension", "member")
        .agg(*alias_metrics(metrics))
        .unpivot(["dimension", "member"], list(metrics), "metric", "amount")
    )
