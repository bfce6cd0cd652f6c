"""Build dashboard pages with each chart's top and bottom members for any number of selections in one batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    inline,
    isnotnull,
    lit,
    rank,
    row_number,
    struct,
)

from tillhouse.dashboards.filters import Filters
from tillhouse.dashboards.saved_views import (
    FILTER_LIST_COLUMNS,
    combine_masks_except,
    make_bitmask_transform,
    index_selections,
    aggregate_by_bit,
)
from tillhouse.sources.inputs import DASHBOARD_VIEWS, MONEY_TOTAL
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target

METRICS = {"sales": MONEY_TOTAL, "profit": MONEY_TOTAL, "order_count": "bigint"}
PAGES = Table(
    "selection_pages",
    {"view_id": "bigint", "chart": "string", "member": "string", **METRICS}
    | dict.fromkeys(["top_place", "bottom_place"], "bigint"),
)
CHART = ["view_id", "chart"]
# Target number of order lines per task when counting distinct orders.
TASK_LINES = 200_000


@dataclass(frozen=True)
class Page:
    """Page settings: one chart per column in `charts`, showing the top and bottom `count` members by `metric`."""

    charts: Sequence[str] = (*FILTER_LIST_COLUMNS, "product_name")
    metric: str = "profit"
    count: int = 10


def create_ad_hoc_view(
    spark: SparkSession, clicked: Filters, first: date | None, last: date | None
) -> DataFrame:
    """Create a single-row saved view DataFrame with `view_id` 0 from a user's chart selections and date range."""
    if unknown_cols := set(clicked) - set(FILTER_LIST_COLUMNS):
        raise ValueError(
            f"Only {', '.join(FILTER_LIST_COLUMNS)} can be clicked, not {', '.join(sorted(unknown_cols))}."
        )
    filter_cols = (
        lit(list(clicked.get(column, ()))).alias(list_col)
        for column, list_col in FILTER_LIST_COLUMNS.items()
    )
    date_cols = (
        lit(bound and bound.isoformat()).alias(name)
        for name, bound in (("date_from", first), ("date_to", last))
    )
    return DASHBOARD_VIEWS.conform(
        spark.range(1).select(col("id").alias("view_id"), *date_cols, *filter_cols)
    )


def publish_pages(
    lines_df: DataFrame, views_df: DataFrame, target: Target, config: Page = Page()
) -> Release:
    """Overwrite the pages table. Each chart applies its view's date range and all filters except its own column's."""
    with target.draft() as draft:
        members_df = materialize(
            chart_members(lines_df, views_df, config.charts), "chart-members"
        )
        draft.replace(PAGES, rank_top_bottom(members_df, config.metric, config.count))
    return draft


def chart_members(
    lines_df: DataFrame, views_df: DataFrame, charts: Sequence[str]
) -> DataFrame:
    """Aggregate sales, profit and distinct orders by view, `chart` and non-null `member`."""
    selections_df = index_selections(views_df, years_back=[0])
    join_masks = make_bitmask_transform(lines_df, selections_df)
    chart_structs = [
        struct(
            lit(chart).alias("chart"),
            col(chart).cast("string").alias("member"),
            combine_masks_except(chart),
        )
        for chart in dict.fromkeys(charts)
    ]

    def explode_charts(subset_df: DataFrame) -> DataFrame:
        exploded_df = join_masks(subset_df).select(
            "word", "order_id", "sales", "profit", inline(array(*chart_structs))
        )
        return exploded_df.filter(isnotnull("member"))

    totals_df = aggregate_by_bit(
        explode_charts(lines_df),
        ["chart", "member"],
        [explode_charts(subset_df) for subset_df in _group_by_order(lines_df)],
    )
    return totals_df.join(selections_df, ["word", "bit"]).select(
        *CHART, "member", *METRICS
    )


def _group_by_order(lines_df: DataFrame) -> list[DataFrame]:
    """Repartition by `order_id` so orders can be counted without shuffling a row per chart and word.

    Skewed orders that are too large for one task are returned in a second DataFrame, without repartitioning.
    """
    lines_df = lines_df.filter(isnotnull("order_id"))
    order_sizes_df = lines_df.groupBy("order_id").count()
    skewed_keys_df = materialize(
        order_sizes_df.filter(col("count") > TASK_LINES).select("order_id"),
        "large-orders",
    )
    num_partitions = max(
        lines_df.count() // TASK_LINES + 1,
        lines_df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = lines_df.join(skewed_keys_df, "order_id", "left_anti").repartition(
        num_partitions, "order_id"
    )
    return (
        [partitioned_df]
        if skewed_keys_df.isEmpty()
        else [partitioned_df, lines_df.join(skewed_keys_df, "order_id", "left_semi")]
    )


def rank_top_bottom(members_df: DataFrame, metric: str, count: int) -> DataFrame:
    """Return members with `top_place` or `bottom_place` at most `count`, breaking ties by member in code point order.

    The top and bottom limits are applied before the shuffle. A member's rank in the opposite direction is
    derived from the chart size and tie count, so no task has to sort an entire chart.
    """
    tie_counts_df = members_df.groupBy(*CHART, metric).agg(F.count("*").alias("tied"))
    chart_sizes_df = members_df.groupBy(*CHART).agg(F.count("*").alias("size"))

    def rank_members(
        sort_order: Column, rank_col: str, reverse_rank_col: str
    ) -> DataFrame:
        chart_window = Window.partitionBy(*CHART)
        ranked_df = members_df.withColumn(
            rank_col, row_number().over(chart_window.orderBy(sort_order, "member"))
        )
        ranked_df = ranked_df.filter(col(rank_col) <= count).withColumn(
            "ahead", rank().over(chart_window.orderBy(sort_order)) - 1
        )
        num_ranked_after = col("size") - col("ahead") - col("tied")
        joined_df = ranked_df.join(chart_sizes_df, CHART).join(
            tie_counts_df, [*CHART, metric]
        )
        return PAGES.conform(
            joined_df.withColumn(
                reverse_rank_col, num_ranked_after + col(rank_col) - col("ahead")
            )
        )

    bottom_df = rank_members(asc(metric), "bottom_place", "top_place")
    return rank_members(desc(metric), "top_place", "bottom_place").union(
        bottom_df.filter(col("top_place") > count)
    )
