"""Dashboard filter predicates, top/bottom-N filtering and chart cross-filtering."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
)

from tillhouse.functions.dates import DateRange
from tillhouse.functions.measures import all_of, any_of, money_totals, order_count

# Maps each column to its allowed values. An empty collection leaves the column unfiltered.
Filters = Mapping[str, Collection]


def matches_filters(filters: Filters | None) -> Column:
    """Build a predicate requiring an allowed value in every filtered column. Nulls never match."""
    if any(isinstance(values, str) for values in (filters or {}).values()):
        raise TypeError("A filter takes a list of values, not a single text.")
    return all_of(
        col(column).isin(*values)
        for column, values in (filters or {}).items()
        if values
    )


def filter_lines(
    lines_df: DataFrame, filters: Filters | None = None, days: DateRange | None = None
) -> DataFrame:
    """Return the order lines that match all column filters and, if given, the `days` date range."""
    return lines_df.filter(
        matches_filters(filters) & days.contains() if days else matches_filters(filters)
    )


def filter_top_bottom_lines(
    lines_df: DataFrame, dimension: str, metric: Column, n: int
) -> DataFrame:
    """Return order lines for the top and bottom `n` dimension members, ranked by an aggregate such as total profit.

    Adds `side` (`top` or `bottom`), `place` (the member's rank on that side) and `metric`. The
    limits tell Spark that the ranking has at most `2 * n` rows, so it is broadcast and the
    order lines are never shuffled.
    """
    members_df = (
        lines_df.filter(isnotnull(dimension))
        .groupBy(dimension)
        .agg(metric.alias("metric"))
    )

    def rank_members(side: str, sort_order: Column) -> DataFrame:
        rank = row_number().over(Window.orderBy(sort_order, dimension))
        return (
            members_df.orderBy(sort_order, dimension)
            .limit(n)
            .withColumns({"side": lit(side), "place": rank})
        )

    ranking_df = rank_members("top", desc_nulls_last("metric")).union(
        rank_members("bottom", asc_nulls_last("metric"))
    )
    return lines_df.join(ranking_df, dimension)


def cross_filtered_charts(
    lines_df: DataFrame, charts: Sequence[str], filters: Filters
) -> DataFrame:
    """Aggregate sales, profit and order count by `chart` and `member` in a single scan.

    Each chart groups by the column of the same name. It applies the other charts' filters but
    ignores its own, so its unselected members stay visible.
    """
    predicates = {
        chart: matches_filters(
            {column: filters[column] for column in filters if column != chart}
        )
        for chart in charts
    }
    chart_structs = (
        struct(
            lit(chart).alias("chart"),
            col(chart).cast("string").alias("member"),
            predicate.alias("shown"),
        )
        for chart, predicate in predicates.items()
    )
    return (
        lines_df.filter(any_of(predicates.values()))
        .select(inline(array(*chart_structs)), "order_id", "sales", "profit")
        .filter("shown")
        .groupBy("chart", "member")
        .agg(*money_totals(), order_count())
    )
