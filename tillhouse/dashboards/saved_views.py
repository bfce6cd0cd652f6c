"""Refresh all saved dashboard views in a single job.

Evaluating every view against every order line would require a cross join. Instead, each selection
(a view with its current or prior date range) is assigned one bit in a 64-bit word. Two small lookup
tables map order dates and combinations of filter values to bitmasks of matching selections. A line's
mask is the bitwise AND of both lookups, and an order's mask is the bitwise OR over its lines. Totals
are pre-aggregated per distinct mask before being joined back to the views.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    when,
    year,
)

from tillhouse.functions.measures import money_totals, total
from tillhouse.operators.lookups import null_safe_join
from tillhouse.operators.numbering import with_dense_key
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import MONEY_TOTAL
from tillhouse.sources.scratch import materialize

# Maps each order line column to the view column that lists its allowed values.
FILTER_LIST_COLUMNS = {
    "segment": "segments",
    "region": "regions",
    "state": "states",
    "category": "categories",
    "ship_mode": "ship_modes",
}
WORD_BITS = 64


def build_view_scorecards(lines_df: DataFrame, views_df: DataFrame) -> DataFrame:
    """Compute sales, profit and distinct orders matching each view's filters, for its date range and the prior year.

    Null or empty filter lists match everything, null date bounds are open-ended, and undated lines are excluded.
    """
    selections = index_selections(views_df, years_back=[0, 1])

    def build_kpi_aggs(prefix: str, years_back: int) -> list[Column]:
        kpi_types = {
            "sales": MONEY_TOTAL,
            "profit": MONEY_TOTAL,
            "order_count": "bigint",
        }
        in_period = col("years_back") == years_back
        return [
            total(when(in_period, col(name))).cast(dtype).alias(prefix + name)
            for name, dtype in kpi_types.items()
        ]

    bit_totals_df = aggregate_by_bit(
        with_bitmasks(lines_df, selections).select("*", combine_masks_except())
    )
    return (
        selections.join(bit_totals_df, ["word", "bit"], "left")
        .groupBy("view_id")
        .agg(*build_kpi_aggs("", 0), *build_kpi_aggs("prior_", 1))
    )


def index_selections(views_df: DataFrame, years_back: list[int]) -> DataFrame:
    """Return one row per view and `years_back` offset, with shifted dates and a unique (`word`, `bit`) pair."""
    index_sql = f"((number - 1) * {len(years_back)} + turn)"
    columns = {
        "date_from": expr("add_months(date_from, -12 * years_back)"),
        "date_to": expr("add_months(date_to, -12 * years_back)"),
        "word": expr(f"int({index_sql} div {WORD_BITS})"),
        "bit": expr(f"shiftleft(1L, int({index_sql} % {WORD_BITS}))"),
    }
    exploded_df = with_dense_key(views_df, "number").select(
        "*", posexplode(lit(years_back)).alias("turn", "years_back")
    )
    return materialize(exploded_df.withColumns(columns), "view-selections")


def with_bitmasks(lines_df: DataFrame, selections: DataFrame) -> DataFrame:
    """Add the masks used by `combine_masks_except`, with one row per dated line and `word` that selects its date."""
    return make_bitmask_transform(lines_df, selections)(lines_df)


def make_bitmask_transform(
    lines_df: DataFrame, selections: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a `with_bitmasks` transform reusable on any subset of `lines_df`. The masks are computed only once."""
    lines_df = lines_df.filter(isnotnull("order_date"))

    def materialize_masks(
        build_masks: Callable[[DataFrame, DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        return materialize(
            build_masks(
                selections, materialize(lines_df.select(*columns).distinct(), "values")
            ),
            "masks",
        )

    date_masks_df, filter_masks_df = run_concurrently(
        lines_df.sparkSession,
        lambda: materialize_masks(_build_date_masks, "order_date"),
        lambda: materialize_masks(_build_filter_masks, *FILTER_LIST_COLUMNS),
    )

    def join_masks(subset_df: DataFrame) -> DataFrame:
        return null_safe_join(
            subset_df, filter_masks_df, list(FILTER_LIST_COLUMNS)
        ).join(date_masks_df, ["order_date", "word"])

    return join_masks


def combine_masks_except(excluded_col: str | None = None) -> Column:
    """Combine a line's date and filter masks into `mask` with bitwise AND, optionally skipping one column's filter."""
    return expr(
        " & ".join(
            f"{name}_mask"
            for name in ("date", *FILTER_LIST_COLUMNS)
            if name != excluded_col
        )
    ).alias("mask")


def aggregate_by_bit(
    masked_df: DataFrame,
    group_cols: Sequence[str] = (),
    subsets: Sequence[DataFrame] = (),
) -> DataFrame:
    """Aggregate sales, profit and distinct orders for each `word` and `bit` set in at least one line's `mask`.

    If given, `subsets` are used to count orders. They must cover the same lines, with no order spanning two subsets.
    """
    group_keys = [*group_cols, "word"]
    mask_totals_df = (
        masked_df.filter("mask <> 0").groupBy(*group_keys, "mask").agg(*money_totals())
    )
    for subset_df in subsets or [masked_df]:
        order_masks_df = (
            subset_df.filter("mask <> 0")
            .groupBy(*group_keys, "order_id")
            .agg(bit_or("mask").alias("mask"))
        )
        order_counts_df = order_masks_df.groupBy(*group_keys, "mask").agg(
            count("order_id").alias("order_count")
        )
        mask_totals_df = mask_totals_df.unionByName(
            order_counts_df, allowMissingColumns=True
        )
    if group_cols:
        # Co-locate each group's masks so the exploded bits are aggregated without a shuffle.
        mask_totals_df = mask_totals_df.repartition(*group_keys)
    return (
        mask_totals_df.withColumn(
            "place", explode(sequence(lit(0), lit(WORD_BITS - 1)))
        )
        .filter("getbit(mask, place) = 1")
        .groupBy(*group_keys, expr("shiftleft(1L, place)").alias("bit"))
        .agg(*money_totals(), total("order_count").alias("order_count"))
    )


def _build_date_masks(selections: DataFrame, dates: DataFrame) -> DataFrame:
    """Build a bitmask per order date and word of the selections covering that date, using year as the join key."""
    min_year, max_year = dates.agg(
        year(F.min("order_date")), year(F.max("order_date"))
    ).first()
    years = sequence(
        greatest(year("date_from"), lit(min_year or 0)),
        least(year("date_to"), lit(max_year or 0)),
    )
    return (
        selections.withColumn("year", explode(years))
        .join(dates.withColumn("year", year("order_date")), "year")
        .filter(
            "order_date BETWEEN coalesce(date_from, order_date) AND coalesce(date_to, order_date)"
        )
        .groupBy("order_date", "word")
        .agg(bit_or("bit").alias("date_mask"))
    )


def _build_filter_masks(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """Build a bitmask per value combination, word and column of selections that list the value or don't filter the column."""
    max_word = selections.agg(F.max("word")).first()[0] or 0
    wildcard_masks_df = selections.groupBy("word").agg(
        *(
            expr(f"bit_or(if(array_size({list_col}) > 0, 0, bit)) AS open_{list_col}")
            for list_col in FILTER_LIST_COLUMNS.values()
        )
    )
    masks_df = cells.withColumn("word", explode(sequence(lit(0), lit(max_word)))).join(
        wildcard_masks_df, "word"
    )
    for column, list_col in FILTER_LIST_COLUMNS.items():
        filter_values_df = selections.select(
            "word", "bit", explode(list_col).alias(column)
        )
        masks_df = masks_df.join(
            filter_values_df.groupBy("word", column).agg(bit_or("bit").alias(list_col)),
            ["word", column],
            "left",
        )
    mask_exprs = (
        f"open_{list_col} | coalesce({list_col}, 0) AS {column}_mask"
        for column, list_col in FILTER_LIST_COLUMNS.items()
    )
    return masks_df.selectExpr(*FILTER_LIST_COLUMNS, "word", *mask_exprs)
