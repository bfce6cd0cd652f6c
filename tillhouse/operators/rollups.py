"""Sums and exact distinct counts at multiple grouping levels."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    datediff,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import period_start
from tillhouse.functions.measures import all_of, total

Levels = Mapping[str, Sequence[str]]

# A bitmap of six 61-bit words covers every day of a year.
DAYS_PER_WORD = 61
DAY_WORDS = 6


def totals_by_level(
    df: DataFrame,
    levels: Levels,
    sum_cols: Sequence[str],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Aggregate like `GROUP BY GROUPING SETS`, with each set's name in the `level` column.

    `sum_cols` lists the columns to sum. `distinct_cols` maps output names to the columns, all of the same
    type, whose distinct non-null values are counted. Grouping columns outside a row's level are null.

    Spark would shuffle every row once per level and distinct column. Instead, each value is deduplicated
    within each cell (a group at the finest grain) and flagged in exactly one cell of each coarser
    group. The flags are additive, so every level can be rolled up from the small table of cells.
    """
    group_cols = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )
    occurrences = (
        df.select(
            *group_cols,
            posexplode(array(*distinct_cols.values())).alias("_kind", "_value"),
        )
        .filter(isnotnull("_value"))
        .distinct()
        # IDs often share long prefixes, so sorting is much faster with a leading numeric sort key.
        .withColumn("_hash", xxhash64("_value"))
    )
    flags = _first_occurrence_flags(levels, group_cols)
    counts = (
        occurrences.select(
            *group_cols,
            "_kind",
            *(flag.alias(f"_in_{name}") for name, flag in flags.items()),
        )
        .groupBy(*group_cols, "_kind")
        .agg(array(*(count_if(f"`_in_{name}`") for name in levels)).alias("_counts"))
    )
    return _roll_up_cells(
        _sum_measures(df, group_cols, sum_cols), counts, levels, sum_cols, distinct_cols
    )


def totals_by_period(
    df: DataFrame,
    date_col: str,
    grains: Sequence[str],
    sum_cols: Sequence[str],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Compute `totals_by_level` for nested `grains` of the non-null `date_col`, coarsest first, one column per grain.

    Each value is shuffled once per coarsest period with a bitmap of its dates, so no sort is needed.
    A value is counted on its last date in each period, which is detected by checking the next set bit.
    """
    day_offset = datediff(date_col, "_first")
    day_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), day_offset % DAYS_PER_WORD
    )
    word_indices = range(DAY_WORDS)
    bitmaps = (
        df.withColumn("_first", period_start(date_col, grains[0]))
        .withColumns({"_word": floor(day_offset / DAYS_PER_WORD), "_bit": day_mask})
        .select(
            "_first",
            "_word",
            "_bit",
            posexplode(array(*distinct_cols.values())).alias("_kind", "_value"),
        )
        .filter(isnotnull("_value"))
        .groupBy("_kind", "_value", "_first")
        .agg(
            *(
                expr(f"bit_or(if(_word = {i}, _bit, 0)) AS _bits_{i}")
                for i in word_indices
            )
        )
    )
    first_day_exprs = [
        f"{i * DAYS_PER_WORD} + {_lowest_set_bit_sql(f'_bits_{i}')}"
        for i in word_indices
    ] + ["int(null)"]
    # For each word: its base day offset, its bits, and the offset of the first day set in any later word.
    stack_args = ", ".join(
        f"{i * DAYS_PER_WORD}, _bits_{i}, coalesce({', '.join(first_day_exprs[i + 1 :])})"
        for i in word_indices
    )
    lowest_bit = _lowest_set_bit_sql("_bits")
    occurrences = (
        bitmaps.selectExpr(
            "_kind",
            "_first",
            f"stack({DAY_WORDS}, {stack_args}) AS (_base, _bits, _after)",
        )
        .filter("_bits <> 0")
        .selectExpr(
            "*",
            f"explode(sequence({lowest_bit}, if(bit_count(_bits) = 1, {lowest_bit}, {DAYS_PER_WORD}))) AS _at",
        )
        .filter("getbit(_bits, _at) = 1")
        .selectExpr(
            "_kind",
            f"_first + (_base + _at) AS `{date_col}`",
            f"_first + coalesce(_base + _at + 1 + {_lowest_set_bit_sql('shiftright(_bits, _at + 1)')}, _after) AS _next",
        )
    )
    last_day_counts = (
        count_if(
            ~period_start(date_col, grain).eqNullSafe(period_start("_next", grain))
        )
        for grain in grains
    )
    counts = occurrences.groupBy(date_col, "_kind").agg(
        array(*last_day_counts).alias("_counts")
    )
    periods = {grain: period_start(date_col, grain) for grain in grains}
    levels = {grain: grains[: depth + 1] for depth, grain in enumerate(grains)}
    sums = _sum_measures(df, [date_col], sum_cols)
    return _roll_up_cells(
        sums.withColumns(periods),
        counts.withColumns(periods),
        levels,
        sum_cols,
        distinct_cols,
    )


def _lowest_set_bit_sql(bits: str) -> str:
    """Return a SQL expression for the index of the lowest set bit, which is null if no bit is set."""
    return f"if({bits} = 0, null, bit_count(({bits} & -{bits}) - 1))"


def _sum_measures(
    df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.sum(column).alias(column) for column in sum_cols)
    )


def _roll_up_cells(
    sums: DataFrame,
    counts: DataFrame,
    levels: Levels,
    sum_cols: Sequence[str],
    distinct_cols: Iterable[str],
) -> DataFrame:
    """Roll up each cell's `sums`, and the per-level `_counts` of each cell and `_kind`, to every level."""
    group_cols = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )

    def build_level_struct(index: int, name: str) -> Column:
        keys = (
            when(lit(column in levels[name]), col(column)).alias(column)
            for column in group_cols
        )
        return struct(
            lit(name).alias("level"), *keys, get("_counts", index).alias("_count")
        )

    level_structs = array(
        *(build_level_struct(index, name) for index, name in enumerate(levels))
    )
    return (
        sums.unionByName(counts, allowMissingColumns=True)
        .select(inline(level_structs), "_kind", *sum_cols)
        .groupBy("level", *group_cols)
        .agg(
            *(
                total(column).cast(sums.schema[column].dataType).alias(column)
                for column in sum_cols
            ),
            *(
                total(when(col("_kind") == kind, col("_count"))).alias(name)
                for kind, name in enumerate(distinct_cols)
            ),
        )
    )


def _first_occurrence_flags(
    levels: Levels, group_cols: Sequence[str]
) -> dict[str, Column]:
    """Return a boolean column per level that flags the first occurrence of each value in its group.

    Each window partition holds at most one row per cell, regardless of the value's frequency.
    """
    common_cols = [
        column
        for column in group_cols
        if all(column in level for level in levels.values())
    ]
    coarser_levels = {
        name: [column for column in level if column not in common_cols]
        for name, level in levels.items()
        if len(level) < len(group_cols)
    }
    flags = dict.fromkeys(levels, lit(True))
    for name, order_by in _sort_orders(coarser_levels).items():
        window = Window.partitionBy("_hash", "_value", "_kind", *common_cols).orderBy(
            *order_by or ["_kind"]
        )
        # `_kind` is never null, so comparing it always flags the first row, where `lag` returns null.
        compare_cols = ["_kind", *coarser_levels[name]]
        flags[name] = ~all_of(
            col(column).eqNullSafe(lag(column).over(window)) for column in compare_cols
        )
    return flags


def _sort_orders(levels: Levels) -> dict[str, list[str]]:
    """Return a sort order for each level that starts with the level's columns.

    Nested levels share a sort order, so a hierarchy needs one sort and a three-dimensional cube needs three.
    """
    sort_orders: dict[str, list[str]] = {}
    for name, level in sorted(levels.items(), key=lambda item: len(item[1])):
        shared_order = next(
            (
                order_by
                for order_by in sort_orders.values()
                if set(order_by) <= set(level)
            ),
            [],
        )
        shared_order.extend([column for column in level if column not in shared_order])
        sort_orders[name] = shared_order
    return sort_orders
