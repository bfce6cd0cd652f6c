"""Time series gap filling and prior-period comparison columns, named `prior_<name>`.

These operators expect one row per period and group, so their window sizes are bounded by the number of periods,
regardless of the number of order lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    isnotnull,
    lag,
    posexplode,
    row_number,
    when,
)


def pad_missing_periods(
    df: DataFrame, key: str, period_col: str, all_periods: Column
) -> DataFrame:
    """Add a row of nulls for each key and each period in `all_periods`, so that re-aggregating leaves no gaps.

    Rows with a null period contribute only their key and are then dropped.
    """
    is_first = row_number().over(Window.partitionBy(key).orderBy(period_col)) == 1
    current_period = array(period_col)
    value_cols = [column for column in df.columns if column not in (key, period_col)]
    return (
        df.withColumn(
            "_periods",
            when(is_first, concat(current_period, all_periods)).otherwise(
                current_period
            ),
        )
        .select(key, posexplode("_periods").alias("_place", period_col), *value_cols)
        .filter(isnotnull(period_col))
        .select(
            key,
            period_col,
            *(
                when(col("_place") == 0, col(column)).alias(column)
                for column in value_cols
            ),
        )
    )


def with_lagged_values(df: DataFrame, period_col: str, offset: int) -> DataFrame:
    """Add the values from `offset` rows earlier, regardless of missing periods. Null periods sort last."""
    window = Window.orderBy(asc_nulls_last(period_col))
    value_cols = [column for column in df.columns if column != period_col]
    return df.withColumns(
        {f"prior_{column}": lag(column, offset).over(window) for column in value_cols}
    )


def with_prior_year_values(
    df: DataFrame, keys: Sequence[Column | str], year: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add the previous calendar year's values for the same `keys`, or null if there is no such row."""
    window = Window.partitionBy(*keys).orderBy(year)
    has_prior_year = lag(year).over(window) == year - 1
    return df.withColumns(
        {
            f"prior_{column}": when(has_prior_year, lag(column).over(window))
            for column in value_cols
        }
    )
