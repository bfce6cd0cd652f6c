"""Business measures shared by all reports and dashboards."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    when,
)

# Maps metric names to aggregate expressions. Any aggregate is allowed, so charts can define calculated fields.
Metrics = Mapping[str, Column]


def alias_metrics(metrics: Metrics) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]


def total(amount: Column | str) -> Column:
    """Return the exact sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def money_metrics() -> Metrics:
    return {"sales": total("sales"), "profit": total("profit")}


def money_totals() -> list[Column]:
    """Return the aliased `sales` and `profit` aggregates."""
    return alias_metrics(money_metrics())


def line_count() -> Column:
    return count("*").alias("line_count")


def order_count() -> Column:
    return count_distinct("order_id").alias("order_count")


def customer_count() -> Column:
    return count_distinct("customer_id").alias("customer_count")


def coalesce_zero(column: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return coalesce(column, lit(0)).alias(column)


def any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return the negation of `any_null` in a form that supports Parquet predicate pushdown."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def shipping_days() -> Column:
    """Return the number of days from order to shipment, or null if unknown or negative."""
    days = datediff("ship_date", "order_date")
    return when(days >= 0, days)
