"""Build the monthly summary used by dashboards and refresh it incrementally by month."""

from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit

from tillhouse.functions.dates import DateRange, month_key, order_month, year_month
from tillhouse.functions.measures import any_of, money_totals, order_count
from tillhouse.incremental.versions import (
    distinct_partitions,
    newer_versions,
    overlay,
    replace_lines,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import MONEY_TOTAL, ORDER_UPDATES
from tillhouse.sources.release import Release
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target

SOURCE_COLUMNS = ("row_id", "order_id", "order_date", "category", "sales", "profit")

MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {
        "year_month": "string",
        "category": "string",
        "sales": MONEY_TOTAL,
        "profit": MONEY_TOTAL,
        "order_count": "bigint",
        "refreshed": "boolean",
    },
    partition="year_month",
)
# State for subsequent refreshes: the latest version of each line updated since the summary was built.
SUMMARIZED_UPDATES = Table(
    "summarized_updates",
    {
        column: ORDER_UPDATES.types[column]
        for column in ("update_id", "changed_at", *SOURCE_COLUMNS)
    }
    | {"month_id": "int"},
    partition="month_id",
)


def build(orders: DataFrame, target: Target) -> Release:
    """Rebuild the full summary of sales, profit and distinct order count by month and category."""
    with target.draft() as draft:
        draft.replace(MONTHLY_SUMMARY, _summarize(orders, refreshed=False))
        draft.clear(SUMMARIZED_UPDATES)
    return draft


def refresh(orders: DataFrame, updates: DataFrame, target: Target) -> Release:
    """Recompute the old and new months of the updated lines, and mark them `refreshed`.

    `orders` must be the lines that the summary was built from. Distinct order counts are not additive,
    so each affected month is fully recomputed from its lines.
    """
    with target.draft() as draft:
        applied_updates = draft.read(SUMMARIZED_UPDATES)
        changes = newer_versions(
            updates.select("update_id", "changed_at", *SOURCE_COLUMNS), applied_updates
        )
        previous_lines = overlay(orders.select(*SOURCE_COLUMNS), applied_updates)
        replaced_lines = previous_lines.join(
            changes.select("row_id"), "row_id", "left_semi"
        )
        affected_months = distinct_partitions(
            replaced_lines.select("order_date").union(changes.select("order_date")),
            order_month(),
        )
        summary = _summarize(
            overlay(previous_lines, changes).filter(
                _order_month_predicate(affected_months)
            ),
            refreshed=True,
        )
        run_concurrently(
            target.spark,
            lambda: draft.replace_partitions(
                MONTHLY_SUMMARY,
                summary,
                [month.isoformat()[:7] for month in affected_months],
            ),
            lambda: replace_lines(
                draft,
                SUMMARIZED_UPDATES,
                changes,
                changes.withColumn("month_id", month_key("order_date")),
            ),
        )
    return draft


def _order_month_predicate(months: list[date]) -> Column:
    """Match order dates in `months`, adding one date range per year so the scan can skip files from other periods."""
    months_by_year = [
        list(group) for _, group in groupby(sorted(months), lambda month: month.year)
    ]
    date_ranges = (
        DateRange(group[0], DateRange.month(group[-1].year, group[-1].month).last)
        for group in months_by_year
    )
    exact_match = month_key("order_date").isin(
        [month.year * 100 + month.month for month in months]
    )
    return any_of(date_range.contains() for date_range in date_ranges) & exact_match


def _summarize(order_lines: DataFrame, refreshed: bool) -> DataFrame:
    return (
        order_lines.filter(isnotnull("order_date"))
        .groupBy(order_month(), "category")
        .agg(*money_totals(), order_count())
        .withColumns(
            {"year_month": year_month("order_month"), "refreshed": lit(refreshed)}
        )
    )
