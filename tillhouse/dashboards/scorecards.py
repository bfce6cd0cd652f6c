"""Scorecards comparing seven KPIs for a date range with the same range in the prior year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    when,
)

from tillhouse.dashboards.filters import Filters, matches_filters
from tillhouse.functions.dates import DateRange
from tillhouse.functions.measures import (
    customer_count,
    money_totals,
    order_count,
    total,
)
from tillhouse.functions.ratios import percent, quotient, ratio_difference

# Each KPI is a (numerator, denominator) pair so that values can be compared exactly.
KPIS = {
    "sales": ("sales", None),
    "profit": ("profit", None),
    "orders": ("order_count", None),
    "customers": ("customer_count", None),
    "average_discount": ("discounts * 100", "discounted_lines"),
    "sales_per_customer": ("sales", "customer_count"),
    "profit_margin": ("profit * 100", "sales"),
}


def build_scorecard(
    lines_df: DataFrame,
    days: DateRange,
    filters: Filters | None = None,
    by: Sequence[str] = (),
    prior_days: DateRange | None = None,
) -> DataFrame:
    """Return one row per `metric` and group, comparing `days` with `prior_days` (default: one year earlier).

    The output has `current_value`, `prior_value`, `difference`, `change_percent` (relative to the absolute
    prior value) and `direction` (`up`, `down` or `flat`). Do not pre-filter `lines_df` by date, or
    the prior period will be empty. Without `by`, the result always has seven rows.
    """
    in_current = days.contains()
    in_prior = (prior_days or days.year_earlier()).contains()
    # In a range longer than a year, a line can belong to both periods.
    periods = array(when(in_current, "current"), when(in_prior, "prior"))
    totals_df = (
        lines_df.filter(matches_filters(filters) & (in_current | in_prior))
        .withColumn("period", explode(periods))
        .filter(isnotnull("period"))
        .groupBy(*by, "period")
        .agg(
            *money_totals(),
            order_count(),
            customer_count(),
            total("discount").alias("discounts"),
            count("discount").alias("discounted_lines"),
        )
    )
    fractions = array(
        *(_aggregate_kpi_fractions(metric, *terms) for metric, terms in KPIS.items())
    )
    current_cols = ("current_top", "current_bottom")
    prior_cols = ("prior_top", "prior_bottom")
    difference = col("difference")
    direction = (
        when(difference > 0, "up")
        .when(difference < 0, "down")
        .when(difference == 0, "flat")
    )
    return (
        totals_df.groupBy(*by)
        .agg(fractions.alias("fractions"))
        .select(*by, inline("fractions"))
        .select(
            *by,
            "metric",
            quotient(*current_cols).alias("current_value"),
            quotient(*prior_cols).alias("prior_value"),
            ratio_difference(current_cols, prior_cols).alias("difference"),
        )
        .withColumn("change_percent", percent(difference, F.abs("prior_value")))
        .withColumn("direction", direction)
    )


def _aggregate_kpi_fractions(
    metric: str, numerator: str, denominator: str | None
) -> Column:
    """Aggregate a KPI's numerator and denominator for both periods into one struct. Empty periods default to zero."""

    def build_term_sql(period: str, expression: str | None) -> str:
        value_sql = (
            f"coalesce(max({expression}) FILTER (WHERE period = '{period}'), 0)"
            if expression
            else "1"
        )
        return f"CAST({value_sql} AS decimal(32,4))"

    terms = (
        f"{build_term_sql(period, numerator)} AS {period}_top, {build_term_sql(period, denominator)} AS {period}_bottom"
        for period in ("current", "prior")
    )
    return expr(f"struct('{metric}' AS metric, {', '.join(terms)})")
