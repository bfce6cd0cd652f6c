"""Table builders for the dashboard's year-over-year and yearly pages."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.dashboards import breakdowns, scorecards, trends
from tillhouse.dashboards.filters import Filters
from tillhouse.functions.dates import DateRange, year_month
from tillhouse.functions.measures import money_metrics, total


@dataclass(frozen=True)
class Dashboard:
    """Dashboard selections, with one method per output table that builds it from order lines.

    `month` applies to the scorecard, `highlighted` to the trend, and the year range to charts with
    a fixed time axis. To filter every table, filter the input DataFrame.
    """

    month: DateRange = DateRange.month(2019, 3)
    scorecard_filters: Filters = field(
        default_factory=lambda: {"region": ["Coast", "Plains"]}
    )
    highlighted: DateRange = DateRange(date(2019, 2, 15), date(2019, 4, 14))
    first_year: int = 2016
    last_year: int = 2019

    def tables(self, lines_df: DataFrame) -> dict[str, DataFrame]:
        builders = (
            self.month_scorecard,
            self.signed_profit_growth,
            self.dense_monthly_series,
            self.category_year_pivot,
            self.yearly_trends,
            self.trend_with_selection,
            self.date_drilldown,
            self.metrics_by_dimension,
        )
        return {build.__name__: build(lines_df) for build in builders}

    def month_scorecard(self, lines_df: DataFrame) -> DataFrame:
        # Compare against the full prior-year month, including 29 February in a leap year.
        prior_month = DateRange.month(self.month.first.year - 1, self.month.first.month)
        scorecard_df = scorecards.build_scorecard(
            lines_df, self.month, self.scorecard_filters, prior_days=prior_month
        )
        return scorecard_df.drop("change_percent", "direction")

    def signed_profit_growth(self, lines_df: DataFrame) -> DataFrame:
        return trends.signed_growth(
            lines_df, ["subcategory"], "profit", total("profit")
        )

    def dense_monthly_series(self, lines_df: DataFrame) -> DataFrame:
        return trends.build_dense_monthly_series(
            lines_df, "state", DateRange.years(self.first_year, self.last_year)
        )

    def category_year_pivot(self, lines_df: DataFrame) -> DataFrame:
        years = range(self.first_year, self.last_year + 1)
        metrics = {"sales": F.sum("sales"), "profit": F.sum("profit")}
        return breakdowns.pivot_by_year(
            lines_df, ["category", "subcategory"], years, metrics, changes=["profit"]
        )

    def yearly_trends(self, lines_df: DataFrame) -> DataFrame:
        return trends.yearly_changes(lines_df, ["region", "segment"])

    def trend_with_selection(self, lines_df: DataFrame) -> DataFrame:
        return trends.monthly_trend_with_selection(lines_df, self.highlighted)

    def date_drilldown(self, lines_df: DataFrame) -> DataFrame:
        return breakdowns.kpis_by_date_grain(lines_df)

    def metrics_by_dimension(self, lines_df: DataFrame) -> DataFrame:
        dimensions = {"state": col("state"), "year_month": year_month("order_date")}
        return breakdowns.unpivot_metrics(lines_df, dimensions, money_metrics())
