"""Tests for the reports, dashboards and their parameters against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.builders import make_dataframe, line, orders, staging, values
from tillhouse.dashboards import breakdowns, filters, saved_views, scorecards, trends
from tillhouse.dashboards.pages import Dashboard
from tillhouse.functions.dates import DateRange
from tillhouse.reports import profit, returns, year_over_year
from tillhouse.sources.inputs import DASHBOARD_VIEWS


@pytest.fixture(scope="module")
def shop(spark):
    lines = [
        line(
            1,
            order_id="o1",
            order_date="2016-01-03",
            state="Vermont",
            product_name="Desk",
            profit=-50,
        ),
        line(2, order_id="o1", order_date="2016-01-03", state="Vermont", sales=50),
        line(
            3,
            order_date="2016-02-29",
            state="Iowa",
            region="Lakes",
            sales=200,
            profit=0,
        ),
        line(4, order_date="2017-01-15", state="Vermont", sales=300, profit=60),
        line(
            5,
            order_date="2017-02-05",
            state="Iowa",
            region="Lakes",
            sales=80,
            profit="20.25",
        ),
        line(6, order_date="2018-06-01", sales=120, profit=30),
        line(7, order_date="2018-12-31", sales=90, profit=25),
        line(
            8,
            order_date="2018-12-31",
            state="Iowa",
            region="Lakes",
            product_name="Desk",
            sales=160,
            profit=40,
        ),
        line(9, order_date="2019-03-20", product_name="Desk", sales=70, profit="-2.25"),
    ]
    people = [("Cora", "Coast"), ("Lars", "Lakes"), ("Tao", "Tundra")]
    return staging(
        spark,
        lines,
        [("Yes", "o1"), ("Yes", "o1"), ("No", "o5"), ("Yes", "o99")],
        people,
    )


def test_yoy_change_uses_signed_base_and_rounds_half_away_from_zero(shop):
    actual = values(year_over_year.yearly_kpis(shop.orders), "profit", "profit_change")
    assert actual == [(-40, None), (80.3, -300.6), (95, 18.4), (-2.3, -102.4)]


def test_monthly_yoy_lags_twelve_rows_despite_missing_month(spark):
    months = [f"2018-{month:02d}-01" for month in range(1, 13) if month != 5] + [
        "2019-01-01",
        "2019-02-01",
        None,
    ]
    lines_df = orders(
        spark, *(line(i, order_date=day, profit=i) for i, day in enumerate(months, 1))
    )
    assert values(year_over_year.monthly_profit(lines_df))[-3:] == [
        ("2019-01-01", 12, None, None),
        ("2019-02-01", 13, 1, 1200),
        (None, 14, 2, 600),
    ]


def test_signed_growth_matches_months_by_date_and_is_positive_after_loss(shop):
    monthly_df = trends.signed_growth(shop.orders, [], "profit", F.sum("profit"))
    growth = dict(values(monthly_df, "order_month", "growth_percent"))
    assert {
        month: percent for month, percent in growth.items() if percent is not None
    } == {"2017-01-01": 250}


def test_return_records_count_lines_with_any_flag_and_losses_count_returned_orders(
    shop,
):
    records_df = returns.sales_with_return_records(shop.orders, shop.returns)
    assert values(records_df) == [("Vermont", 150, 2), ("Iowa", 80, 1)]
    losses_df = returns.summarize_return_losses(shop.orders, shop.returns, by="region")
    assert sorted(values(losses_df)) == [
        ("Coast", 5, 1, 20, 150, -40),
        ("Lakes", 3, 0, 0, 0, 0),
    ]


def test_daily_and_yearly_product_rankings_use_different_grains(shop):
    daily_profits_df = profit.top_daily_product_profits(
        shop.orders, DateRange.years(2018)
    )
    assert values(daily_profits_df) == [("Desk", 40), ("Lamp", 30), ("Lamp", 25)]
    assert values(
        profit.top_products_per_year(shop.orders, 1).filter("year = 2018")
    ) == [(2018, 1, "Lamp", 55)]


def test_managers_without_orders_are_not_ranked(shop):
    assert values(profit.profit_by_manager(shop.orders, shop.people)) == [
        ("Cora", 72.75),
        ("Lars", 60.25),
    ]


def test_february_scorecard_includes_prior_year_leap_day(shop):
    scorecard_df = Dashboard(
        DateRange.month(2017, 2), scorecard_filters={}
    ).month_scorecard(shop.orders)
    assert values(scorecard_df.filter("metric = 'sales'")) == [("sales", 80, 200, -120)]


def test_multi_year_range_counts_overlapping_lines_in_both_periods(shop):
    scorecard_df = scorecards.build_scorecard(
        shop.orders, DateRange.years(2017, 2018), {"state": ["Iowa"]}
    )
    assert values(scorecard_df, "metric", "current_value", "prior_value", "direction")[
        :4
    ] == [
        ("sales", 240, 280, "down"),
        ("profit", 60.25, 20.25, "up"),
        ("orders", 2, 2, "flat"),
        ("customers", 1, 1, "flat"),
    ]


def test_filters_combine_and_ignore_empty_selections(shop):
    assert filters.filter_lines(shop.orders).count() == 9
    selections = {"state": ["Iowa", "Vermont"], "product_name": ["Lamp"], "segment": []}
    filtered_df = filters.filter_lines(
        shop.orders, selections, DateRange(date(2016, 2, 29), date(2017, 1, 15))
    )
    assert values(filtered_df, "row_id") == [3, 4]
    with pytest.raises(TypeError):
        filters.filter_lines(shop.orders, {"state": "Iowa"})


def test_top_bottom_filter_supports_any_dimension_and_metric(shop):
    ranked_df = filters.filter_top_bottom_lines(shop.orders, "state", F.max("sales"), 1)
    assert sorted(values(ranked_df, "side", "state", "metric")) == [
        *[("bottom", "Massachusetts", 120)] * 3,
        *[("top", "Vermont", 300)] * 3,
    ]


def test_pivot_supports_calculated_fields(shop):
    metrics = {"basket": F.sum("sales") / count_distinct("order_id")}
    pivot_df = breakdowns.pivot_by_year(
        shop.orders, ["state"], range(2016, 2019), metrics, changes=["basket"]
    )
    assert pivot_df.columns[-3:] == [
        "basket_2018",
        "basket_change_2017",
        "basket_change_2018",
    ]
    assert sorted(values(pivot_df)) == [
        ("Iowa", 200, 80, 160, -120, 80),
        ("Massachusetts", None, None, 105, None, None),
        ("Vermont", 150, 300, None, 150, None),
    ]


def test_year_to_date_compares_leap_day_with_february_28(spark):
    days = ["2015-02-28", "2015-03-01", "2016-02-29"]
    lines_df = orders(
        spark, *(line(1, order_date=day, customer_id=day) for day in days * 2)
    )
    ytd_df = trends.year_to_date(lines_df, "region", 2016, 2017).drop("region")
    metrics_by_day = {day: tuple(metrics) for day, *metrics in values(ytd_df)}
    assert len(metrics_by_day) == 731
    assert [
        metrics_by_day[day]
        for day in ("2016-02-29", "2016-03-01", "2017-02-28", "2017-03-01")
    ] == [
        (200, 1, 200, 1),
        (200, 1, 400, 2),
        (0, 0, 0, 0),
        (0, 0, 200, 1),
    ]


def test_counts_distinct_customers_at_every_grain(shop):
    kpis_df = breakdowns.kpis_by_date_grain(
        shop.orders.filter("year(order_date) = 2018"), ["year", "quarter"]
    )
    assert sorted(
        values(kpis_df, "grain", "period_start", "order_count", "customer_count")
    ) == [
        ("quarter", "2018-04-01", 1, 1),
        ("quarter", "2018-10-01", 2, 1),
        ("year", "2018-01-01", 3, 1),
    ]


def test_saved_views_with_open_reversed_and_leap_day_ranges(spark, shop):
    views = [
        {"view_id": 1},
        {
            "view_id": 2,
            "date_from": "2018-01-01",
            "states": ["Iowa", "Iowa", None],
            "regions": [],
        },
        {"view_id": 3, "date_from": "2019-12-31", "date_to": "2016-01-01"},
        {"view_id": 4, "date_from": "2017-02-01", "date_to": "2017-02-28"},
    ]
    scorecards_df = saved_views.build_view_scorecards(
        shop.orders, make_dataframe(spark, DASHBOARD_VIEWS, views)
    )
    assert sorted(
        values(scorecards_df, "view_id", "sales", "order_count", "prior_sales")
    ) == [
        (1, 1170, 8, 1170),
        (2, 160, 1, 240),
        (3, 0, 0, 0),
        (4, 80, 1, 0),
    ]
