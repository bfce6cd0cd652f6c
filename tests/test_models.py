"""Tests for holdout accuracy of the models, sketch accuracy and data leakage from the test year."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.builders import make_dataframe, line, orders, values
from tillhouse.dashboards import sketches
from tillhouse.models import forecast, margin, return_risk
from tillhouse.sources.inputs import RETURNS, read_input, read_orders


def test_margin_regression_fits_known_points(spark):
    lines = [
        line(1, profit=30),
        line(2, discount="0.2"),
        line(3, discount="0.4", profit=-10),
        line(4, sales=0),
    ]
    fitted_df = margin.fit_margin_lines(
        orders(spark, *lines, line(5, subcategory="Pens"), line(6, subcategory="Pens"))
    )
    lamps, pens = sorted(values(fitted_df))
    assert lamps == pytest.approx(("Lamps", 3, 0.3, -1, 0.3))
    assert pens == ("Pens", 2, None, None, None)


def test_forecast_recovers_trend_and_seasonality(spark):
    lines = [
        line(
            0,
            order_date=f"{2016 + year_offset}-{month:02d}-15",
            sales=100 * month * Decimal("1.5") ** year_offset,
        )
        for year_offset, month in product(range(4), range(1, 13))
    ]
    forecast_df = forecast.forecast_year(orders(spark, *lines), 2019).orderBy(
        "order_month"
    )
    assert values(forecast_df, "forecast_sales") == pytest.approx(
        values(forecast_df, "actual_sales")
    )


def test_categories_without_past_sales_are_forecast_at_zero_and_count_as_errors(
    spark, target
):
    past_sales = {"Steady": 10, "Zero": 0, "Unknown": None, "Refunded": -5}
    lines = [
        line(0, category=name, order_date="2018-03-01", sales=sales)
        for name, sales in past_sales.items()
    ]
    lines += [
        line(0, category=name, order_date="2019-03-01", sales=14) for name in past_sales
    ]
    published = forecast.publish_forecast(orders(spark, *lines), 2019, target)
    assert published.read(forecast.FORECAST_TABLE).count() == 48
    assert sorted(values(published.read(forecast.ERRORS_TABLE))) == [
        ("Refunded", 14, 14, 19),
        ("Steady", 14, 4, 4),
        ("Unknown", 14, 14, 14),
        ("Zero", 14, 14, 14),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, large_data, target):
    errors_df = forecast.publish_forecast(
        read_orders(spark, large_data), 2019, target
    ).read(forecast.ERRORS_TABLE)
    assert sum(values(errors_df, "forecast_error")) < 0.8 * sum(
        values(errors_df, "repeat_error")
    )


def test_forecast_has_no_leakage_from_forecast_year(spark, sample_data):
    lines_df = read_orders(spark, sample_data)
    with_holdout, without_holdout = (
        values(
            forecast.forecast_year(input_df, 2019).orderBy("category", "order_month"),
            "forecast_sales",
        )
        for input_df in (lines_df, lines_df.filter("year(order_date) < 2019"))
    )
    assert with_holdout == pytest.approx(without_holdout, rel=1e-12)


def test_risk_scores_meet_holdout_auc_and_calibration_thresholds(
    spark, large_data, target
):
    lines_df = read_orders(spark, large_data)
    returns_df = read_input(spark, large_data, RETURNS)
    metrics = (
        return_risk.publish_scores(lines_df, returns_df, 2019, target)
        .read(return_risk.QUALITY)
        .first()
    )
    assert metrics.area_under_roc >= 0.72
    assert metrics.mean_risk == pytest.approx(metrics.returned_share, abs=0.02)


def test_risk_scores_have_no_label_leakage_from_scored_year(spark, sample_data):
    lines_df = read_orders(spark, sample_data)
    returns_df = read_input(spark, sample_data, RETURNS)
    scores_df = return_risk.score_orders(lines_df, returns_df, 2019)
    masked_scores_df = return_risk.score_orders(
        lines_df, returns_df.join(scores_df, "order_id", "left_anti"), 2019
    )
    actual, expected = (
        dict(values(df, "order_id", "return_risk"))
        for df in (masked_scores_df, scores_df)
    )
    assert actual == pytest.approx(expected)


def test_risk_model_learns_rarest_categorical_value(spark):
    modes = [f"mode {i}" for i in range(12) for _ in range(20 - i)]
    train_lines = [
        line(row_id, order_date="2018-05-05", ship_mode=mode)
        for row_id, mode in enumerate(modes)
    ]
    returns_df = make_dataframe(
        spark,
        RETURNS,
        [
            ("Yes", row["order_id"])
            for row in train_lines
            if row["ship_mode"] == "mode 11"
        ],
    )
    holdout_lines = [line(1000, ship_mode="mode 11"), line(1001, ship_mode="mode 10")]
    scores_df = return_risk.score_orders(
        orders(spark, *train_lines, *holdout_lines), returns_df, 2019
    )
    risks = dict(values(scores_df, "order_id", "return_risk"))
    assert risks["o1000"] > 0.8 and risks["o1001"] < 0.1


def test_risk_falls_back_to_smoothed_rate_without_past_returns(spark):
    lines_df = orders(
        spark,
        line(1, order_date="2018-01-01"),
        line(2, order_id="o1"),
        line(3),
        line(4, order_date=None),
    )
    scores_df = return_risk.score_orders(
        lines_df, make_dataframe(spark, RETURNS, [("Yes", "o3")]), 2019
    )
    assert values(scores_df) == [("o3", True, pytest.approx(1 / 3))]


def test_auc_matches_pairwise_concordance(spark):
    positives = [0.9, 0.5, 0.5, 0.1, 0.1000001]
    negatives = [0.7, 0.5, 0.1, 0.1, 0.0, 0.4999999]
    rows = [("", True, risk) for risk in positives] + [
        ("", False, risk) for risk in negatives
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    )
    assert (
        return_risk.evaluate_scores(make_dataframe(spark, return_risk.SCORES, rows))
        .first()
        .area_under_roc
        == u_statistic / 30
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    lines_df = spark.range(600_000).selectExpr(
        "make_date(2019, int(id % 3) + 1, 1) AS order_date",
        "string(id) AS order_id",
        "string(id % 50000) AS customer_id",
    )
    sketches_df = sketches.monthly_sketches(lines_df, [])
    assert sketches_df.agg(F.max(length("orders"))).first()[0] < 17_000
    overall = sketches.estimate_distinct_counts(sketches_df, [], ["all"]).first()
    assert (overall.approx_orders, overall.approx_customers) == pytest.approx(
        (600_000, 50_000), rel=0.03
    )
