"""Queries that run the models on a data directory, using its last complete year as the test set."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecast, margin, return_risk
from tillhouse.sources.inputs import RETURNS, read_input, read_orders
from tillhouse.sources.release import Release
from tillhouse.sources.target import Target

TEST_YEAR = 2019


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subcategory's linear fit of margin on discount and its break-even discount."""
    return margin.fit_margin_lines(read_orders(spark, data_dir))


def forecast_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sales per category and month."""
    return (
        _publish_test_forecast(spark, data_dir)
        .read(forecast.FORECAST_TABLE)
        .drop("prior_sales")
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's forecast error with a seasonal naive (prior-year) baseline."""
    return _publish_test_forecast(spark, data_dir).read(forecast.ERRORS_TABLE)


def return_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's predicted probability of being returned and its actual outcome."""
    return _publish_test_scores(spark, data_dir).read(return_risk.SCORES)


def return_risk_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk scores by ROC AUC and by mean predicted risk versus the actual return rate."""
    return _publish_test_scores(spark, data_dir).read(return_risk.QUALITY)


def _publish_test_forecast(spark: SparkSession, data_dir: str) -> Release:
    return forecast.publish_forecast(
        read_orders(spark, data_dir), TEST_YEAR, Target.scratch(spark, "forecast")
    )


def _publish_test_scores(spark: SparkSession, data_dir: str) -> Release:
    orders = read_orders(spark, data_dir)
    returns = read_input(spark, data_dir, RETURNS)
    return return_risk.publish_scores(
        orders, returns, TEST_YEAR, Target.scratch(spark, "return-risk")
    )
