"""Tests that compare every named query with its reference SQL on sample, edge-case and empty data."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.ml.feature import VectorAssembler

from tests.awkward_data import write_edge_case_data, write_empty_data
from tests.builders import values
from tests.compare import assert_matches_sql, fetch_expected_rows
from tillhouse.dashboards import sql as dashboards_sql
from tillhouse.incremental import sql as incremental_sql
from tillhouse.models import sql as models_sql
from tillhouse.named_queries import AREAS, get_all_queries, get_area_queries
from tillhouse.reports import sql as reports_sql
from tillhouse.warehouse import sql as warehouse_sql
from tillhouse.warehouse.tables import LINE_DIMENSIONS

REFERENCE_SQL = {
    name: getattr(import_module(f"tillhouse.{area}.sql"), name.upper(), None)
    for area in AREAS
    for name in get_area_queries(area)
}
ORDERED_QUERIES = {
    *(name for name in REFERENCE_SQL if name.endswith("_yoy")),
    "kpi_yearly",
    "returns_by_state",
    "profit_dynamics",
    "category_sales_profit",
    "top_product_days",
    "manager_profit",
    "warehouse_yearly_totals",
}
FACT_KEYS = [dimension.key for dimension in LINE_DIMENSIONS]


def make_dimension_check(reference_sql):
    def check(result, data_dir):
        key_column = result.columns[0]
        assert_matches_sql(result.drop(key_column), data_dir, reference_sql)
        surrogate_keys = sorted(values(result, key_column))
        assert surrogate_keys == list(range(1, len(surrogate_keys) + 1))

    return check


def has_fact_rows(result, data_dir):
    assert_matches_sql(result.drop(*FACT_KEYS), data_dir, warehouse_sql.FACT_MEASURES)
    assert all(min(keys) > 0 for keys in values(result, *FACT_KEYS))


def has_counted_fact_rows(result, data_dir):
    has_fact_rows(result.drop("total_rows"), data_dir)
    totals = values(result, "total_rows")
    assert totals == [len(totals)] * len(totals)


def has_close_distinct_counts(result, data_dir):
    exact_counts = {
        row[:3]: row[3:]
        for row in fetch_expected_rows(data_dir, dashboards_sql.EXACT_DISTINCT_COUNTS)
    }
    approx_rows = result.collect()
    assert len(approx_rows) == len(exact_counts) and {
        row[:3] for row in approx_rows
    } == set(exact_counts)
    for row in approx_rows:
        for estimate, exact in zip(row[3:], exact_counts[row[:3]], strict=True):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def has_close_percentiles(result, data_dir):
    sales_by_cohort = defaultdict(list)
    for year, segment, sales in fetch_expected_rows(
        data_dir, f"{reports_sql.CUSTOMER_YEAR_TOTALS} ORDER BY 3"
    ):
        sales_by_cohort[year, segment].append(sales)
    rows = result.collect()
    assert len(rows) == len({row[:3] for row in rows}) == 3 * len(sales_by_cohort)
    for year, segment, percentile, count, sales in rows:
        cohort_sales = sales_by_cohort[year, segment]
        assert count == len(cohort_sales) and sales in cohort_sales
        assert bisect_left(cohort_sales, sales) <= (percentile / 100 + 0.005) * count
        assert bisect_right(cohort_sales, sales) >= (percentile / 100 - 0.005) * count


def has_forecasts(result, data_dir):
    assert_matches_sql(
        result.drop("forecast_sales"), data_dir, models_sql.FORECAST_YEAR_ACTUALS
    )
    assert all(0 <= sales < float("inf") for sales in values(result, "forecast_sales"))


def has_forecast_errors(result, data_dir):
    actuals_sql = f"SELECT category, sum(actual_sales)::DOUBLE AS actual_sales FROM ({models_sql.FORECAST_YEAR_ACTUALS})"
    assert_matches_sql(
        result.select("category", "actual_sales"),
        data_dir,
        f"{actuals_sql} GROUP BY ALL",
    )


def has_risks(result, data_dir):
    assert_matches_sql(
        result.drop("return_risk"), data_dir, models_sql.SCORED_ORDER_OUTCOMES
    )
    assert all(0 <= risk <= 1 for risk in values(result, "return_risk"))


def has_risk_summary(result, data_dir):
    select_clause = (
        "SELECT count(*) AS order_count, avg(returned::INT) AS returned_share"
    )
    summary_df = result.select("order_count", "returned_share")
    assert_matches_sql(
        summary_df,
        data_dir,
        f"{select_clause} FROM ({models_sql.SCORED_ORDER_OUTCOMES})",
    )


# Queries that SQL can only partly verify, because they return surrogate keys, estimates or predictions.
CUSTOM_CHECKS = {
    "geography_dim": make_dimension_check(warehouse_sql.GEOGRAPHY_MEMBERS),
    "shipping_dim": make_dimension_check(warehouse_sql.SHIPPING_MEMBERS),
    "customer_dim": make_dimension_check(warehouse_sql.CUSTOMER_MEMBERS),
    "product_dim": make_dimension_check(warehouse_sql.PRODUCT_MEMBERS),
    "discount_dim": make_dimension_check(warehouse_sql.DISCOUNT_MEMBERS),
    "append_customer_dim": make_dimension_check(
        incremental_sql.EXTENDED_CUSTOMER_MEMBERS
    ),
    "sales_fact": has_fact_rows,
    "inspect_sales_fact": has_counted_fact_rows,
    "approx_distinct_drilldown": has_close_distinct_counts,
    "approx_customer_sales_percentiles": has_close_percentiles,
    "forecast_monthly_sales": has_forecasts,
    "forecast_accuracy": has_forecast_errors,
    "return_risk_scores": has_risks,
    "return_risk_accuracy": has_risk_summary,
}


def check_query(spark, name, data_dir):
    result = get_all_queries()[name](spark, data_dir)
    if REFERENCE_SQL[name]:
        assert_matches_sql(
            result, data_dir, REFERENCE_SQL[name], ordered=name in ORDERED_QUERIES
        )
    else:
        CUSTOM_CHECKS[name](result, data_dir)


@pytest.fixture(scope="module")
def running_checks(request, spark, tmp_path_factory):
    """Run the selected test cases in a thread pool, since one query on small data leaves most cores idle."""
    data_dirs = {
        "awkward": write_edge_case_data(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_data(tmp_path_factory.mktemp("empty")),
    }
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = request.getfixturevalue("sample_data")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    # Warm up MLlib: it registers its picklers on first use, which can silently truncate a collect in another thread.
    VectorAssembler(inputCols=["id"], outputCol="vector").transform(spark.range(1))
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["data"], case["name"]): pool.submit(
            check_query, spark, case["name"], data_dirs[case["data"]]
        )
        for case in cases
        if case["data"] in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_returns_expected_rows(request, running_checks, data, name):
    if data == "sample":
        request.getfixturevalue("sample_data")
    running_checks[data, name].result()
