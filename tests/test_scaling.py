"""Tests for the query plan properties that let jobs scale to large or skewed data."""

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, xxhash64

from tests.builders import line, staging, values
from tests.compare import assert_matches_sql
from tillhouse.named_queries import get_all_queries, get_area_queries
from tillhouse.operators.lookups import (
    skew_safe_join,
    skew_safe_semi_join,
    with_total_count,
)
from tillhouse.operators.numbering import with_dense_key, with_position
from tillhouse.plans.sql import FULL_REFRESH_WAREHOUSE
from tillhouse.sources.scratch import materialize
from tillhouse.staging.enrich import returned_orders
from tillhouse.warehouse.dimensions import replace_dimension
from tillhouse.warehouse.fact import validate_lines
from tillhouse.warehouse.tables import LINE_DIMENSIONS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# AQE skewed-partition thresholds, scaled down for the test data.
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def lopsided(spark, settings):
    settings(LOW_SKEW_THRESHOLD_CONF)
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


@pytest.fixture
def plans_of(spark, sample_data, settings):
    """Return a function that runs a query with auto-broadcast disabled and captures its result and write plans."""
    settings({**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "5000"})

    def capture_plans(name):
        write_plans = []
        original_init = DataFrameWriter.__init__

        def spy_init(writer, df):
            write_plans.append(plan(df))
            original_init(writer, df)

        with patch.object(DataFrameWriter, "__init__", spy_init):
            return [plan(get_all_queries()[name](spark, sample_data)), *write_plans]

    return capture_plans


def test_skew_safe_join_splits_hot_key_when_joined_to_own_aggregate(lopsided):
    counts_df = lopsided.groupBy("key").count()
    assert "skew=true" not in get_final_plan(lopsided.join(counts_df, "key", "left"))
    assert "skew=true" in get_final_plan(skew_safe_join(lopsided, counts_df, "key"))


def test_skew_safe_semi_join_splits_hot_key_despite_downstream_aggregation(
    spark, lopsided
):
    keys_df = spark.range(100).toDF("key")
    assert "skew=true" not in get_final_plan(
        lopsided.join(keys_df, "key", "left_semi").distinct()
    )
    assert "skew=true" in get_final_plan(
        skew_safe_semi_join(lopsided, keys_df).distinct()
    )


def test_fact_load_splits_hot_customer_product_and_order_keys(spark, target, lopsided):
    template_df, returns_df, people_df = staging(spark, [line(0)], [("Yes", "0")])
    id_columns = dict.fromkeys(
        ["order_id", "customer_id", "product_id"], col("key").cast("string")
    )
    constants = {
        column: lit(value) for column, value in template_df.first().asDict().items()
    }
    lines_df = lopsided.withColumns(
        {**constants, **id_columns, "row_id": xxhash64("payload")}
    )
    lines_df = materialize(lines_df.to(template_df.schema), "lopsided-lines")
    with target.draft() as draft:
        for dimension in LINE_DIMENSIONS:
            replace_dimension(draft, dimension, lines_df, people_df)
    facts_df = validate_lines(lines_df, people_df).facts(
        returned_orders(returns_df), draft
    )
    assert {"customer_id", "product_id", "order_id"} <= set(
        re.findall(r"skew=true\) \[(\w+)", get_final_plan(facts_df))
    )
    assert (facts_df.count(), facts_df.where("status_id = 1").count()) == (
        30_000,
        10_000,
    )


def test_row_numbering_is_deterministic_after_shuffle_output_loss(spark, lopsided):
    for numbered_df in (
        with_dense_key(lopsided, "number"),
        with_position(lopsided, ["key"], ["payload"], "number"),
    ):
        expected = sorted(numbered_df.collect())
        # Simulate executor loss by unregistering its map outputs. A local session has only one executor.
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(numbered_df.collect()) == expected


def test_total_count_does_not_shuffle_input_rows(spark):
    plan_text = plan(with_total_count(spark.range(100)))
    assert (
        "Window" not in plan_text
        and "Join" not in plan_text
        and "Exchange" not in plan_text.partition("Subquery")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            name
            for area in ("reports", "dashboards", "quality")
            for name in get_area_queries(area)
        ),
        *("upsert_staging_orders", "refresh_monthly_summary"),
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unbounded_broadcast(plans_of, name):
    # Broadcasting the slice offsets is allowed: it is the only table whose size is bounded in advance.
    forbidden_pattern = r"Cartesian|BroadcastNestedLoop|BroadcastHashJoin (?!.*_slice)|EvalPython|InPandas|InArrow"
    assert not re.search(forbidden_pattern, "\n".join(plans_of(name)))


def test_warehouse_load_reads_staging_five_times_and_joins_on_row_id_once(plans_of):
    plans = plans_of("build_warehouse")
    staging_plans = [
        plan_text for plan_text in plans if "stg_orders.parquet" in plan_text
    ]
    assert len(staging_plans) == 5 and "".join(staging_plans).count("Join [row_id") == 1
    (fact_plan,) = (
        plan_text for plan_text in plans if "Join [customer_id" in plan_text
    )
    assert "Join [row_id" not in fact_plan


def test_full_refresh_matches_sql_when_flagged_lines_are_materialized(
    spark, sample_data, settings
):
    settings(NO_BROADCAST_CONF)
    assert_matches_sql(
        get_all_queries()["full_refresh_warehouse"](spark, sample_data),
        sample_data,
        FULL_REFRESH_WAREHOUSE,
    )


def test_staging_load_parses_landing_data_once(plans_of):
    plan_text = "\n".join(plans_of("load_staging"))
    scans = re.findall(r"landing_lines.parquet.*ReadSchema: (.*)", plan_text)
    assert sum("line_text" in columns for columns in scans) == 1
    assert plan_text.count("regexp_extract_all(") == 1


def test_duplicate_lines_are_scanned_and_shuffled_once(spark):
    lines_df, _, people_df = staging(
        spark, [line(1), line(1), line(2), line(2, quantity=77), line(3)], []
    )
    plans = {}

    def spy_materialize(df, purpose, **options):
        plans[purpose] = get_final_plan(df)
        return materialize(df, purpose, **options)

    with patch("tillhouse.warehouse.fact.materialize", spy_materialize):
        validated = validate_lines(materialize(lines_df, "lines"), people_df)
    assert "ReusedExchange" in plans["repeated-lines"]
    assert [(row.row_id, row.reason) for row in validated.rejected().collect()] == [
        (2, "duplicate_key")
    ] * 2


def test_validation_avoids_full_materialization_when_duplicate_ids_exceed_broadcast_threshold(
    spark, settings
):
    # Synthetic lines: every fourth has an exact duplicate, some have a conflicting quantity, two have a null row_id.
    template_df, _, people_df = staging(spark, [line(0)], [])
    constants = {
        column: lit(value) for column, value in template_df.first().asDict().items()
    }
    base_df = (
        spark.range(20_000)
        .withColumns({**constants, "row_id": col("id")})
        .to(template_df.schema)
    )
    conflicting_df = base_df.where("row_id % 50 = 0").withColumn("quantity", lit(77))
    null_id_df = base_df.where("row_id < 2").withColumn("row_id", lit(None))
    lines_df = materialize(
        base_df.union(base_df.where("row_id % 4 = 0"))
        .union(conflicting_df)
        .union(null_id_df),
        "lines",
    )
    expected = Counter(values(validate_lines(lines_df, people_df).candidates))
    materialized = []

    def spy_materialize(df, purpose, **options):
        materialized.append(materialize(df, purpose, **options))
        return materialized[-1]

    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    with patch("tillhouse.warehouse.fact.materialize", spy_materialize):
        assert (
            Counter(values(validate_lines(lines_df, people_df).candidates)) == expected
        )
    num_versions = (
        lines_df.where("row_id % 4 = 0 OR row_id % 50 = 0").distinct().count()
    )
    assert (
        num_versions
        <= sum(df.count() for df in materialized if "profit" in df.columns)
        < num_versions * 1.01
    )


def test_drilldown_shuffles_ids_once_without_sorting(plans_of):
    (plan_text,) = plans_of("date_drilldown")
    assert len(re.findall("Exchange .*_value", plan_text)) == 1 and not re.search(
        "Sort|Window", plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "category_sales_profit",
        "top_product_days",
        "slice_sales",
        "month_scorecard",
        "cross_filter_charts",
    ],
)
def test_date_filters_are_pushed_down(spark, sample_data, settings, name):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date",
        plan(get_all_queries()[name](spark, sample_data)),
    )


def test_report_scan_prunes_unused_columns(spark, sample_data):
    plan_text = plan(get_all_queries()["profit_monthly_yoy"](spark, sample_data))
    assert re.findall("ReadSchema: (.*)", plan_text) == [
        "struct<order_date:date,profit:decimal(18,4)>"
    ]


def test_yearly_ranking_applies_window_group_limit_before_shuffle(spark, sample_data):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(get_all_queries()["top_products_yearly"](spark, sample_data)),
    )
