"""Tests for the shuffle volume of the large jobs, measured from executed plan metrics."""

import re
from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.builders import line, staging, values
from tillhouse.dashboards import selection_pages
from tillhouse.named_queries import get_all_queries
from tillhouse.operators import lookups, slices
from tillhouse.operators.constraints import repeated_keys
from tillhouse.operators.slices import Slices
from tillhouse.quality import published
from tillhouse.sources.scratch import materialize
from tillhouse.sources.target import Target
from tillhouse.staging.enrich import returned_orders
from tillhouse.staging.load import Staging
from tillhouse.warehouse import fact
from tillhouse.warehouse.load import load_warehouse, build_temp_star_schema
from tillhouse.warehouse.tables import GEOGRAPHY_DIM, RETURNED_STATUS, SALES_FACT

NUM_LINES = 6000
# Locations, ship modes and discounts fit under this threshold; products, customers and returns exceed it.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "24k"}


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and return the total rows written by shuffles whose output includes `column`."""

    def count_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_subtree(node.plan())
        shuffles_column = name == "Exchange" and re.search(
            rf"\b{column}#", node.output().toString()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffled_by_writes(column: str):
    """Yield a list that collects the `count_shuffled_rows` result for each DataFrame written inside the block."""
    shuffled_counts = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        shuffled_counts.append(count_shuffled_rows(df, column))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", spy_init):
        yield shuffled_counts


@pytest.fixture(scope="module")
def staged(spark):
    """Build synthetic staging data over several months. A third of the lines share one order, customer and product."""
    template = staging(spark, [line(0)])
    constants = {
        column: lit(value) for column, value in template.orders.first().asDict().items()
    }
    id_columns = dict.fromkeys(
        ["order_id", "customer_id", "product_id"],
        F.expr("md5(string(if(id % 3 = 0, 0, id)))"),
    )
    overrides = {
        "row_id": col("id"),
        "order_date": F.expr("DATE '2019-01-01' + int(id div 50)"),
        "product_name": F.expr("concat('Lamp ', id % 2)"),
    }
    lines_df = (
        spark.range(NUM_LINES)
        .withColumns({**constants, **id_columns, **overrides})
        .to(template.orders.schema)
    )
    lines_df = materialize(lines_df, "lines")
    returns_df = lines_df.filter("row_id % 2 = 0").selectExpr(
        "'Yes' AS returned", "order_id"
    )
    return template._replace(orders=lines_df, returns=returns_df)


@pytest.fixture(scope="module")
def warehouse(spark, staged):
    return load_warehouse(staged, Target.scratch(spark, "warehouse"))


@pytest.fixture(scope="module")
def mixed(staged):
    """Build staging data with every combination of 60 locations, 10 ship modes and 10 discounts, in two partitions."""
    overrides = {
        "postal_code": "string(row_id div 100)",
        "ship_mode": "string(row_id div 10 % 10)",
    }
    lines_df = staged.orders.coalesce(2).withColumns(
        {column: F.expr(expr) for column, expr in overrides.items()}
    )
    return staged._replace(
        orders=lines_df.withColumn(
            "discount", F.expr("cast(row_id % 10 / 10 AS decimal(9,4))")
        )
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sliced_join_matches_plain_join_and_distributes_hot_key(
    spark, monkeypatch, how
):
    monkeypatch.setattr(slices, "SLICE_ROWS", 450)
    lines_df = spark.range(30_000).selectExpr(
        "id AS row_id",
        "int(if(id < 900, id div 9, 0)) AS month",
        "if(id % 2 = 0, 1, nullif(id % 51, 3)) AS key",
    )
    lookup_df = spark.range(60).selectExpr("nullif(id % 40, 3) AS key", "id AS value")
    month_slices = Slices.of(lines_df, "month")
    joined = (
        month_slices.join(lines_df, [(lookup_df, ["key"])], how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in joined) == Counter(
        map(tuple, lines_df.join(lookup_df, "key", how).collect())
    )
    assert (
        month_slices.count > slices.WORD_BITS
        and max(Counter(row.task for row in joined).values()) < len(joined) / 20
    )


def test_load_shuffles_lines_once(staged, warehouse, settings):
    settings(LOW_BROADCAST_THRESHOLD_CONF)
    validated = fact.validate_lines(staged.orders, staged.people)
    returned_df = returned_orders(staged.returns)
    assert (
        count_shuffled_rows(
            validated.in_slices().facts(returned_df, warehouse), "profit"
        )
        == NUM_LINES
    )
    assert sorted(values(warehouse.read(SALES_FACT))) == sorted(
        values(validated.facts(returned_df, warehouse))
    )


@pytest.mark.parametrize("text", ["customer_id", "product_id"])
def test_load_resolves_surrogate_keys_without_shuffling_natural_keys(
    staged, warehouse, settings, text
):
    settings(LOW_BROADCAST_THRESHOLD_CONF)
    validated = fact.validate_lines(staged.orders, staged.people).in_slices()
    assert (
        count_shuffled_rows(
            validated.facts(returned_orders(staged.returns), warehouse), text
        )
        == 0
    )


def test_surrogate_key_lookup_handles_hash_collisions(staged, warehouse):
    with patch.object(fact, "_variant", lambda columns: lit(0)):
        facts_df = (
            fact.validate_lines(staged.orders, staged.people)
            .in_slices()
            .facts(returned_orders(staged.returns), warehouse)
        )
    assert sorted(values(facts_df)) == sorted(values(warehouse.read(SALES_FACT)))


def test_load_skips_lookup_for_non_returned_orders(staged, warehouse, settings):
    settings(LOW_BROADCAST_THRESHOLD_CONF)
    returned_df = returned_orders(
        staged.orders.filter("row_id % 30 = 1").selectExpr(
            "'Yes' AS returned", "order_id"
        )
    )
    facts_df = (
        fact.validate_lines(staged.orders, staged.people)
        .in_slices()
        .facts(returned_df, warehouse)
    )
    assert count_shuffled_rows(facts_df, "order_id") < NUM_LINES * 1.2
    assert sorted(
        values(facts_df.filter(col("status_id") == RETURNED_STATUS), "row_id")
    ) == list(range(1, NUM_LINES, 30))


def test_load_shuffles_lines_once_when_geography_exceeds_broadcast_threshold(
    staged, target, settings
):
    settings(LOW_BROADCAST_THRESHOLD_CONF)
    lines_df = staged.orders.withColumn("city", F.expr("md5(string(row_id div 2))"))
    loaded = load_warehouse(staged._replace(orders=lines_df), target)
    facts_df = (
        fact.validate_lines(lines_df, staged.people)
        .in_slices()
        .facts(returned_orders(staged.returns), loaded)
    )
    assert count_shuffled_rows(facts_df, "profit") == NUM_LINES
    joined_df = loaded.read(SALES_FACT).join(
        loaded.read(GEOGRAPHY_DIM), GEOGRAPHY_DIM.key
    )
    assert sorted(values(joined_df, "row_id", "city")) == sorted(
        values(lines_df, "row_id", "city")
    )


def test_star_schema_build_does_not_shuffle_dimension_cross_product(spark, mixed):
    with patch.object(Staging, "read", return_value=mixed), shuffled_by_writes(
        "postal_code"
    ) as shuffled_counts:
        star_schema = build_temp_star_schema(spark, "mixed")
    assert sum(shuffled_counts) < NUM_LINES / 10
    row_counts = dict(
        values(
            star_schema.row_counts(
                ["geography_dim", "shipping_dim", "discount_dim", "sales_fact"]
            )
        )
    )
    assert row_counts == {
        "geography_dim": 60,
        "shipping_dim": 10,
        "discount_dim": 10,
        "sales_fact": NUM_LINES,
    }


@pytest.mark.parametrize(
    "name", ["reconcile_yearly_totals", "sales_fact", "build_warehouse"]
)
def test_end_to_end_query_shuffles_orders_and_locations_about_once(
    spark, mixed, tmp_path, name
):
    sparse_returns_df = mixed.orders.filter("row_id % 30 = 1").selectExpr(
        "'Yes' AS returned", "order_id"
    )
    for table, df in {
        "stg_orders": mixed.orders,
        "stg_returns": sparse_returns_df,
        "stg_people": mixed.people,
    }.items():
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    with shuffled_by_writes("(order_id|postal_code)") as shuffled_counts:
        assert not get_all_queries()[name](spark, str(tmp_path)).isEmpty()
    assert NUM_LINES <= sum(shuffled_counts) < NUM_LINES * 1.5


def test_reconciliation_detects_duplicates_without_shuffling_one_row_per_id(
    spark, staged, tmp_path
):
    lines_df = staged.orders.union(staged.orders.filter("row_id % 1000 = 7"))
    for table, df in {
        "stg_orders": lines_df,
        "stg_returns": staged.returns,
        "stg_people": staged.people,
    }.items():
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    with shuffled_by_writes("(row_id|first)") as shuffled_counts:
        totals_df = get_all_queries()["reconcile_yearly_totals"](spark, str(tmp_path))
    assert NUM_LINES <= sum(shuffled_counts) < NUM_LINES * 1.2
    amount = staged.orders.first().sales
    assert values(totals_df.filter("metric = 'sales'"), "covered_total", "dropped") == [
        (NUM_LINES * amount, 6 * amount)
    ]


@pytest.mark.parametrize(
    ("kind", "bits"), [("tinyint", 7), ("int", 31), ("bigint", 63), ("string", 63)]
)
def test_duplicate_detection_is_exact_for_boundary_null_and_hot_keys(spark, kind, bits):
    key_counts = {
        -(2**bits): 2,
        -9: 1,
        -8: 3,
        -1: 2,
        0: 1,
        7: 300,
        8: 1,
        9: 4,
        2**bits - 2: 1,
        2**bits - 1: 2,
        None: 2,
    }
    keys_df = spark.createDataFrame(
        [(key,) for key in Counter(key_counts).elements()], "key bigint"
    )
    keys_df = keys_df.select(col("key").cast(kind))
    duplicates_df = repeated_keys(keys_df, "key")
    assert duplicates_df.dtypes == keys_df.dtypes
    assert Counter(values(duplicates_df, "key")) == Counter(
        values(keys_df.groupBy("key").count().filter("count > 1"), "key")
    )


def test_load_profiles_input_without_shuffling_dimension_cross_product(mixed, target):
    lines_df = mixed.orders.withColumn(
        "segment", F.expr("if(row_id < 3, repeat('x', 31), segment)")
    )
    with shuffled_by_writes("postal_code") as shuffled_counts:
        loaded = load_warehouse(mixed._replace(orders=lines_df), target)
    assert sum(shuffled_counts) < NUM_LINES / 10
    assert sorted(values(loaded.read("oversized_values"))) == [
        ("customer_id", 8, NUM_LINES, 32),
        ("segment", 30, 3, 31),
    ]
    assert (
        loaded.notes["line_counts"]["staged"] == NUM_LINES
        and loaded.read("geography_gaps").isEmpty()
    )


def test_audit_shuffles_source_lines_once(staged, warehouse, target, settings):
    settings(LOW_BROADCAST_THRESHOLD_CONF)
    shuffled_counts = []
    original_faulty_facts = published.faulty_facts

    def spy_faulty_facts(stored_df, expected_df):
        shuffled_counts.append(count_shuffled_rows(expected_df, "profit"))
        return original_faulty_facts(stored_df, expected_df)

    with patch.object(published, "faulty_facts", spy_faulty_facts):
        published.audit_warehouse(warehouse, staged, None, target)
    assert shuffled_counts == [NUM_LINES]


@pytest.mark.parametrize(
    ("words", "most_stored"),
    [(lookups.SIEVE_WORDS, NUM_LINES // 8), (1, NUM_LINES + 2)],
)
def test_large_upsert_avoids_materializing_unchanged_lines(
    staged, settings, monkeypatch, words, most_stored
):
    monkeypatch.setattr(lookups, "SIEVE_WORDS", words)
    duplicate_df = staged.orders.filter("row_id = 1")
    lines_df = staged.orders.union(duplicate_df).union(
        duplicate_df.withColumn("row_id", lit(None))
    )
    changes_df = staged.orders.filter("row_id % 10 = 0").withColumn("quantity", lit(77))
    expected = Counter(values(fact.flag_duplicate_row_ids(lines_df, changes_df)))
    materialized = {}

    def spy_materialize(df, purpose, **options):
        materialized[purpose] = materialize(df, purpose, **options)
        return materialized[purpose]

    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    with patch.object(fact, "materialize", spy_materialize):
        assert (
            Counter(values(fact.flag_duplicate_row_ids(lines_df, changes_df)))
            == expected
        )
    assert materialized["marked-lines"].count() <= most_stored


def test_pages_count_orders_without_shuffling_one_row_per_chart(
    spark, staged, monkeypatch
):
    monkeypatch.setattr(selection_pages, "TASK_LINES", NUM_LINES // 6)
    view_df = selection_pages.create_ad_hoc_view(spark, {}, None, None)
    members_df = selection_pages.chart_members(
        staged.orders, view_df, selection_pages.Page().charts
    )
    assert count_shuffled_rows(members_df, "order_id") < NUM_LINES
    order_counts = {row.member: row.order_count for row in members_df.collect()}
    assert (order_counts["Coast"], order_counts["Lamp 0"], order_counts["Lamp 1"]) == (
        4001,
        2001,
        2001,
    )
