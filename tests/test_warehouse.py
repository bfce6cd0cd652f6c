"""Tests for the warehouse load and extract, using a small dataset with hand-computed expected results."""

import csv
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tests.builders import line, staging, values
from tests.compare import sort_rows
from tillhouse.operators.constraints import CheckFailed
from tillhouse.quality.reconcile import summarize_unvalidated_load
from tillhouse.sources.release import DraftRelease
from tillhouse.sources.target import Target
from tillhouse.warehouse import fact, tables, totals
from tillhouse.warehouse.load import GEOGRAPHY_GAPS, OVERSIZED_VALUES, load_warehouse

ORDER_LINES = [
    line(
        1,
        order_date="2016-01-03",
        city="Burlington",
        state="Vermont",
        postal_code=None,
        profit="-2.25",
    ),
    *[line(2, product_name=' 12" \\ lamp,\r\n😀\\', customer_name="")] * 3,
    line(3, segment="Enterprise", sales="100000"),
    line(4, order_date="1970-01-01"),
    *[line(5, quantity=2)] * 2,
    line(5, quantity=None),
    line(6, city="Burlington", state="Iowa", postal_code=None),
    line(7, region="Frontier"),
    line(8, region="Islands"),
    line(None),
]
RETURNS = [("Yes", "o1"), ("Yes", "o1"), ("No", "o1"), ("yes", "o2"), ("Yes", None)]
PEOPLE = [
    ("Cora", "Coast"),
    ("Cora", "Coast"),
    (None, "Frontier"),
    ("Ines", "Islands"),
    ("Ivo", "Islands"),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    target = Target(spark, str(tmp_path_factory.mktemp("warehouse")), namespace="dw")
    return load_warehouse(staging(spark, ORDER_LINES, RETURNS, PEOPLE), target)


def test_loads_one_fact_row_per_valid_line(warehouse):
    fact_rows = values(
        warehouse.read(tables.SALES_FACT), "row_id", "order_date_id", "status_id"
    )
    assert sorted(fact_rows) == [
        (1, 20160103, 1),
        (2, 20190307, 2),
        (3, 20190307, 2),
        (4, 19700101, 2),
    ]


def test_invalid_lines_are_quarantined_with_first_rejection_reason(warehouse):
    assert sort_rows(
        warehouse.read(tables.REJECTED_LINES).select("row_id", "reason", "copies")
    ) == [
        (5, "duplicate_key", 1),
        (5, "duplicate_key", 2),
        (6, "null_value", 1),
        (7, "no_manager", 1),
        (8, "several_managers", 1),
        (None, "null_value", 1),
    ]


def test_reports_geography_gaps_before_repair_and_oversized_values(warehouse):
    assert sorted(values(warehouse.read(GEOGRAPHY_GAPS), "state")) == [
        "Iowa",
        "Vermont",
    ]
    assert values(warehouse.read(OVERSIZED_VALUES)) == [("sales", 100000, 1, 100000)]


def with_modified_facts(warehouse, transform):
    """Simulate a later warehouse release with `transform` applied to the fact table."""
    draft = DraftRelease(warehouse.spark, warehouse.root, warehouse.number)
    draft.replace(tables.SALES_FACT, transform(warehouse.read(tables.SALES_FACT)))
    draft.number += 1
    return draft


def test_star_schema_is_queryable_with_sql(spark, warehouse):
    joined_df = spark.sql(
        "SELECT postal_code FROM dw.sales_fact JOIN dw.geography_dim USING (geo_id) WHERE row_id = 1"
    )
    assert values(joined_df, "postal_code") == ["05401"]


def test_reads_each_table_with_row_count(warehouse):
    row_counts = [
        totals.read_table_with_row_count(warehouse, table.name).first().total_rows
        for table in tables.STAR_TABLES
    ]
    assert row_counts == [10_959, 2, 1, 1, 4, 2, 3, 4]
    sorted_df = totals.read_table_with_row_count(
        warehouse, tables.GEOGRAPHY_DIM.name, order_by=["manager_name"]
    )
    assert values(sorted_df, "manager_name") == ["Cora", "Cora", "Ines", "Ivo"]


def test_yearly_totals_use_iso_years_within_calendar_range(warehouse):
    assert values(totals.yearly_totals(warehouse)) == [
        (2015, -2.3, 100),
        (2019, 20, 100100),
    ]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        (lambda df: df.filter("row_id > 1"), "found 1, expected 2"),
        (lambda df: df.withColumn("cust_id", lit(99)), "missing_keys=1"),
    ],
)
def test_invalid_fact_table_is_not_published(spark, target, fault, message):
    original_facts = fact.ScreenedLines.facts
    fault_patch = patch.object(
        fact.ScreenedLines, "facts", lambda *args: fault(original_facts(*args))
    )
    with fault_patch, pytest.raises(CheckFailed, match=message):
        load_warehouse(staging(spark, [line(1), line(2)]), target)
    assert not target.current().tables


def test_detects_dropped_and_duplicated_lines_when_row_counts_match(spark):
    summary_df = summarize_unvalidated_load(
        *staging(
            spark, [line(1), line(2, ship_mode=None)], [("Yes", "o1"), ("No", "o1")]
        )
    )
    assert values(summary_df) == [(2, 2, 1, 1, False)]
