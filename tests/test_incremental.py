"""Test incremental merges with multiple batches, replayed batches and interrupted runs."""

import pytest

from tests.builders import (
    make_dataframe,
    line,
    orders,
    get_shared_partitions,
    update,
    values,
)
from tillhouse.incremental import current_orders, monthly_summary
from tillhouse.incremental.current_orders import CURRENT_ORDERS
from tillhouse.incremental.monthly_summary import MONTHLY_SUMMARY
from tillhouse.plans.refresh import reload_with_updates
from tillhouse.quality.published import audit_warehouse
from tillhouse.sources.inputs import ORDER_UPDATES, POSTAL_AREAS, RETURNS
from tillhouse.warehouse.dimensions import extend_dimension, replace_dimension
from tillhouse.warehouse.load import load_warehouse
from tillhouse.warehouse.tables import CUSTOMER_DIM, REJECTED_LINES

STAGED_ORDERS = [
    line(1, order_date="2018-01-05"),
    *[line(2, order_date="2018-02-05")] * 2,
    line(3, order_date=None),
    line(4),
]
FIRST_BATCH = [
    *[update(10, "2020-01-02", 2, order_date="2019-05-05", sales=2)] * 2,
    update(11, "2020-01-05", 3, sales=3, customer_id="new"),
    update(12, "2020-01-02", 5, sales=5),
]
SECOND_BATCH = [
    update(13, "2020-01-02", 2, order_date="2019-06-05", sales=22),
    update(14, "2020-01-01", 3, sales=-1),
    update(15, "2020-01-09", 4, sales=None),
    update(16, "2020-01-09", 5, sales=55, product_id="new"),
]


@pytest.fixture(scope="module")
def batches(spark):
    return make_dataframe(spark, ORDER_UPDATES, FIRST_BATCH), make_dataframe(
        spark, ORDER_UPDATES, SECOND_BATCH
    )


@pytest.mark.parametrize("delivery_order", [(0, 1, 0), (1, 0, 1)])
def test_upserts_are_idempotent_and_order_independent(
    spark, target, batches, delivery_order
):
    current_orders.initialize_orders(orders(spark, *STAGED_ORDERS), target)
    for batch_index in delivery_order:
        current_orders.upsert(batches[batch_index], target)
    assert sorted(
        values(target.current().read(CURRENT_ORDERS), "row_id", "sales", "origin")
    ) == [
        (1, 100, "kept"),
        (2, 22, "updated"),
        (3, 3, "updated"),
        (4, None, "updated"),
        (5, 55, "inserted"),
    ]


def test_single_row_update_rewrites_one_bucket_of_its_month(spark, target):
    before = current_orders.initialize_orders(
        orders(spark, *map(line, range(80))), target, buckets=5
    )
    after = current_orders.upsert(
        make_dataframe(spark, ORDER_UPDATES, [update(1, "2020-01-01", 7, sales=1)]),
        target,
    )
    assert len(get_shared_partitions(CURRENT_ORDERS, before, after)) == 4
    assert sorted(values(after.read(CURRENT_ORDERS), "sales")) == [1] + [100] * 79


def test_interrupted_upsert_leaves_table_unchanged(
    spark, target, batches, stopping_after
):
    current_orders.initialize_orders(orders(spark, *STAGED_ORDERS), target)
    with stopping_after(CURRENT_ORDERS.name):
        current_orders.upsert(batches[0], target)
    assert values(target.current().read(CURRENT_ORDERS), "origin") == ["kept"] * 5
    after_retry = current_orders.upsert(batches[0], target)
    assert sorted(values(after_retry.read(CURRENT_ORDERS), "sales")) == [
        2,
        3,
        5,
        100,
        100,
    ]


def test_extend_dimension_keeps_surrogate_keys_stable_and_unique(
    spark, target, stopping_after
):
    def extend_customer_dim():
        with target.draft() as draft:
            lines = [
                line(1, customer_id=customer_id) for customer_id in [*"bcdd", None]
            ]
            extend_dimension(draft, CUSTOMER_DIM, orders(spark, *lines))

    with target.draft() as initial:
        replace_dimension(
            initial,
            CUSTOMER_DIM,
            orders(spark, line(1, customer_id="a"), line(2, customer_id="b")),
        )
    with stopping_after(CUSTOMER_DIM.name):
        extend_customer_dim()
    extend_customer_dim()
    extend_customer_dim()
    key_pairs = sorted(
        values(target.current().read(CUSTOMER_DIM), "cust_id", "customer_id")
    )
    assert key_pairs[:2] == sorted(
        values(initial.read(CUSTOMER_DIM), "cust_id", "customer_id")
    )
    assert key_pairs[2:] in ([(3, "c"), (4, "d")], [(3, "d"), (4, "c")])


def test_summary_refresh_handles_order_line_moving_between_months(
    spark, target, batches, stopping_after
):
    staged_df = orders(spark, *STAGED_ORDERS)
    initial = monthly_summary.build(staged_df, target)
    with stopping_after(MONTHLY_SUMMARY.name):
        monthly_summary.refresh(staged_df, batches[0], target)
    for batch in (*batches, batches[0]):
        refreshed = monthly_summary.refresh(staged_df, batch, target)
    assert sorted(
        values(
            refreshed.read(MONTHLY_SUMMARY),
            "year_month",
            "sales",
            "order_count",
            "refreshed",
        )
    ) == [
        ("2018-01", 100, 1, False),
        ("2019-03", 58, 3, True),
        ("2019-06", 22, 1, True),
    ]
    assert get_shared_partitions(MONTHLY_SUMMARY, initial, refreshed) == {"2018-01"}


def test_summary_refresh_applies_correction_to_mistyped_year(spark, target):
    staged_df = orders(spark, line(1, order_date="0219-03-07"))
    monthly_summary.build(staged_df, target)
    refreshed = monthly_summary.refresh(
        staged_df,
        make_dataframe(spark, ORDER_UPDATES, [update(1, "2020-01-01", 1)]),
        target,
    )
    assert values(refreshed.read(MONTHLY_SUMMARY), "year_month") == ["2019-03"]
