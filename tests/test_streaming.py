"""Tests that streaming results match batch results despite out-of-order input and restarts."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import write_edge_case_data
from tests.builders import (
    add_parquet_file,
    csv_line,
    make_landing_rows,
    line,
    get_shared_partitions,
    update,
    values,
)
from tests.compare import assert_matches_sql
from tillhouse.cli import STREAMS
from tillhouse.sources.inputs import (
    LANDING_LINES,
    ORDER_UPDATES,
    ORDERS,
    RETURNS,
    stream_input,
)
from tillhouse.sources.release import DraftRelease
from tillhouse.streaming import sql
from tillhouse.streaming.order_files import FILE_TOTALS, start_loading
from tillhouse.streaming.order_updates import start_upserts
from tillhouse.streaming.returned_lines import RETURNED_LINES, start_matching
from tillhouse.streaming.sink import get_or_persist_setting, publish_batches

STREAM_OUTPUTS = {
    "order-files": ("order_file_totals", sql.STREAM_LOAD_ORDER_FILES),
    "order-upserts": ("current_orders", sql.STREAM_ORDER_UPSERTS),
    "hourly-activity": ("hourly_update_activity", sql.STREAM_HOURLY_UPDATE_ACTIVITY),
    "monthly-kpis": ("monthly_kpis", sql.STREAM_MONTHLY_KPIS),
    "returned-lines": ("returned_lines", sql.STREAM_RETURNED_LINES),
}


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("whole"))


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result_after_restarts_and_replays(
    spark, target, tmp_path, whole, stopping_after, job
):
    start_stream, input_tables = STREAMS[job]
    table_name, reference_sql = STREAM_OUTPUTS[job]
    original_publish = DraftRelease.publish

    def write_batch(batch_index):
        for table in input_tables:
            rows = pq.read_table(Path(whole) / f"{table.name}.parquet").to_pylist()
            Random(5).shuffle(rows)
            add_parquet_file(tmp_path, table, rows[batch_index::3])

    def run_stream():
        start_stream(
            *(stream_input(spark, str(tmp_path), table, 1) for table in input_tables),
            target,
        ).awaitTermination()

    def publish_then_fail(draft):
        original_publish(draft)
        raise InterruptedError("stopped before Spark recorded the batch")

    write_batch(0)
    with patch.object(DraftRelease, "publish", publish_then_fail), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        run_stream()
    write_batch(1)
    with stopping_after(table_name):
        run_stream()
    write_batch(2)
    run_stream()

    assert target.current().number == 3
    result_df = (
        target.current()
        .read(table_name)
        .drop("changed_at", "origin", "part_id", "bucket")
    )
    assert_matches_sql(result_df, whole, reference_sql)


def test_stream_rejects_target_written_with_different_checkpoint(
    spark, target, tmp_path
):
    add_parquet_file(tmp_path, ORDER_UPDATES, [update(1, "2020-01-01", 1)])
    with target.draft() as draft:
        draft.notes["order_upserts"] = {"query": "an earlier query", "batch": 0}
    with pytest.raises(
        StreamingQueryException, match="checkpoint of order_upserts was lost"
    ):
        start_upserts(
            stream_input(spark, str(tmp_path), ORDER_UPDATES), target
        ).awaitTermination()


def test_repeated_appends_are_compacted(spark, target, tmp_path):
    for order_id in range(50):
        add_parquet_file(tmp_path, RETURNS, [("Yes", str(order_id))])
    stream_df = stream_input(spark, str(tmp_path), RETURNS, 1)
    publish_batches(
        stream_df,
        target,
        "copy",
        lambda draft, batch_df: draft.append(RETURNS, batch_df),
    ).awaitTermination()
    assert len(target.current().folders[RETURNS.name]) == 6 + 2
    assert sorted(map(int, values(target.current().read(RETURNS), "order_id"))) == list(
        range(50)
    )


def test_new_file_does_not_rewrite_other_file_totals(spark, target, tmp_path):
    releases = []
    for name in ("orders_1.csv", "orders_2.csv"):
        add_parquet_file(
            tmp_path,
            LANDING_LINES,
            make_landing_rows([csv_line(line(1))], file_name=name),
        )
        start_loading(
            stream_input(spark, str(tmp_path), LANDING_LINES), target
        ).awaitTermination()
        releases.append(target.current())
    assert len(get_shared_partitions(FILE_TOTALS, *releases)) == 1


def test_salt_count_is_persisted_and_immutable(spark, target, tmp_path):
    add_parquet_file(
        tmp_path, ORDERS, [line(row_id, order_id="o1") for row_id in range(9)]
    )
    add_parquet_file(tmp_path, RETURNS, [("Yes", "o1")])
    streams = [stream_input(spark, str(tmp_path), table) for table in (ORDERS, RETURNS)]
    start_matching(*streams, target, salts=3).awaitTermination()
    assert target.current().read(RETURNED_LINES).count() == 9
    assert get_or_persist_setting(target, "returned_lines_salts", None, usual=99) == 3
    with pytest.raises(ValueError, match="cannot change"):
        start_matching(*streams, target, salts=4)


def test_returns_are_matched_without_stateful_operators(spark, target, tmp_path):
    batches = [
        ([line(1, state=None), line(2), line(4)], [("Yes", "o1"), ("Yes", "o3")]),
        (
            [line(1, state=None), line(3), line(3)],
            [("Yes", "o1"), ("Yes", "o2"), ("No", "o4")],
        ),
    ]
    for order_rows, return_rows in batches:
        add_parquet_file(tmp_path, ORDERS, order_rows)
        add_parquet_file(tmp_path, RETURNS, return_rows)
        query = start_matching(
            *(stream_input(spark, str(tmp_path), table) for table in (ORDERS, RETURNS)),
            target,
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert sorted(values(target.current().read(RETURNED_LINES), "row_id")) == [1, 2, 3]
