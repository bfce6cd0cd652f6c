"""Tests for parsing and loading delivered files. The malformed lines are synthetic."""

import gzip
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.builders import (
    csv_line,
    make_dataframe,
    make_landing_rows,
    line,
    orders,
    values,
)
from tests.compare import sort_rows
from tillhouse.operators.constraints import CheckFailed
from tillhouse.sources.csv_files import land_files
from tillhouse.sources.inputs import LANDING_LINES, ORDERS
from tillhouse.staging.load import FILE_LEDGER, MALFORMED_LINES, Staging, load_delivery
from tillhouse.staging.parse import malformed_lines, parse_lines, valid_records

HEADER = ",".join(ORDERS.columns)


def reference_parse_fields(text):
    """Parse a CSV line character by character. Return None if the quoting is invalid."""
    fields, field, state = [], "", "start"
    for character in text + ",":
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, state)
            )
        elif character == ",":
            fields.append(field or None)
            field, state = "", "start"
        elif character == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            field, state = field + character, "plain"
    return fields if state == "start" else None


@hypothesis_settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_parser_matches_reference_implementation(spark, random):
    raw_lines = [
        "".join(random.choices('a,,"""\\ \n😀', k=random.randint(1, 8)))
        for _ in range(1500)
    ]
    parsed_df = parse_lines(
        make_dataframe(spark, LANDING_LINES, make_landing_rows(raw_lines, "people"))
    )
    expected = {
        line_id: reference_parse_fields(text) or []
        for line_id, text in enumerate(raw_lines, 1)
    }
    valid_df = valid_records(parsed_df, "people").select("line_id", "person", "region")
    assert sorted(values(valid_df)) == [
        (line_id, *fields) for line_id, fields in expected.items() if len(fields) == 2
    ]
    malformed_ids = values(malformed_lines(parsed_df), "line_id")
    assert sorted(malformed_ids) == [
        line_id for line_id, fields in expected.items() if len(fields) != 2
    ]


def test_parsing_preserves_values(spark):
    rows = [
        line(
            2**63 - 1,
            postal_code="00501",
            product_name=' 12" \\ "Pro", grey ',
            sales="99999999999999.9999",
        ),
        line(
            None,
            order_date="2016-02-29",
            ship_date=None,
            quantity=-(2**31),
            profit="-0.0001",
        ),
        line(3, product_name='"a", ' * 50_000),
    ]
    parsed_df = valid_records(
        parse_lines(
            make_dataframe(spark, LANDING_LINES, make_landing_rows(map(csv_line, rows)))
        ),
        "orders",
    )
    assert sort_rows(parsed_df.select(*ORDERS.columns)) == sort_rows(
        orders(spark, *rows)
    )


def test_malformed_lines_report_rejection_reason(spark):
    expected_reasons = {
        csv_line(line(2**63)): "invalid_row_id",
        csv_line(line(1, order_date="2019-02-29")): "invalid_order_date",
        csv_line(line(1, ship_date="2019-3-9")): "invalid_ship_date",
        csv_line(line(1, sales="1.23456")): "invalid_sales",
        csv_line(line(1, quantity="1.0")): "invalid_quantity",
        csv_line(line(1, discount="100000")): "invalid_discount",
        csv_line(line(1, profit="1\n")): "invalid_profit",
        csv_line(line(1)) + ",": "wrong_field_count",
        csv_line(line(1)).replace("Ada", 'A"da'): "bad_quoting",
    }
    malformed_df = malformed_lines(
        parse_lines(
            make_dataframe(
                spark, LANDING_LINES, make_landing_rows([*expected_reasons, "", HEADER])
            )
        )
    )
    assert dict(values(malformed_df, "line_text", "reason")) == expected_reasons


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    raw_lines = [f"line {line_no}" * (line_no % 3) for line_no in range(1, 1001)]
    (tmp_path / "orders 1+é.csv").write_bytes("\r\n".join(raw_lines).encode())
    (tmp_path / "returns_2.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    (tmp_path / "readme.txt").write_text("not part of the delivery")
    landing_df = land_files(spark, str(tmp_path))
    assert sorted(values(landing_df, "feed", "file_name", "line_no", "line_text")) == [
        *(
            ("orders", "orders 1+é.csv", line_no, text)
            for line_no, text in enumerate(raw_lines, 1)
        ),
        *(
            ("returns", "returns_2.csv.gz", line_no, text)
            for line_no, text in enumerate("ab", 1)
        ),
    ]
    assert len(set(values(landing_df, "line_id"))) == 1002


def test_load_is_idempotent_after_interruption(tmp_path, target, stopping_after):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    raw_lines = [HEADER, csv_line(line(1)), "", "cut,off", HEADER, csv_line(line(1))]
    (delivery_dir / "orders_1.csv").write_text("\n".join(raw_lines))
    (delivery_dir / "people_1.csv").write_text("person,region\nCora,Coast\n")
    (delivery_dir / "memos.csv").write_text("hello\n")
    load_delivery(str(delivery_dir), target)
    with stopping_after("stg_orders"):
        load_delivery(str(delivery_dir), target)
    release = load_delivery(str(delivery_dir), target)

    assert [df.count() for df in Staging.of(release)] == [2, 0, 1]
    assert sorted(values(release.read(FILE_LEDGER))) == [
        ("memos", "memos.csv", 1, 0, 0, 1),
        ("orders", "orders_1.csv", 6, 3, 2, 1),
        ("people", "people_1.csv", 2, 1, 1, 0),
    ]
    assert sorted(
        values(
            release.read(MALFORMED_LINES), "file_name", "line_no", "line_text", "reason"
        )
    ) == [
        ("memos.csv", 1, "hello", "unknown_feed"),
        ("orders_1.csv", 4, "cut,off", "wrong_field_count"),
    ]


def test_load_with_dropped_rows_is_not_published(spark, target):
    landing_df = make_dataframe(
        spark, LANDING_LINES, make_landing_rows([csv_line(line(1)), csv_line(line(2))])
    )
    drop_rows_patch = patch(
        "tillhouse.staging.load.valid_records",
        lambda *args: valid_records(*args).limit(1),
    )
    with drop_rows_patch, pytest.raises(CheckFailed, match="orders.csv"):
        load_delivery(landing_df, target, ["orders"])
    assert not target.current().tables


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "orders_1.csv").write_text(csv_line(line(1)))
    (folder / "People.CSV").write_text("Cora,Coast")
    return folder


def test_ledger_records_every_input_file(inbox, target):
    (inbox / "orders_2.CSV").write_text(csv_line(line(2)))
    (inbox / "ORDERS_3.Csv.GZ").write_bytes(gzip.compress(csv_line(line(3)).encode()))
    (inbox / "readme.txt").write_text("hello")
    (inbox / "_SUCCESS").touch()
    assert sorted(
        values(
            load_delivery(str(inbox), target).read(FILE_LEDGER),
            "feed",
            "file_name",
            "loaded_lines",
        )
    ) == [
        ("orders", "ORDERS_3.Csv.GZ", 1),
        ("orders", "orders_1.csv", 1),
        ("orders", "orders_2.CSV", 1),
        ("people", "People.CSV", 1),
        ("unread", "_SUCCESS", 0),
        ("unread", "readme.txt", 0),
    ]


@pytest.mark.parametrize("name", ["orders_2.csv.part", "_orders_2.csv", ".returns.csv"])
def test_unreadable_feed_file_fails_load(inbox, target, name):
    (inbox / name).write_text(csv_line(line(2)))
    with pytest.raises(CheckFailed, match=name):
        load_delivery(str(inbox), target)


def test_load_with_empty_people_feed_is_not_published(inbox, target):
    (inbox / "People.CSV").write_text("person,region")
    with pytest.raises(CheckFailed, match="no valid line of people"):
        load_delivery(str(inbox), target)
    assert not target.current().tables
