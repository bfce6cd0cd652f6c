"""End-to-end CLI tests, starting from raw input files."""

import csv

import pytest

from tests.builders import add_parquet_file, csv_line, line, update, values
from tillhouse.cli import main
from tillhouse.named_queries import get_all_queries
from tillhouse.sources.inputs import ORDER_UPDATES, ORDERS
from tillhouse.sources.target import Target


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def published(spark):
    return (
        lambda target_dir, table_name: Target(spark, str(target_dir))
        .current()
        .read(table_name)
    )


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory containing input CSV files, an update feed and the outputs of a full refresh."""
    base_dir = tmp_path_factory.mktemp("home")
    (base_dir / "inbox").mkdir()
    lines = [
        line(1),
        line(2, order_date="2018-03-01", sales=40, product_name='12" lamp, grey'),
    ]
    (base_dir / "inbox/orders_1.csv").write_text("\n".join(map(csv_line, lines)))
    (base_dir / "inbox/returns_1.csv").write_text("Yes,o1\n")
    (base_dir / "inbox/people_1.csv").write_text("Cora,Coast\n")
    add_parquet_file(
        base_dir / "feed", ORDER_UPDATES, [update(1, "2020-01-01", 1, sales=7)]
    )
    run("refresh-all", base_dir / "inbox", base_dir)
    return base_dir


def test_refresh_can_be_rerun_after_failure_in_last_stage(
    home, published, stopping_after
):
    with stopping_after("extract"):
        run("refresh-all", home / "inbox", home)
    run("refresh-all", home / "inbox", home)
    assert sorted(values(published(home / "bi", "extract"), "row_id", "returned")) == [
        (1, True),
        (2, False),
    ]


def test_csv_export_is_readable_by_standard_parser(home, tmp_path, capsys):
    for _ in range(2):
        run("export-extract", home / "dw", tmp_path, "--csv")
    files = list(tmp_path.glob("current/*.csv"))
    rows = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    actual = sorted((row["product_name"], row["postal_code"]) for row in rows)
    assert actual == [('12" lamp, grey', "02108"), ("Lamp", "02108")]
    assert str(files[0].parent) in capsys.readouterr().out


def test_reports_and_audit_read_stored_warehouse_after_merge(
    home, tmp_path, capsys, published
):
    run("load-warehouse", home / "stg", tmp_path)
    run("merge-updates", home / "stg", tmp_path, "--updates", home / "feed")
    for report in ("yearly-totals", "keys"):
        run("report-warehouse", tmp_path, report)
    output = capsys.readouterr().out.replace(" ", "")
    assert "|2019|10.0|7.0|" in output and "|sales_fact|2|0|0|0|" in output
    with pytest.raises(SystemExit, match="stale"):
        run(
            "audit-warehouse", home / "stg", tmp_path / "audit", "--warehouse", tmp_path
        )
    run(
        "audit-warehouse",
        home / "stg",
        tmp_path / "audit",
        "--warehouse",
        tmp_path,
        "--updates",
        home / "feed",
    )
    assert sorted(
        values(published(tmp_path / "audit", "yearly_control_totals"), "sales")
    ) == [7, 40]


def test_publish_pages_applies_date_click_chart_and_ranking_options(
    home, tmp_path, published
):
    page_args = [
        "--charts",
        "product_name",
        "region",
        "--metric",
        "sales",
        "--count",
        1,
    ]
    run(
        "publish-pages",
        home / "stg",
        tmp_path,
        *page_args,
        "--to",
        "2018-12-31",
        "--click",
        "region=Lakes"
    )
    assert values(published(tmp_path, "selection_pages")) == [
        (0, "region", "Coast", 40, 10, 1, 1, 1)
    ]
    run("publish-pages", home / "stg", tmp_path, *page_args)
    rankings = sorted(
        values(
            published(tmp_path, "selection_pages"), "sales", "top_place", "bottom_place"
        )
    )
    assert rankings == [(40, 2, 1), (100, 1, 2), (140, 1, 1)]


def test_publish_reports_overwrites_output_with_requested_periods(
    home, tmp_path, published
):
    run("publish-reports", home / "stg", tmp_path, "--month", "2019-03", "--year", 2018)
    run("publish-reports", home / "stg", tmp_path, "--month", "2018-03", "--year", 2019)
    assert values(published(tmp_path, "category_sales_profit"), "sales_sum") == [40]
    assert values(published(tmp_path, "top_product_days"), "product_name") == ["Lamp"]


@pytest.mark.parametrize(("source", "flags"), [("stg", []), ("bi", ["--from-extract"])])
def test_publish_dashboard_applies_month_and_filters(
    home, tmp_path, published, source, flags
):
    filter_args = ["--month", "2019-03", "--filter", "product_name=Lamp", "--years", 2]
    run("publish-dashboard", home / source, tmp_path, *filter_args, *flags)
    assert ("sales", 100, 0, 100) in values(published(tmp_path, "month_scorecard"))
    assert published(tmp_path, "dense_monthly_series").count() == 24
    assert values(published(tmp_path, "yearly_trends"), "year") == [2019]


@pytest.mark.parametrize(
    ("command", "table"),
    [("merge-orders", "current_orders"), ("merge-summary", "monthly_summary")],
)
def test_initial_merge_and_rebuild_load_from_staging(
    home, tmp_path, published, command, table
):
    run(command, home / "stg", tmp_path, "--updates", home / "feed")
    assert sorted(values(published(tmp_path, table), "sales")) == [7, 40]
    add_parquet_file(
        tmp_path / "reloaded", ORDERS, [line(3, order_date="2017-01-01", sales=3)]
    )
    run(
        command,
        tmp_path / "reloaded",
        tmp_path,
        "--updates",
        home / "feed",
        "--rebuild",
    )
    assert sorted(values(published(tmp_path, table), "sales")) == [3, 7]


def test_stream_processes_backlog_and_output_can_be_inspected(home, tmp_path, capsys):
    run("stream", home / "feed", tmp_path, "--job", "order-upserts")
    run("inspect", tmp_path, "current_orders")
    assert "|inserted|" in capsys.readouterr().out


def test_query_prints_or_publishes_results(sample_data, tmp_path, capsys, published):
    run("query", "top_product_days", sample_data)
    assert "profit_sum" in capsys.readouterr().out
    run("query", "top_product_days", sample_data, tmp_path)
    assert published(tmp_path, "top_product_days").count() == 10


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("export-extract", "No table sales_fact"),
        ("load-staging", "no CSV lines"),
        ("load-warehouse", "does not exist"),
    ],
)
def test_empty_source_exits_with_error_and_publishes_nothing(
    spark, tmp_path, command, message
):
    with pytest.raises(SystemExit, match=message):
        run(command, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_every_query_is_listed_with_a_description(capsys):
    run("list-queries")
    entries = [
        text.strip().split(": ", 1)
        for text in capsys.readouterr().out.splitlines()
        if text.startswith(" ")
    ]
    assert [name for name, _ in entries] == list(get_all_queries())
    assert all(description.endswith(".") for _, description in entries)
