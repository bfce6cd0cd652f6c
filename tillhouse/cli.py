"""The command line: one subcommand per job. Run `python -m tillhouse --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboards import selection_pages
from tillhouse.dashboards.filters import filter_lines
from tillhouse.dashboards.pages import Dashboard
from tillhouse.functions.dates import DateRange
from tillhouse.incremental import current_orders, monthly_summary, quarantine
from tillhouse.incremental import warehouse as warehouse_merges
from tillhouse.models import forecast, return_risk
from tillhouse.named_queries import AREAS, get_all_queries, get_area_queries
from tillhouse.operators.constraints import CheckFailed
from tillhouse.plans import publishing, refresh
from tillhouse.quality import published
from tillhouse.session import get_spark_session
from tillhouse.sources import inputs
from tillhouse.sources.release import NotPublished, Release
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target
from tillhouse.staging.load import Staging, load_delivery
from tillhouse.streaming import monthly_kpis, order_files, order_updates, returned_lines
from tillhouse.warehouse import (
    customer_history,
    dimensions,
    extract,
    feed,
    keys,
    load,
    tables,
    totals,
)

Options = argparse.Namespace

# Each stream's start function and the inputs that it follows.
STREAMS = {
    "order-files": (order_files.start_loading, [inputs.LANDING_LINES]),
    "order-upserts": (order_updates.start_upserts, [inputs.ORDER_UPDATES]),
    "hourly-activity": (order_updates.start_hourly_activity, [inputs.ORDER_UPDATES]),
    "monthly-kpis": (monthly_kpis.start_monthly_kpis, [inputs.ORDERS]),
    "returned-lines": (returned_lines.start_matching, [inputs.ORDERS, inputs.RETURNS]),
}

# The option of its own that a stream takes.
STREAM_OPTIONS = {"order-upserts": "buckets", "returned-lines": "salts"}
WAREHOUSE_REPORTS = {
    "yearly-totals": totals.yearly_totals,
    "manager-quarters": totals.manager_quarters,
    "keys": keys.key_report,
}


def load_staging(spark: SparkSession, options: Options) -> Release:
    """Load a folder of delivered CSV files into the staging tables."""
    return load_delivery(options.source, _get_target(spark, options))


def load_warehouse(spark: SparkSession, options: Options) -> Release:
    """Replace the warehouse from the staging tables."""
    staging = _read_staging(spark, options.source)
    target = _get_target(spark, options)
    days = (
        dimensions.expand_date_range(staging.orders)
        if options.widen_calendar
        else tables.CALENDAR_DAYS
    )
    if not options.updates:
        return load.load_warehouse(staging, target, days)
    updates = _read_updates(spark, options)
    days = (
        dimensions.expand_date_range(updates, days) if options.widen_calendar else days
    )
    return refresh.reload_with_updates(staging, updates, target, days)


def export_extract(spark: SparkSession, options: Options) -> Release:
    """Write the flat dashboard extract of a warehouse."""
    warehouse = Target(spark, options.source).current()
    target = _get_target(spark, options)
    if options.csv:
        return extract.export_csv(extract.extract_rows(warehouse), target, options.path)
    return extract.publish_extract(warehouse, target)


def refresh_feed(spark: SparkSession, options: Options) -> Release:
    """Hand a warehouse's extract over as CSV files at a fixed path, and publish the lines that changed."""
    return feed.refresh_feed(
        Target(spark, options.source).current(),
        _get_target(spark, options),
        options.path,
    )


def audit_warehouse(spark: SparkSession, options: Options) -> Release:
    """Audit a stored warehouse against its sources, and publish the findings."""
    warehouse = Target(spark, options.warehouse).current()
    updates = options.updates and _read_updates(spark, options)
    return published.audit_warehouse(
        warehouse,
        _read_staging(spark, options.source),
        updates,
        _get_target(spark, options),
    )


def report_warehouse(spark: SparkSession, options: Options) -> None:
    """Show control totals or key findings of a warehouse as it is stored."""
    WAREHOUSE_REPORTS[options.report](Target(spark, options.warehouse).current()).show(
        1000, truncate=False
    )


def reload_rejected(spark: SparkSession, options: Options) -> Release:
    """Repair a loaded warehouse's quarantined lines, and load those that then pass."""
    _, returns, people = _read_staging(spark, options.source)
    areas = _read_input(
        spark, options.postal_areas or options.source, inputs.POSTAL_AREAS
    )
    return quarantine.reload_rejected(
        returns, people, areas, _get_target(spark, options)
    )


def publish_customer_history(spark: SparkSession, options: Options) -> Release:
    """Write each customer's dated versions, and the order lines with the version of their day."""
    return customer_history.publish_history(
        _read_orders(spark, options), _get_target(spark, options)
    )


def refresh_all(spark: SparkSession, options: Options) -> Release:
    """Take a folder of delivered CSV files through staging and the warehouse to the extract."""
    return refresh.refresh_from_delivery(options.source, _get_target(spark, options))


def publish_reports(spark: SparkSession, options: Options) -> Release:
    """Write the eleven KPI reports from the staging tables."""
    year = DateRange.years(options.year)
    return publishing.publish_reports(
        _read_staging(spark, options.source),
        _get_target(spark, options),
        options.month,
        year,
    )


def publish_dashboard(spark: SparkSession, options: Options) -> Release:
    """Write the eight dashboard tables from the staged orders, or from a published extract."""
    highlighted = DateRange(*options.highlight) if options.highlight else options.month
    last_year = options.month.last.year
    dashboard = Dashboard(
        options.month, {}, highlighted, last_year - options.years + 1, last_year
    )
    lines = filter_lines(
        _read_dashboard_lines(spark, options), _parse_filters(options.filter)
    )
    return publishing.publish_dashboard(lines, _get_target(spark, options), dashboard)


def publish_pages(spark: SparkSession, options: Options) -> Release:
    """Write the best and worst members of every chart, for one's own selection or for all saved ones."""
    if options.saved and (options.click or options.first or options.last):
        raise ValueError("Give either --saved or a selection of your own.")
    if options.saved:
        views = _read_input(spark, options.saved, inputs.DASHBOARD_VIEWS)
    else:
        views = selection_pages.create_ad_hoc_view(
            spark, _parse_filters(options.click), options.first, options.last
        )
    page = selection_pages.Page(options.charts, options.metric, options.count)
    return selection_pages.publish_pages(
        _read_dashboard_lines(spark, options), views, _get_target(spark, options), page
    )


def merge_updates(spark: SparkSession, options: Options) -> Release:
    """Merge order updates into a loaded warehouse."""
    _, returns, people = _read_staging(spark, options.source)
    return warehouse_merges.merge_updates(
        _read_updates(spark, options), returns, people, _get_target(spark, options)
    )


def merge_returns(spark: SparkSession, options: Options) -> Release:
    """Mark the lines of newly returned orders in a loaded warehouse."""
    returns = _read_input(
        spark, options.source, inputs.RETURN_UPDATES if options.late else inputs.RETURNS
    )
    return warehouse_merges.merge_returns(returns, _get_target(spark, options))


def merge_orders(spark: SparkSession, options: Options) -> Release:
    """Merge order updates into the table of current orders, which starts as a copy of the staged ones."""
    target = _get_target(spark, options)
    if (
        options.rebuild
        or current_orders.CURRENT_ORDERS.name not in target.current().tables
    ):
        current_orders.initialize_orders(
            _read_orders(spark, options), target, options.buckets
        )
    return current_orders.upsert(_read_updates(spark, options), target)


def merge_summary(spark: SparkSession, options: Options) -> Release:
    """Refresh the months of the monthly summary that order updates touch, building it first if need be."""
    orders = _read_orders(spark, options)
    target = _get_target(spark, options)
    if (
        options.rebuild
        or monthly_summary.MONTHLY_SUMMARY.name not in target.current().tables
    ):
        monthly_summary.build(orders, target)
    return monthly_summary.refresh(orders, _read_updates(spark, options), target)


def forecast_sales(spark: SparkSession, options: Options) -> Release:
    """Forecast a year's monthly sales per category from the three years before it."""
    return forecast.publish_forecast(
        _read_orders(spark, options), options.year, _get_target(spark, options)
    )


def score_returns(spark: SparkSession, options: Options) -> Release:
    """Score a year's orders by their risk of being returned."""
    orders, returns = (
        _read_input(spark, options.source, table)
        for table in (inputs.ORDERS, inputs.RETURNS)
    )
    return return_risk.publish_scores(
        orders, returns, options.year, _get_target(spark, options)
    )


def stream(spark: SparkSession, options: Options) -> Release:
    """Follow the inputs in a data folder and keep a table current. It resumes where it last stopped."""
    start, followed = STREAMS[options.job]
    target = _get_target(spark, options)
    streams = (
        inputs.stream_input(spark, options.source, table, options.files_per_batch)
        for table in followed
    )
    own = {
        name: getattr(options, name)
        for job, name in STREAM_OPTIONS.items()
        if job == options.job
    }
    start(*streams, target, options.every, **own).awaitTermination()
    return target.current()


def query(spark: SparkSession, options: Options) -> Release | None:
    """Run a ready-made query on a data folder, and show its first rows or publish its result."""
    result = get_all_queries()[options.name](spark, options.source)
    if options.target:
        return _get_target(spark, options).publish({options.name: result})
    result.show(truncate=False)
    return None


def list_queries() -> None:
    """Describe the ready-made queries."""
    for area in AREAS:
        print(area)
        for name, function in get_area_queries(area).items():
            print(f"  {name}: {function.__doc__}")


def inspect(spark: SparkSession, options: Options) -> None:
    """Show the first rows of a published table, with its row count."""
    totals.read_table_with_row_count(
        Target(spark, options.target).current(), options.table, options.order_by
    ).show(truncate=False)


def compact(spark: SparkSession, options: Options) -> Release:
    """Rewrite a table that was appended to many times as one folder. Stop any stream on it first."""
    return _get_target(spark, options).compact(options.table)


def unused_folders(spark: SparkSession, options: Options) -> None:
    """List the folders of a target that its latest releases no longer read."""
    for folder in Target(spark, options.target).unused_folders(options.keep):
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Jobs of the retail sales warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=pair,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, namespace=None)
        return subparser

    def job(
        run: Callable, source: str = "a data folder, or the target of a staging load"
    ) -> argparse.ArgumentParser:
        subparser = command(run)
        subparser.add_argument("source", help=source)
        subparser.add_argument("target", help="the folder to publish to")
        subparser.add_argument(
            "--namespace",
            help="also register the tables as views in this catalog schema",
        )
        return subparser

    for run in (load_staging, refresh_all):
        job(run, "a folder of orders*.csv, returns*.csv and people*.csv files")
    loading = job(load_warehouse)
    loading.add_argument(
        "--widen-calendar", action="store_true", help="cover dates outside 2000 to 2029"
    )
    loading.add_argument(
        "--updates", help="a data folder whose order_updates.parquet is applied first"
    )
    exporting, feeding = (
        job(run, "the target of a warehouse load")
        for run in (export_extract, refresh_feed)
    )
    exporting.add_argument("--csv", action="store_true", help="not Parquet")
    exporting.add_argument(
        "--path",
        help="where outside tools read the CSV files; by default target/current",
    )
    feeding.add_argument(
        "--path", required=True, help="the folder that outside tools read"
    )
    auditing = job(audit_warehouse)
    auditing.add_argument(
        "--warehouse", required=True, help="the target of a warehouse load"
    )
    auditing.add_argument(
        "--updates", help="the data folder whose order_updates.parquet was merged"
    )
    reporting = command(report_warehouse)
    reporting.add_argument("warehouse", help="the target of a warehouse load")
    reporting.add_argument("report", choices=WAREHOUSE_REPORTS)
    job(reload_rejected).add_argument(
        "--postal-areas", help="the data folder that has them; by default the source"
    )
    job(publish_customer_history)
    for run in (merge_updates, merge_orders, merge_summary):
        merging = job(run)
        merging.add_argument(
            "--updates",
            help="the data folder with order_updates.parquet; by default the source",
        )
        if run is not merge_updates:
            merging.add_argument(
                "--rebuild",
                action="store_true",
                help="start over, as after staging was reloaded",
            )
        if run is merge_orders:
            merging.add_argument(
                "--buckets",
                type=positive,
                help="the parts of each month in a new table",
            )
    job(merge_returns).add_argument(
        "--late", action="store_true", help="read return_updates, not stg_returns"
    )
    for run in (forecast_sales, score_returns):
        job(run).add_argument("--year", type=int, required=True)

    reports = job(publish_reports)
    reports.add_argument(
        "--month",
        type=month,
        required=True,
        metavar="YYYY-MM",
        help="of the category report",
    )
    reports.add_argument(
        "--year", type=int, required=True, help="of the product ranking"
    )

    dashboard = job(publish_dashboard)
    dashboard.add_argument(
        "--month", type=month, required=True, metavar="YYYY-MM", help="of the scorecard"
    )
    dashboard.add_argument(
        "--filter", action="append", default=[], type=pair, metavar="COLUMN=VALUE"
    )
    dashboard.add_argument(
        "--highlight",
        nargs=2,
        type=date.fromisoformat,
        metavar="DAY",
        help="by default the month",
    )
    dashboard.add_argument(
        "--years", type=int, default=4, help="the number of years on the time axis"
    )

    pages = job(publish_pages)
    standard = selection_pages.Page()
    pages.add_argument(
        "--from",
        dest="first",
        type=date.fromisoformat,
        metavar="DAY",
        help="the first order date",
    )
    pages.add_argument(
        "--to",
        dest="last",
        type=date.fromisoformat,
        metavar="DAY",
        help="the last order date",
    )
    pages.add_argument(
        "--click", action="append", default=[], type=pair, metavar="COLUMN=VALUE"
    )
    pages.add_argument(
        "--saved",
        metavar="FOLDER",
        help="instead, every view in this data folder's dashboard_views",
    )
    pages.add_argument("--charts", nargs="+", default=standard.charts, metavar="COLUMN")
    pages.add_argument(
        "--metric",
        choices=selection_pages.METRICS,
        default=standard.metric,
        help="to rank by",
    )
    pages.add_argument(
        "--count",
        type=positive,
        default=standard.count,
        help="the members at each end of a chart",
    )
    for charting in (dashboard, pages):
        charting.add_argument(
            "--from-extract",
            action="store_true",
            help="the source is the target of export-extract",
        )

    streaming = job(stream, "a data folder")
    streaming.add_argument("--job", choices=STREAMS, required=True)
    streaming.add_argument(
        "--every",
        help='an interval such as "1 minute"; without one, stop when caught up',
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--buckets",
        type=positive,
        help="for order-upserts, the parts of each month in a new table",
    )
    streaming.add_argument(
        "--salts",
        type=positive,
        help="for returned-lines, the state keys of each order",
    )

    command(list_queries)
    querying = command(query)
    querying.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see list-queries"
    )
    querying.add_argument("source", help="a data folder")
    querying.add_argument(
        "target", nargs="?", help="the folder to publish the result to"
    )

    inspecting = command(inspect)
    compacting = command(compact)
    for on_table in (inspecting, compacting):
        on_table.add_argument("target")
        on_table.add_argument("table")
    inspecting.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN")

    unused = command(unused_folders)
    unused.add_argument("target")
    unused.add_argument(
        "--keep",
        type=int,
        default=2,
        help="the number of releases that must stay readable",
    )
    return parser


def month(text: str) -> DateRange:
    first = datetime.strptime(text, "%Y-%m")
    return DateRange.month(first.year, first.month)


def positive(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    if options.run is list_queries:
        list_queries()
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        release = options.run(
            get_spark_session(options.master, dict(options.conf)), options
        )
    except (
        AnalysisException,
        CheckFailed,
        FileNotFoundError,
        NotPublished,
        ValueError,
    ) as error:
        raise SystemExit(str(error)) from error
    if release:
        print(f"Release {release.number} is current.")
        for name in sorted(release.tables):
            paths = release.paths(name)
            print(
                f"  {name}: {paths[0] if len(paths) == 1 else f'{len(paths)} folders'}"
            )


def _get_target(spark: SparkSession, options: Options) -> Target:
    return Target(spark, options.target, options.namespace)


def _read_input(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """An input table as published in `source`, or else from its plain Parquet files there."""
    release = Target(spark, source).current()
    if table.name in release.tables:
        return release.read(table).select(*table.columns)
    return inputs.read_input(spark, source, table)


def _read_staging(spark: SparkSession, source: str) -> Staging:
    return Staging(
        *(
            _read_input(spark, source, table)
            for table in (inputs.ORDERS, inputs.RETURNS, inputs.PEOPLE)
        )
    )


def _read_orders(spark: SparkSession, options: Options) -> DataFrame:
    return _read_input(spark, options.source, inputs.ORDERS)


def _read_updates(spark: SparkSession, options: Options) -> DataFrame:
    return _read_input(spark, options.updates or options.source, inputs.ORDER_UPDATES)


def _read_dashboard_lines(spark: SparkSession, options: Options) -> DataFrame:
    if options.from_extract:
        return extract.as_order_lines(
            Target(spark, options.source).current().read(extract.EXTRACT)
        )
    return _read_orders(spark, options)


def _parse_filters(pairs: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    filters: dict[str, list[str]] = {}
    for column, value in pairs:
        filters.setdefault(column, []).append(value)
    return filters
