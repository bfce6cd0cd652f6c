"""Full refreshes. Each stage validates its output and publishes atomically, so an interrupted run is safe to retry."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DateRange
from tillhouse.functions.measures import total
from tillhouse.incremental.versions import latest_versions
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize, workspace
from tillhouse.sources.target import Target
from tillhouse.staging.load import FILE_LEDGER, Staging, load_delivery
from tillhouse.warehouse.extract import publish_extract
from tillhouse.warehouse.fact import flag_duplicate_row_ids
from tillhouse.warehouse.load import load_warehouse
from tillhouse.warehouse.tables import CALENDAR_DAYS


def refresh_from_delivery(delivery: DataFrame | str, target: Target) -> Release:
    """Run the pipeline from delivered files to the dashboard extract, and return the extract's release.

    The stages publish to the `stg`, `dw` and `bi` subdirectories of `target`. The warehouse must reconcile
    exactly with the file ledger's count of loaded order lines, and the extract with the fact table.
    """
    staging_release = load_delivery(delivery, target.subtarget("stg"))
    loaded_line_count = (
        staging_release.read(FILE_LEDGER)
        .filter("feed = 'orders'")
        .agg(total("loaded_lines"))
        .first()[0]
    )
    warehouse = load_warehouse(
        Staging.of(staging_release),
        target.subtarget("dw"),
        expected_lines=loaded_line_count,
    )
    return publish_extract(warehouse, target.subtarget("bi"))


def reload_with_updates(
    staging: Staging,
    updates: DataFrame,
    target: Target,
    calendar_range: DateRange = CALENDAR_DAYS,
) -> Release:
    """Rebuild the warehouse from staging with `updates` applied. Unlike a merge, this drops unused dimension members."""
    with workspace(target.spark):
        latest_updates = materialize(latest_versions(updates), "latest-versions")
        updated_orders = flag_duplicate_row_ids(staging.orders, latest_updates)
        return load_warehouse(
            staging._replace(orders=updated_orders),
            target,
            calendar_range,
            included_updates=latest_updates,
        )
