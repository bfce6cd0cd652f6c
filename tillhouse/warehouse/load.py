"""Full warehouse load: audit and repair the input, build the dimension and fact tables, validate, then publish."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import DateRange
from tillhouse.functions.measures import total
from tillhouse.operators.constraints import (
    count_bound_violations,
    compute_bound_stats,
    require_equal,
    aggregate_bound_violations,
)
from tillhouse.quality.audits import geography_gaps
from tillhouse.quality.postal_codes import repair_known_towns
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import LOCATION
from tillhouse.sources.release import DraftRelease, Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target
from tillhouse.staging.enrich import returned_orders
from tillhouse.staging.load import Staging
from tillhouse.warehouse import tables
from tillhouse.warehouse.dimensions import (
    calendar_dim,
    order_status_dim,
    replace_dimension,
)
from tillhouse.warehouse.fact import ScreenedLines, validate_lines
from tillhouse.warehouse.keys import check_keys

log = logging.getLogger(__name__)

GEOGRAPHY_GAPS = "geography_gaps"
OVERSIZED_VALUES = "oversized_values"
# Release metadata key for the warehouse's input line count (`staged`) and the duplicates among them (`repeats`).
LINE_COUNTS = "line_counts"

# Column groups whose cardinality does not grow with the number of lines, and the dimensions built from them.
# They use separate grouping sets, or every task would shuffle each location once per combination of order terms.
GEOGRAPHY_COLUMNS = (*LOCATION, "region")
ORDER_TERM_COLUMNS = ("ship_mode", "discount")
PROFILE_DIMENSIONS = (tables.SHIPPING_DIM, tables.DISCOUNT_DIM, tables.GEOGRAPHY_DIM)


def load_warehouse(
    staging: Staging,
    target: Target,
    date_range: DateRange = tables.CALENDAR_DAYS,
    expected_lines: int | None = None,
    included_updates: DataFrame | None = None,
) -> Release:
    """Rebuild the entire warehouse in `target` from the staging tables.

    In addition to the star schema, writes `rejected_lines` (lines that failed validation), `stray_date_keys`,
    and two reports on the unrepaired input, `geography_gaps` and `oversized_values`. Raises `CheckFailed`
    and leaves the previous warehouse in place if a key constraint is violated or the loaded, rejected and
    duplicate lines do not sum to `expected_lines` (by default, the staged line count). `included_updates`
    are the versions already reflected in the staged lines; later merges will not apply older ones.
    """
    spark = target.spark
    with target.draft() as draft:
        (validated, returned), input_count = run_concurrently(
            spark,
            lambda: _prepare_facts(draft, staging, date_range),
            lambda: _profile_staging(draft, staging),
        )
        loaded, rejected, duplicates = run_concurrently(
            spark,
            lambda: _write_checked_fact(draft, validated.facts(returned, draft)),
            lambda: _write_rejected_lines(draft, validated),
            validated.count_surplus_copies,
        )
        staged = input_count if expected_lines is None else expected_lines
        require_equal(
            "Loaded, rejected and repeated lines",
            loaded + rejected + duplicates,
            staged,
        )
        draft.notes[LINE_COUNTS] = {"staged": staged, "repeats": duplicates}
        for table in (
            tables.LATE_RETURNS,
            tables.APPLIED_UPDATES,
            tables.REPAIRED_LINES,
        ):
            draft.clear(table)
        if included_updates is not None:
            draft.append(tables.APPLIED_UPDATES, included_updates)
    log.info(
        "Of %d staged lines, %d are loaded, %d rejected and %d repeats.",
        staged,
        loaded,
        rejected,
        duplicates,
    )
    return draft


def build_temp_star_schema(spark: SparkSession, data_dir: str) -> Release:
    """Build only the dimension and fact tables in scratch space, for queries run without a loaded warehouse."""
    staging = Staging.read(spark, data_dir)
    with Target.scratch(spark, "star").draft() as draft:
        groups = staging.orders.groupingSets(
            [GEOGRAPHY_COLUMNS, ORDER_TERM_COLUMNS],
            *GEOGRAPHY_COLUMNS,
            *ORDER_TERM_COLUMNS
        ).count()
        (validated, returned), _ = run_concurrently(
            spark,
            lambda: _prepare_facts(draft, staging, tables.CALENDAR_DAYS),
            lambda: _write_dimensions(
                draft, PROFILE_DIMENSIONS, materialize(groups, "cells"), staging.people
            ),
        )
        draft.replace(
            tables.SALES_FACT, validated.facts(returned, draft), arranged=True
        )
    return draft


def _profile_staging(draft: DraftRelease, staging: Staging) -> int:
    """Write the small dimensions and input reports and return the staged line count, all from one aggregation."""
    orders, _, people = staging
    stats = materialize(
        compute_bound_stats(
            orders,
            tables.ORDER_MAX_LENGTHS,
            GEOGRAPHY_COLUMNS,
            again_by=ORDER_TERM_COLUMNS,
        ),
        "cells",
    )
    geo_stats = stats.filter("NOT again")
    oversized = aggregate_bound_violations(geo_stats, tables.ORDER_MAX_LENGTHS).union(
        count_bound_violations(people, tables.PEOPLE_MAX_LENGTHS)
    )
    staged_count, *_ = run_concurrently(
        draft.spark,
        lambda: geo_stats.agg(total("rows")).first()[0],
        lambda: _write_dimensions(draft, PROFILE_DIMENSIONS, stats, people),
        lambda: draft.replace(GEOGRAPHY_GAPS, geography_gaps(geo_stats, people)),
        lambda: draft.replace(OVERSIZED_VALUES, oversized.filter("violations > 0")),
    )
    return staged_count


def _prepare_facts(
    draft: DraftRelease, staging: Staging, date_range: DateRange
) -> tuple[ScreenedLines, DataFrame]:
    """Validate the lines and find the returned orders while writing the four dimensions not in `PROFILE_DIMENSIONS`."""
    spark, (orders, returns, people) = draft.spark, staging
    validated, returned, *_ = run_concurrently(
        spark,
        lambda: validate_lines(repair_known_towns(orders), people).in_slices(),
        lambda: returned_orders(returns),
        lambda: _write_dimensions(
            draft, (tables.PRODUCT_DIM, tables.CUSTOMER_DIM), orders, people
        ),
        lambda: draft.replace(tables.CALENDAR_DIM, calendar_dim(spark, date_range)),
        lambda: draft.replace(tables.ORDER_STATUS_DIM, order_status_dim(spark)),
    )
    return validated, returned


def _write_dimensions(
    draft: DraftRelease,
    dimensions: tuple[Table, ...],
    lines: DataFrame,
    people: DataFrame,
) -> None:
    repaired = repair_known_towns(lines)
    run_concurrently(
        draft.spark,
        *(
            partial(replace_dimension, draft, table, repaired, people)
            for table in dimensions
        )
    )


def _write_checked_fact(draft: DraftRelease, facts: DataFrame) -> int:
    draft.replace(tables.SALES_FACT, facts, arranged=True)
    return check_keys(draft)


def _write_rejected_lines(draft: DraftRelease, validated: ScreenedLines) -> int:
    draft.replace(tables.REJECTED_LINES, validated.rejected())
    return draft.read(tables.REJECTED_LINES).count()
