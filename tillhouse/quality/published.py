"""Audit a stored warehouse against its source tables, after any number of incremental merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from tillhouse.functions.dates import date_key
from tillhouse.functions.measures import total
from tillhouse.functions.ratios import round_amount
from tillhouse.incremental.versions import latest_versions, overlay
from tillhouse.operators.constraints import CheckFailed
from tillhouse.quality.postal_codes import repair_known_towns
from tillhouse.sources.inputs import ORDER_UPDATES, ORDERS
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize, workspace
from tillhouse.sources.target import Target
from tillhouse.staging.load import Staging
from tillhouse.warehouse.fact import (
    all_returned_orders,
    flag_duplicate_row_ids,
    validate_lines,
)
from tillhouse.warehouse.keys import (
    KEY_FINDINGS,
    STRAY_DATE_KEYS,
    broken_keys,
    key_report,
    stray_date_keys,
)
from tillhouse.warehouse.tables import (
    CALENDAR_DIM,
    REPAIRED_LINES,
    RETURNED_STATUS,
    SALES_FACT,
)

YEARLY_TOTALS = "yearly_control_totals"
FAULTY_FACTS = "faulty_facts"


def audit_warehouse(
    warehouse: Release, staging: Staging, updates: DataFrame | None, target: Target
) -> Release:
    """Publish a read-only audit of `warehouse`, then raise `CheckFailed` if any key or fact check failed.

    Writes `yearly_control_totals`, `key_findings`, `stray_date_keys` and `faulty_facts`. Date keys missing from
    the calendar do not fail the audit. Expected facts are built from the staged lines with `updates` applied,
    plus the repairs and late-arriving returns recorded in the warehouse.
    """
    spark, (orders, returns, people) = target.spark, staging
    with workspace(spark):
        latest_updates = latest_versions(
            ORDER_UPDATES.empty(spark) if updates is None else updates
        ).select(*ORDERS.columns)
        lines = flag_duplicate_row_ids(
            orders,
            materialize(
                overlay(latest_updates, warehouse.read_or_empty(REPAIRED_LINES)),
                "changes",
            ),
        )
        validated = validate_lines(repair_known_towns(lines), people).in_slices()
        expected = validated.facts(all_returned_orders(returns, warehouse), warehouse)
        audit = target.publish(
            {
                YEARLY_TOTALS: yearly_control_totals(warehouse, lines),
                KEY_FINDINGS: key_report(warehouse),
                STRAY_DATE_KEYS: stray_date_keys(warehouse),
                FAULTY_FACTS: faulty_facts(warehouse.read(SALES_FACT), expected),
            }
        )
    fault_counts = audit.read(FAULTY_FACTS).groupBy("fault").count().collect()
    if violations := broken_keys(audit.read(KEY_FINDINGS).collect()) + fault_counts:
        raise CheckFailed(
            f"The warehouse is faulty; {target.root.path} has the details: {violations}"
        )
    return audit


def faulty_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the `row_id` and `fault` of each `lost`, `doubled` or `stale` fact. Shuffles hashes instead of full rows."""

    def hash_rows(facts: DataFrame, hash_column: str) -> DataFrame:
        return facts.select("row_id", xxhash64(*SALES_FACT.columns).alias(hash_column))

    row_hashes = hash_rows(stored, "stored").unionByName(
        hash_rows(expected, "expected"), allowMissingColumns=True
    )
    fault = (
        when(count("stored") == 0, "lost")
        .when(count("stored") > 1, "doubled")
        .when(~F.max("stored").eqNullSafe(F.max("expected")), "stale")
    )
    return (
        row_hashes.groupBy("row_id")
        .agg(fault.alias("fault"))
        .filter(isnotnull("fault"))
    )


def yearly_control_totals(warehouse: Release, lines: DataFrame) -> DataFrame:
    """Compute control totals for source lines and stored facts by ISO year (null for dates not in the calendar).

    Both inputs are pre-aggregated by day before the join to the calendar dimension.
    """
    calendar = warehouse.read(CALENDAR_DIM)
    daily_fact_totals = (
        warehouse.read(SALES_FACT)
        .groupBy(col("order_date_id").alias("date_id"), "ship_date_id")
        .agg(
            count("*").alias("fact_rows"),
            count_if(col("status_id") == RETURNED_STATUS).alias("returned_rows"),
            F.sum("profit").alias("profit"),
            F.sum("sales_amount").alias("sales"),
        )
        .join(
            calendar.selectExpr("date_id AS ship_date_id", "date AS ship_date"),
            "ship_date_id",
            "left",
        )
        .withColumn("stray_ship_dates", when(isnull("ship_date"), col("fact_rows")))
    )
    daily_source_counts = lines.groupBy(date_key("order_date").alias("date_id")).agg(
        count("*").alias("source_rows")
    )
    return (
        daily_source_counts.unionByName(daily_fact_totals, allowMissingColumns=True)
        .join(calendar, "date_id", "left")
        .groupBy("year")
        .agg(
            *(
                total(name).alias(name)
                for name in (
                    "source_rows",
                    "fact_rows",
                    "returned_rows",
                    "stray_ship_dates",
                )
            ),
            *(round_amount(total(name), 1).alias(name) for name in ("profit", "sales")),
        )
    )
