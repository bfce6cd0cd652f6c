"""Which order lines may enter the sales fact, and how they get their keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, xxhash64

from tillhouse.functions.dates import date_key, month_key
from tillhouse.functions.measures import any_null, total
from tillhouse.operators.constraints import repeated_keys
from tillhouse.operators.lookups import (
    SIEVE_WORDS,
    skew_safe_join,
    split_by_bloom_filter,
)
from tillhouse.operators.slices import Slices
from tillhouse.session import get_broadcast_threshold, run_concurrently
from tillhouse.sources.inputs import ORDERS
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.staging.enrich import managers_per_region, returned_orders, with_returned
from tillhouse.warehouse.dimensions import (
    rename_to_dimension_columns,
    get_attribute_columns,
)
from tillhouse.warehouse.tables import (
    GEOGRAPHY_DIM,
    GROWING_DIMENSIONS,
    NOT_RETURNED_STATUS,
    LATE_RETURNS,
    LINE_DIMENSIONS,
    REJECTED_LINES,
    RETURNED_STATUS,
    SALES_FACT,
)

REPEATED = "is_repeated"
BYTES_PER_ID = 16
# What the lines of one order tend to share, before and after they become facts.
ORDER_COLUMNS = (
    *(
        "customer_id_hash",
        "cust_id",
        "country_hash",
        "geo_id",
        "ship_id",
        "ship_date",
        "ship_date_id",
    ),
    *("status_id", "order_date", "order_date_id", "month_id", "order_id"),
)


@dataclass(frozen=True)
class ScreenedLines:
    """Order lines divided between the fact and the quarantine, with identical lines collapsed.

    `candidates` holds each distinct line with its number of `copies` and the `reason` to reject it, if any.
    """

    candidates: DataFrame
    slices: Slices | None = None

    def in_slices(self) -> "ScreenedLines":
        """The same lines, whose `facts` take a single shuffle and come arranged by month. This suits a whole load."""
        return ScreenedLines(
            self.candidates, Slices.of(self.candidates, SALES_FACT.partition)
        )

    def rejected(self) -> DataFrame:
        """The lines that cannot be loaded, with their `reason` and number of `copies`."""
        return REJECTED_LINES.conform(self.candidates.filter(isnotnull("reason")))

    def facts(self, returned: DataFrame, dimensions: Release) -> DataFrame:
        """One fact row for each other line, given the `returned_orders` and the written dimensions.

        Every dimension is joined on all of its attributes, so no line can match twice. The small ones
        come first, and each join swaps text for a key, so rows get narrower from shuffle to shuffle.
        """
        lines = rename_to_dimension_columns(self.candidates)
        if self.slices:
            rows = _attach_keys_in_slices(lines, self.slices, returned, dimensions)
        else:
            rows = with_returned(
                _attach_dimension_keys(lines, LINE_DIMENSIONS, dimensions), returned
            )
        derived = {
            "order_date_id": date_key("order_date"),
            "ship_date_id": date_key("ship_date"),
            "sales_amount": col("sales"),
            "status_id": when(col("returned"), RETURNED_STATUS).otherwise(
                NOT_RETURNED_STATUS
            ),
        }
        return SALES_FACT.conform(rows.withColumns(derived))

    def count_surplus_copies(self) -> int:
        """How many lines disappeared by collapsing."""
        return (
            self.candidates.filter("copies > 1")
            .agg(total(col("copies") - 1))
            .first()[0]
        )


def flag_duplicate_row_ids(
    orders: DataFrame, replacements: DataFrame | None = None
) -> DataFrame:
    """The order lines, each with whether its row id `is_repeated`, after any `replacements` took their ids' places.

    Nearly all row ids occur once. The few repeated ones are found from that column alone, and a single join
    marks their lines and takes the replaced ones out. Where that join has to shuffle the lines, its result
    is stored by the mark, so that the fact, the quarantine and the counts all share the one shuffle.
    Unless broadcasts are off, the lines that cannot be concerned are sifted out first, and stay where they are.

    Without replacements, a filter that has a word for each repeated id makes that join needless. It also marks
    a rare single line, which `screen` then compares in full and finds to be alone.
    """
    lines = orders.select(*ORDERS.columns)
    fates = repeated_keys(lines, "row_id").withColumn("replaced", lit(False))
    if replacements is not None:
        replaced = replacements.select("row_id", lit(True))
        fates = materialize(
            fates.join(replaced, "row_id", "left_anti").union(replaced), "line-fates"
        )
    if not (ids := fates.count()):
        return lines.withColumn(REPEATED, lit(False))
    limit = get_broadcast_threshold(orders.sparkSession)
    others = None
    if 0 <= limit < ids * BYTES_PER_ID:
        if replacements is None and ids <= SIEVE_WORDS:
            suspects, others = split_by_bloom_filter(
                lines, fates, "row_id", ids, per_word=1
            )
            return suspects.withColumn(REPEATED, isnotnull("row_id")).union(
                others.withColumn(REPEATED, lit(False))
            )
        lines, others = split_by_bloom_filter(lines, fates, "row_id", ids)
    marked = lines.join(fates, "row_id", "left").filter("replaced IS NOT TRUE")
    marked = marked.select(*ORDERS.columns, isnotnull("replaced").alias(REPEATED))
    if replacements is not None:
        marked = marked.union(replacements.select(*ORDERS.columns, lit(False)))
    if ids * BYTES_PER_ID <= limit:
        return marked
    marked = materialize(marked, "marked-lines", partition=REPEATED)
    return (
        marked
        if others is None
        else marked.unionByName(others.withColumn(REPEATED, lit(False)))
    )


def validate_lines(lines: DataFrame, people: DataFrame) -> ScreenedLines:
    """Collapse identical lines and decide which of them can be loaded.

    The lines go through `mark_repeats` unless they come from there. Only the repeated ones are compared
    in full, and every task collapses its own copies first, which absorbs a hot row id.
    """

    def sort_out() -> tuple[DataFrame, DataFrame]:
        marked = lines if REPEATED in lines.columns else flag_duplicate_row_ids(lines)
        versions = (
            marked.filter(REPEATED)
            .groupBy(*ORDERS.columns)
            .agg(count("*").alias("copies"))
        )
        return marked.filter(~col(REPEATED)), materialize(
            _flag_key_conflicts(versions), "repeated-lines"
        )

    (single, repeated), managers = run_concurrently(
        lines.sparkSession, sort_out, lambda: _materialize_region_managers(people)
    )
    return _validate_lines(
        _with_default_duplicate_columns(single).unionByName(repeated), managers
    )


def validate_unique_lines(lines: DataFrame, people: DataFrame) -> ScreenedLines:
    """`screen` for lines whose row ids are known to be unique."""
    return _validate_lines(
        _with_default_duplicate_columns(lines), _materialize_region_managers(people)
    )


def validate_distinct_versions(versions: DataFrame, people: DataFrame) -> ScreenedLines:
    """`screen` for lines that are distinct already, and have their number of `copies`."""
    judged = _validate_lines(_flag_key_conflicts(versions), managers_per_region(people))
    return ScreenedLines(materialize(judged.candidates, "screened-lines"))


def all_returned_orders(returns: DataFrame, warehouse: Release) -> DataFrame:
    """The `returned_orders` of the given records and of those that were merged into a warehouse."""
    return returned_orders(
        LATE_RETURNS.conform(returns).union(warehouse.read(LATE_RETURNS))
    )


def move_order_columns_last(rows: DataFrame) -> DataFrame:
    """Put the `ORDER_COLUMNS` side by side, where a shuffle compresses them as one repeat instead of many."""
    shared = [column for column in ORDER_COLUMNS if column in rows.columns]
    return rows.select(*rows.drop(*shared).columns, *shared)


def _attach_dimension_keys(
    lines: DataFrame, tables: tuple[Table, ...], dimensions: Release
) -> DataFrame:
    rows = lines.filter(isnull("reason"))
    for dimension in tables:
        rows = rows.join(
            dimensions.read(dimension), get_attribute_columns(dimension), "left"
        )
    return rows


def _attach_keys_in_slices(
    lines: DataFrame, slices: Slices, returned: DataFrame, dimensions: Release
) -> DataFrame:
    """The accepted lines with all their keys. A hash travels in place of the texts if it tells all members apart.

    Places that are too many to broadcast travel to the slices too, which spares the lines another shuffle.
    """
    sides, large = [], GROWING_DIMENSIONS
    if (
        0
        <= get_broadcast_threshold(lines.sparkSession)
        < dimensions.size(GEOGRAPHY_DIM.name)
    ):
        large = (GEOGRAPHY_DIM, *large)
    for dimension in large:
        members = dimensions.read(dimension)
        keys = get_attribute_columns(dimension)
        hashed = f"{keys[0]}_hash"
        short = members.select(dimension.key, _variant(keys).alias(hashed))
        if short.groupBy(hashed).count().filter("count > 1").isEmpty():
            lines = lines.withColumn(hashed, _variant(keys))
            members = short
            keys = [hashed]
        sides.append((members, keys))
    sides.append((returned.withColumn("returned", lit(True)), ["order_id"]))
    small = tuple(dimension for dimension in LINE_DIMENSIONS if dimension not in large)
    accepted = move_order_columns_last(_attach_dimension_keys(lines, small, dimensions))
    return slices.join(accepted, sides, "left", among=lines, rare="order_id")


def _variant(texts: list[str]) -> Column:
    return xxhash64(*texts)


def _materialize_region_managers(people: DataFrame) -> DataFrame:
    return materialize(managers_per_region(people), "managers")


def _with_default_duplicate_columns(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(*ORDERS.columns, "1L AS copies", "false AS shares_key")


def _flag_key_conflicts(versions: DataFrame) -> DataFrame:
    # Unlike a count, this needs the same columns on both sides of the join, so they share one scan and shuffle.
    several = F.sum("copies") > F.max("copies")
    return skew_safe_join(
        versions, versions.groupBy("row_id").agg(several.alias("shares_key")), "row_id"
    )


def _validate_lines(lines: DataFrame, managers: DataFrame) -> ScreenedLines:
    reason = (
        when(col("shares_key"), "duplicate_key")
        .when(any_null(ORDERS.columns), "null_value")
        .when(isnull("managers"), "no_manager")
        .when(col("managers") > 1, "several_managers")
    )
    managed = lines.join(managers, "region", "left")
    return ScreenedLines(
        managed.withColumns({"reason": reason, "month_id": month_key("order_date")})
    )
