"""Build the dimension tables and extend them without changing existing surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    month,
    quarter,
    weekofyear,
)

from tillhouse.functions.dates import (
    DateRange,
    date_key,
    iso_year,
    week_day,
    year_month,
)
from tillhouse.functions.measures import all_not_null
from tillhouse.operators.numbering import with_dense_key
from tillhouse.sources.inputs import LOCATION
from tillhouse.sources.release import DraftRelease
from tillhouse.sources.table import Table
from tillhouse.staging.enrich import region_managers
from tillhouse.warehouse.tables import (
    CALENDAR_DAYS,
    GEOGRAPHY_DIM,
    NOT_RETURNED_STATUS,
    RETURNED_STATUS,
)


def calendar_dim(
    spark: SparkSession, date_range: DateRange = CALENDAR_DAYS
) -> DataFrame:
    """Build the calendar dimension with one row per day. Only `year` and `week` follow ISO week numbering."""
    return (
        spark.range(1, numPartitions=1)
        .select(explode(date_range.days()).alias("date"))
        .select(
            date_key("date").alias("date_id"),
            "date",
            iso_year("date").alias("year"),
            year_month("date").alias("year_month"),
            quarter("date").alias("quarter"),
            month("date").alias("month"),
            weekofyear("date").alias("week"),
            week_day("date").alias("week_day"),
        )
    )


def expand_date_range(
    orders: DataFrame, date_range: DateRange = CALENDAR_DAYS
) -> DateRange:
    """Return `date_range` expanded to include every order date and ship date."""
    start_date = least(F.min("order_date"), F.min("ship_date"), lit(date_range.first))
    end_date = greatest(F.max("order_date"), F.max("ship_date"), lit(date_range.last))
    return DateRange(*orders.agg(start_date, end_date).first())


def order_status_dim(spark: SparkSession) -> DataFrame:
    return spark.sql(
        f"VALUES ({RETURNED_STATUS}, true), ({NOT_RETURNED_STATUS}, false) AS status(status_id, returned)"
    )


def get_attribute_columns(dimension: Table) -> list[str]:
    """Return the attribute columns that form the dimension's natural key."""
    return [column for column in dimension.required if column != dimension.key]


def rename_to_dimension_columns(lines: DataFrame) -> DataFrame:
    """Rename order line columns to match the dimension schemas."""
    return lines.withColumnRenamed("discount", "discount_percent")


def members(
    dimension: Table, lines: DataFrame, people: DataFrame | None = None
) -> DataFrame:
    """Return the distinct combinations of a dimension's attributes in `lines`, excluding any with nulls.

    The geography dimension also requires `people`: a location appears once for each manager of its region.
    """
    columns = (
        [*LOCATION, "region"]
        if dimension is GEOGRAPHY_DIM
        else get_attribute_columns(dimension)
    )
    distinct_members = (
        rename_to_dimension_columns(lines)
        .select(*columns)
        .filter(all_not_null(columns))
        .distinct()
    )
    if dimension is GEOGRAPHY_DIM:
        distinct_members = distinct_members.join(region_managers(people), "region")
    return distinct_members.select(*get_attribute_columns(dimension))


def replace_dimension(
    draft: DraftRelease,
    dimension: Table,
    lines: DataFrame,
    people: DataFrame | None = None,
) -> None:
    """Overwrite the dimension with the members in `lines`, assigning surrogate keys 1 to N."""
    draft.replace(
        dimension, with_dense_key(members(dimension, lines, people), dimension.key)
    )


def extend_dimension(
    draft: DraftRelease,
    dimension: Table,
    lines: DataFrame,
    people: DataFrame | None = None,
) -> int:
    """Append new members from `lines` and return the previous maximum surrogate key. New keys start after it."""
    existing = draft.read_or_empty(dimension)
    new_members = members(dimension, lines, people).join(
        existing, get_attribute_columns(dimension), "left_anti"
    )
    max_key = existing.agg(F.max(dimension.key)).first()[0] or 0
    draft.append(dimension, with_dense_key(new_members, dimension.key, after=max_key))
    return max_key
