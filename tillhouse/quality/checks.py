"""Validate the unmodified staging tables against the warehouse constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.operators.constraints import (
    count_bound_violations,
    get_distinct_versions,
    count_nulls,
    repeated_keys,
)
from tillhouse.sources.inputs import ORDERS, PEOPLE
from tillhouse.warehouse.tables import ORDER_MAX_LENGTHS, PEOPLE_MAX_LENGTHS


def not_null_report(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Report the null count and a `passed` flag for each source column of a required warehouse column."""
    orders_null_counts, people_null_counts = (
        count_nulls(df.select(*table.columns)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, df in ((ORDERS, orders), (PEOPLE, people))
    )
    return orders_null_counts.union(people_null_counts).withColumn(
        "passed", col("null_rows") == 0
    )


def primary_key_report(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Report duplicate keys with their row count (`copies`), distinct row count (`versions`) and `conflicting` flag."""
    return (
        get_distinct_versions(df, repeated_keys(df, key))
        .groupBy(key)
        .agg(F.sum("copies").alias("copies"), count("*").alias("versions"))
        .withColumn("conflicting", col("versions") > 1)
    )


def type_bounds_report(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Report the violation count and largest size for each column with a declared length or range."""
    return count_bound_violations(orders, ORDER_MAX_LENGTHS).union(
        count_bound_violations(people, PEOPLE_MAX_LENGTHS)
    )
