"""Impute missing postal codes, which are required to resolve an order line's location."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, regexp_replace, when

from tillhouse.operators.lookups import skew_safe_join, lookup_first_match

# Towns with no postal code in the source data, as (city, state, postal code of the most populous area).
KNOWN_TOWNS = (("Burlington", "Vermont", "05401"),)


def repair_known_towns(
    lines: DataFrame, towns: Iterable[tuple[str, str, str]] = KNOWN_TOWNS
) -> DataFrame:
    """Fill null postal codes for the given towns. Applied on every warehouse load."""
    fallback_codes = (
        when((col("city") == city) & (col("state") == state), code)
        for city, state, code in towns
    )
    return lines.withColumn("postal_code", coalesce("postal_code", *fallback_codes))


def fill_by_population(lines: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Fill null postal codes from the town's most populous area, and flag those rows with `was_filled`.

    Null populations rank last, and ties are broken by the lowest postal code.
    """
    areas = postal_areas.select(
        "city", "state", col("postal_code").alias("area_code"), "population"
    )
    order_by = [isnull("population"), -col("population").cast("bigint"), "area_code"]
    return (
        lookup_first_match(lines, areas, ["city", "state"], order_by)
        .withColumn("was_filled", isnull("postal_code") & isnotnull("area_code"))
        .withColumn("postal_code", coalesce("postal_code", "area_code"))
        .select(*lines.columns, "was_filled")
    )


def restore_leading_zeros(lines: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Restore leading zeros lost when postal codes were stored as numbers, and flag those rows with `was_restored`.

    A code is changed only if it matches exactly one of its town's codes with the leading zeros stripped.
    """
    stripped_code = regexp_replace("postal_code", "^0+(?=.)", "").alias("remains")
    code_lookup = (
        postal_areas.groupBy("city", "state", stripped_code)
        .agg(
            F.min("postal_code").alias("original"), F.max("postal_code").alias("other")
        )
        .filter("original = other AND original <> remains")
        .selectExpr("city", "state", "remains AS postal_code", "original")
    )
    return (
        skew_safe_join(lines, code_lookup, ["city", "state", "postal_code"])
        .withColumn("postal_code", coalesce("original", "postal_code"))
        .select(*lines.columns, isnotnull("original").alias("was_restored"))
    )
