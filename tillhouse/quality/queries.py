"""Data quality jobs that run on a data directory. Any output is written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import (
    ambiguous_keys,
    checks,
    postal_codes,
    product_ids,
    reconcile,
    spellings,
)
from tillhouse.sources.inputs import (
    PEOPLE,
    POSTAL_AREAS,
    RETURNS,
    read_input,
    read_orders,
)
from tillhouse.sources.target import Target, publish_and_read_back
from tillhouse.staging.load import Staging
from tillhouse.warehouse.load import build_temp_star_schema


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the staged orders and managers."""
    return checks.not_null_report(
        read_orders(spark, data_dir), read_input(spark, data_dir, PEOPLE)
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row ids, distinguishing exact duplicates from conflicting records."""
    return checks.primary_key_report(read_orders(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged values that exceed the warehouse's declared lengths and ranges, by column."""
    return checks.type_bounds_report(
        read_orders(spark, data_dir), read_input(spark, data_dir, PEOPLE)
    )


def duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that share an id with another product."""
    return ambiguous_keys.find_reused_product_ids(read_orders(spark, data_dir))


def ambiguous_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose id and name match multiple dimension rows."""
    return ambiguous_keys.find_multi_segment_customers(read_orders(spark, data_dir))


def ambiguous_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that match zero or multiple geography rows after postal code repair."""
    lines = postal_codes.repair_known_towns(read_orders(spark, data_dir))
    return ambiguous_keys.find_unresolved_locations(
        lines, read_input(spark, data_dir, PEOPLE)
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repaired lines that an unvalidated load would drop or duplicate."""
    orders, returns, people = Staging.read(spark, data_dir)
    return reconcile.summarize_unvalidated_load(
        postal_codes.repair_known_towns(orders), returns, people
    )


def lost_and_multiplied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired lines that an unvalidated load would drop or duplicate, with their join match counts."""
    orders, returns, people = Staging.read(spark, data_dir)
    fact_row_counts = reconcile.count_unvalidated_fact_rows(
        postal_codes.repair_known_towns(orders), returns, people
    )
    return fact_row_counts.filter("fact_rows <> 1")


def reconcile_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw yearly totals with those of a freshly loaded warehouse."""
    return reconcile.compute_yearly_differences(
        read_orders(spark, data_dir), build_temp_star_schema(spark, data_dir)
    )


def repair_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with the warehouse's postal code repair applied."""
    return publish_and_read_back(
        "repaired_order_lines",
        postal_codes.repair_known_towns(read_orders(spark, data_dir)),
    )


def fill_postal_codes_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's postal code, imputing missing values from the city's most populous postal area."""
    filled = postal_codes.fill_by_population(
        read_orders(spark, data_dir), read_input(spark, data_dir, POSTAL_AREAS)
    )
    return publish_and_read_back("filled_order_lines", filled).select(
        "row_id", "city", "state", "postal_code", "was_filled"
    )


def restore_postal_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's postal code with missing leading zeros restored."""
    postal_areas = read_input(spark, data_dir, POSTAL_AREAS)
    restored = publish_and_read_back(
        "restored_order_lines",
        postal_codes.restore_leading_zeros(read_orders(spark, data_dir), postal_areas),
    )
    return restored.select("row_id", "city", "state", "postal_code", "was_restored")


def clean_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's product with a variant number that disambiguates its id."""
    release = product_ids.publish_variants(
        read_orders(spark, data_dir), Target.scratch(spark, "product-variants")
    )
    return release.read(product_ids.CLEANED_LINES).select(
        "row_id", "product_id", "product_name", "variant_no"
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids into connected components linked by shared product names."""
    return product_ids.build_identity_groups(read_orders(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ from a more frequent spelling only in case or leading/trailing spaces."""
    return spellings.spelling_variants(read_orders(spark, data_dir))


def standardize_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with each label standardized to its most frequent spelling."""
    release = spellings.publish_standardized(
        read_orders(spark, data_dir), Target.scratch(spark, "spellings")
    )
    return release.read(spellings.STANDARDIZED_LINES)
