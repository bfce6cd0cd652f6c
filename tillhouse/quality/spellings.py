"""Standardize spellings that differ only in case or leading/trailing spaces.

String comparisons are exact everywhere else, so `COAST` is a region without a manager, whose lines
the warehouse rejects, and `ground ` is a separate ship mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lower, trim, when

from tillhouse.functions.measures import line_count
from tillhouse.operators.lookups import skew_safe_join, lookup_first_match
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.target import Target

VARIANTS = "spelling_variants"
STANDARDIZED_LINES = "standardized_order_lines"

# Categorical columns with a fixed set of values; person and product names are excluded.
LABEL_COLUMNS = (
    "ship_mode",
    "segment",
    "country",
    "city",
    "state",
    "region",
    "category",
    "subcategory",
)


def spelling_variants(
    lines: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Map each nonstandard `spelling` to its `standard` form, the most frequent variant.

    Ties are broken by preferring no leading/trailing spaces, then mixed case, then code point order.
    """
    label_counts = lines.unpivot([], list(columns), "column_name", "spelling").dropna()
    label_counts = materialize(
        label_counts.groupBy("column_name", "spelling").agg(line_count()), "spellings"
    )
    spellings = label_counts.withColumn("folded", _normalize_label("spelling"))
    candidates = spellings.selectExpr(
        "column_name", "folded", "spelling AS standard", "-line_count AS rarity"
    )
    is_padded = expr("standard <> trim(standard)")
    is_single_case = expr("standard IN (lower(standard), upper(standard))")
    return (
        lookup_first_match(
            spellings,
            candidates,
            ["column_name", "folded"],
            ["rarity", is_padded, is_single_case, "standard"],
        )
        .filter("spelling <> standard")
        .select("column_name", "spelling", "standard", "line_count")
    )


def match_reference_spelling(
    lines: DataFrame, column: str, reference: DataFrame
) -> DataFrame:
    """Standardize `column` to `reference` where exactly one spelling matches, ignoring case and leading/trailing spaces."""
    spelling_lookup = reference.groupBy(_normalize_label(column).alias("folded")).agg(
        when(F.min(column) == F.max(column), F.min(column)).alias("standard")
    )
    joined = skew_safe_join(
        lines.withColumn("folded", _normalize_label(column)), spelling_lookup, "folded"
    )
    return joined.withColumn(column, coalesce("standard", column)).select(
        *lines.columns
    )


def publish_standardized(
    lines: DataFrame, target: Target, columns: Sequence[str] = LABEL_COLUMNS
) -> Release:
    """Publish the detected spelling variants and the standardized order lines."""
    with target.draft() as draft:
        draft.replace(VARIANTS, spelling_variants(lines, columns))
        variants, standardized = draft.read(VARIANTS), lines
        for column in columns:
            replacements = variants.filter(col("column_name") == column).select(
                col("spelling").alias(column), "standard"
            )
            standardized = standardized.join(replacements, column, "left").withColumn(
                column, coalesce("standard", column)
            )
            standardized = standardized.select(*lines.columns)
        draft.replace(STANDARDIZED_LINES, standardized)
    return draft


def _normalize_label(column: str) -> Column:
    return lower(trim(column))
