"""Reprocess a warehouse's quarantined order lines: repair them and load those that pass validation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, nvl, when

from tillhouse.functions.measures import total
from tillhouse.operators.constraints import require_equal
from tillhouse.quality.postal_codes import fill_by_population
from tillhouse.quality.spellings import match_reference_spelling
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import ORDERS
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target
from tillhouse.warehouse.dimensions import extend_dimension
from tillhouse.warehouse.fact import all_returned_orders, validate_distinct_versions
from tillhouse.warehouse.keys import check_keys
from tillhouse.warehouse.load import LINE_COUNTS
from tillhouse.warehouse.tables import (
    LINE_DIMENSIONS,
    REJECTED_LINES,
    REPAIRED_LINES,
    SALES_FACT,
)

# The outcome of each quarantined line in the latest run: either `loaded` or its rejection reason.
RELOAD_OUTCOMES = Table(
    "reload_outcomes", {**ORDERS.types, "manager_name": "string", "outcome": "string"}
)


def reload_rejected(
    returns: DataFrame, people: DataFrame, postal_areas: DataFrame, target: Target
) -> Release:
    """Repair and revalidate the quarantined lines of the warehouse in `target`, and load those that pass.

    Missing postal codes are imputed from the city's most populous postal area, and regions are normalized to
    the spelling in `people`. Lines that become identical are deduplicated. Existing facts and keys are unchanged.
    Nothing is published unless the fact, rejected and duplicate counts reconcile with the staged line count.
    """
    spark = target.spark
    with target.draft() as draft:
        repaired = match_reference_spelling(
            fill_by_population(draft.read(REJECTED_LINES), postal_areas),
            "region",
            people,
        )
        versions = repaired.groupBy(*ORDERS.columns).agg(
            F.sum("copies").alias("copies"), count("*").alias("merged")
        )
        versions = materialize(versions, "repaired-lines")
        validation = validate_distinct_versions(versions, people)
        is_valid = isnull("reason")
        valid_lines = validation.candidates.filter(is_valid)
        outcome_columns = {
            "manager_name": when(is_valid, col("manager_name")),
            "outcome": nvl("reason", lit("loaded")),
        }
        returned_orders, duplicate_count, *_ = run_concurrently(
            spark,
            lambda: all_returned_orders(returns, draft),
            lambda: versions.agg(total(col("merged") - 1)).first()[0],
            lambda: draft.replace(
                RELOAD_OUTCOMES, validation.candidates.withColumns(outcome_columns)
            ),
            lambda: draft.replace(REJECTED_LINES, validation.rejected()),
            partial(draft.append, REPAIRED_LINES, valid_lines),
            *(
                partial(extend_dimension, draft, dimension, valid_lines, people)
                for dimension in LINE_DIMENSIONS
            ),
        )
        draft.append(SALES_FACT, validation.facts(returned_orders, draft))
        counts = draft.notes[LINE_COUNTS]
        counts["repeats"] += duplicate_count
        processed_count = (
            check_keys(draft) + draft.read(REJECTED_LINES).count() + counts["repeats"]
        )
        require_equal(
            "Loaded, rejected and repeated lines", processed_count, counts["staged"]
        )
    return draft
