"""Quality filtering rules with thresholds calibrated to bound the false rejection rate.

Based on Angelopoulos et al., "Learn then Test" (2021). The rules define a sequence of increasingly strict
levels that is fixed before any label is seen, so all labelled documents serve as a holdout set. For each
stratum, levels are tested from most lenient to strictest with an exact binomial test of the null hypothesis
"the false rejection rate exceeds the limit", stopping at the first level that cannot be certified.
Fixed-sequence testing needs no multiple-testing correction within a stratum, and a Bonferroni correction
is applied across strata. Any certified level is safe to use; the one with the fewest misclassifications is selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from tillhouse.llm.quality_signals import SIGNAL_COLUMNS, with_quality_signals
from tillhouse.llm.steps import settle

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Level 0 rejects nothing, and levels 1 to NUM_LEVELS run from each rule's mild cutoff to its strict one.
NUM_LEVELS = 40
POOLED_STRATUM = "(pooled)"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text when the signal ratio `part / whole` exceeds a cutoff."""

    name: str
    part: str
    whole: str
    mild: float
    strict: float

    def cutoffs(self) -> list[float]:
        """Return the geometrically decreasing cutoffs for levels 1 to `NUM_LEVELS`."""
        return np.geomspace(self.mild, self.strict, NUM_LEVELS).tolist()

    def first_rejecting_level(self) -> Column:
        """Return the lowest level at which the rule rejects a row, or `NUM_LEVELS + 1` if it never does."""
        ratio = coalesce(try_divide(self.part, self.whole), lit(0.0))
        levels_passed = size(
            F.filter(lit(self.cutoffs()), lambda cutoff: ratio <= cutoff)
        )
        return when(ratio <= self.strict, NUM_LEVELS).otherwise(levels_passed) + 1


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.5, 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.9, 0.12),
    QualityRule("punctuation", "n_punctuation", "word_chars", 0.8, 0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.95, 0.3),
    QualityRule("doubled_words", "n_doubled_words", "n_words", 0.8, 0.1),
)


@dataclass(frozen=True)
class RiskConstraint:
    """With probability `confidence`, the rules reject at most a `false_rejection` fraction of the good documents
    that pass the base checks, in all strata simultaneously. Assumes the labelled documents are a random sample.

    A group needs `min_good_labels` to form its own stratum. Smaller groups have too little statistical power,
    so they are pooled with the null group, and the guarantee holds for the pooled stratum as a whole.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    min_good_labels: int = 150


CALIBRATION_SCHEMA = pa.schema(
    {
        "stratum": pa.string(),
        "level": pa.int32(),
        "cutoffs": pa.map_(pa.string(), pa.float64()),
        "n_good": pa.int64(),
        "n_good_rejected": pa.int64(),
        "n_bad": pa.int64(),
        "n_bad_rejected": pa.int64(),
        "risk_bound": pa.float64(),
    }
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    group_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    constraint: RiskConstraint = RiskConstraint(),
) -> DataFrame:
    """Evaluate the quality rules on `docs`, with cutoffs calibrated on `labels` for each value of `group_col`.

    Returns `doc_id`, the quality signals, `base_failed` (under 20 words, or over 30% of them in repeated
    n-grams), `kept`, `failed_rules`, `stratum` and `risk_bound`, the upper bound on the stratum's false rejection rate.

    Null or empty text fails the base checks. Every row is evaluated, including duplicates and rows with a null
    id. With too few labels, only the base checks apply. Other columns in either table are ignored.
    """
    signals = settle(
        _with_base_checks(docs.select("doc_id", "text", _group_key(group_col))).drop(
            "text"
        ),
        "quality-signals",
    )
    results = _apply_rules(
        signals, _calibrate(signals, labels, rules, constraint), rules
    )
    return results.select(
        "doc_id",
        *SIGNAL_COLUMNS[:5],
        "base_failed",
        "kept",
        *SIGNAL_COLUMNS[5:],
        "failed_rules",
        "stratum",
        "risk_bound"
    )


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    group_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    constraint: RiskConstraint = RiskConstraint(),
) -> DataFrame:
    """Return one row per stratum with the selected `level`, its `cutoffs`, label counts and `risk_bound`.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other values are treated as unlabelled, and a
    document with both labels is treated as good.
    """
    # Compute signals before joining the labels so that the join shuffles counts rather than text.
    return _calibrate(
        _with_base_checks(docs.select("doc_id", "text", _group_key(group_col))),
        labels,
        rules,
        constraint,
    )


def filter_by_quality(
    docs: DataFrame,
    calibration: DataFrame,
    group_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows of `docs` that pass the base checks and calibrated rules, preserving all columns."""
    signals = _with_base_checks(
        docs.select(struct("*").alias("row"), _group_key(group_col)).withColumn(
            "text", col("row.text")
        )
    )
    return _apply_rules(signals, calibration, rules).where("kept").select("row.*")


def _group_key(group_col: str) -> Column:
    return coalesce(col(group_col).cast("string"), lit(POOLED_STRATUM)).alias("group")


def _with_base_checks(docs: DataFrame) -> DataFrame:
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return with_quality_signals(docs).withColumn("base_failed", failed)


def _calibrate(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule],
    constraint: RiskConstraint,
) -> DataFrame:
    first_rejecting_level = array_min(
        array(*(rule.first_rejecting_level() for rule in rules))
    )
    valid_labels = labels.select("doc_id", "quality").where("quality IN (0, 1)")
    holdout = (
        signals.where("NOT base_failed")
        .join(
            valid_labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")),
            "doc_id",
        )
        .groupBy("doc_id", "group", "good")
        .agg(F.min(first_rejecting_level).alias("rejected_from"))
    )
    histogram = settle(
        holdout.groupBy("group", "good", "rejected_from").count(), "quality-histogram"
    )
    large_groups = (
        histogram.where("good")
        .groupBy("group")
        .agg(F.sum("count").alias("labels"))
        .where(col("labels") >= constraint.min_good_labels)
        .select("group", col("group").alias("stratum"))
    )
    stratum_histogram = (
        histogram.join(large_groups, "group", "left")
        .groupBy(
            coalesce("stratum", lit(POOLED_STRATUM)).alias("stratum"),
            "good",
            "rejected_from",
        )
        .agg(F.sum("count").alias("count"))
    )
    significance = (1 - constraint.confidence) / max(
        stratum_histogram.select("stratum").distinct().count(), 1
    )
    calibration = stratum_histogram.groupBy("stratum").applyInArrow(
        lambda table: _choose_level(
            rules, constraint.false_rejection, significance, table
        ),
        from_arrow_schema(CALIBRATION_SCHEMA),
    )
    return settle(calibration, "quality-cutoffs")


def _choose_level(
    rules: Sequence[QualityRule],
    max_risk: float,
    significance: float,
    histogram: pa.Table,
) -> pa.Table:
    is_good, levels, counts = (
        histogram[name].to_numpy() for name in ("good", "rejected_from", "count")
    )
    good_rejected, bad_rejected = (
        np.cumsum(np.bincount(levels[mask], counts[mask], NUM_LEVELS + 2)).astype(
            np.int64
        )
        for mask in (is_good, ~is_good)
    )
    best_level = select_best_certified_level(
        good_rejected, bad_rejected, max_risk, significance
    )
    row = {
        "stratum": histogram["stratum"][0].as_py(),
        "level": best_level,
        "cutoffs": {
            rule.name: rule.cutoffs()[best_level - 1] for rule in rules if best_level
        },
        "n_good": good_rejected[-1],
        "n_good_rejected": good_rejected[best_level],
        "n_bad": bad_rejected[-1],
        "n_bad_rejected": bad_rejected[best_level],
        "risk_bound": (
            clopper_pearson_upper_bound(
                good_rejected[best_level], good_rejected[-1], significance
            )
            if best_level
            else 0.0
        ),
    }
    return pa.Table.from_pylist([row], CALIBRATION_SCHEMA)


def select_best_certified_level(
    good_rejected: np.ndarray,
    bad_rejected: np.ndarray,
    max_risk: float,
    significance: float,
) -> int:
    """Return the certified level with the fewest errors. Ties go to the middle level, for margin on both sides.

    Each array holds the number of labelled documents rejected at each level, followed by the total count.
    """
    trials = good_rejected[-1]
    candidates = range(1, len(good_rejected) - 1)
    certified = [
        0,
        *takewhile(
            lambda level: binomial_cdf(good_rejected[level], trials, max_risk)
            <= significance,
            candidates,
        ),
    ]
    errors = good_rejected[certified] + bad_rejected[-1] - bad_rejected[certified]
    best_levels = np.flatnonzero(errors == errors.min())
    return int(best_levels[len(best_levels) // 2])


def _apply_rules(
    signals: DataFrame, calibration: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    params = struct("stratum", "level", "risk_bound")
    group_params = calibration.select(
        col("stratum").alias("group"), params.alias("own")
    )
    pooled_params = (
        calibration.where(col("stratum") == POOLED_STRATUM).select(params).scalar()
    )
    default_params = struct(
        lit(POOLED_STRATUM).alias("stratum"),
        lit(0).alias("level"),
        lit(0.0).alias("risk_bound"),
    )
    failed_rules = [
        when(rule.first_rejecting_level() <= col("level"), rule.name) for rule in rules
    ]
    return (
        signals.join(group_params, "group", "left")
        .withColumn("choice", coalesce("own", pooled_params, default_params))
        .select(*signals.columns, "choice.*")
        .withColumn("failed_rules", concat_ws(",", *failed_rules))
        .withColumn("kept", ~col("base_failed") & (col("failed_rules") == ""))
    )
