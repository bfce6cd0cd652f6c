"""Predefined corpus queries. Each takes a Spark session and a data directory, and applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillhouse.llm import (
    decontamination,
    html_text,
    language,
    licenses,
    mixing,
    near_duplicates,
    pii,
    quality_rules,
)
from tillhouse.llm.license_templates import FAMILY_NAMES
from tillhouse.llm.pii_patterns import PATTERNS
from tillhouse.llm.repeated_passages import remove_duplicate_substrings
from tillhouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tillhouse.sources.inputs import read_input

# Assign source weights 1, 2 and 3 round-robin. The target mix size equals the corpus size.
STANDARD_MIX = mixing.MixConfig(mixing.round_robin_weights([1, 2, 3]))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    return quality_rules.evaluate_quality(
        read_input(spark, data_dir, DOCUMENTS), read_input(spark, data_dir, LABELS)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best match score and mention positions for the four license families."""

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans.label)), ",")

    spans = col("spans")
    family_spans = F.filter(spans, lambda span: span.template < len(FAMILY_NAMES))
    return licenses.scan_licenses(read_input(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        size(family_spans).cast("long").alias("n_base"),
        array_min(family_spans.first_word).alias("first_word"),
        array_max(family_spans.first_word).alias("last_word"),
        format_labels(family_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans.score), lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on 3-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.find_near_duplicate_groups(
        read_input(spark, data_dir, DOCUMENTS), config
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus; the rest is `held_out`."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_input(spark, data_dir, DOCUMENTS).withColumn("held_out", held_out)
    profiles = language.build_language_profiles(docs.filter("NOT held_out"))
    return language.with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_input(spark, data_dir, DOCUMENTS)
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)
    return pii.with_pii_spans(docs, pii.train_pii_model(docs)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, allowing for some word substitutions."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    benchmark = read_input(spark, data_dir, BENCHMARK)
    return decontamination.detect_contamination(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = html_text.with_main_text(read_input(spark, data_dir, PAGES))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of its remaining bytes."""
    return remove_duplicate_substrings(read_input(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in the standard mix, along with its source's size and target."""
    return mixing.plan_mix(read_input(spark, data_dir, DOCUMENTS), STANDARD_MIX).usage()
