"""Parquet string columns can contain invalid UTF-8, which must not fail a job."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, generate_text
from tillhouse.llm import pii
from tillhouse.llm.decontamination import detect_contamination
from tillhouse.llm.html_text import with_main_text
from tillhouse.llm.language import build_language_profiles, with_language
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.quality_signals import SIGNAL_COLUMNS, with_quality_signals
from tillhouse.llm.steps import sanitize_utf8
from tillhouse.llm.tables import BENCHMARK

BENCHMARK_ITEM = generate_text(20, 1)
# Synthetic texts (the email address is fake), corrupted by an invalid byte, Latin-1, a surrogate and a truncated character.
INVALID_UTF8_TEXTS = [
    b"\xff " + BENCHMARK_ITEM.encode(),
    b"caf\xe9 jo@example.com",
    b"MIT License \xed\xa0\x80 page 7 \xe2\x82",
]


def languages(docs):
    return with_language(
        docs, build_language_profiles(docs.withColumn("lang", docs.text))
    ).select("lang_pred", "score")


OPERATORS = {
    "quality": lambda docs: with_quality_signals(docs).select(*SIGNAL_COLUMNS),
    "licenses": scan_licenses,
    "language": languages,
    "benchmark": lambda docs: detect_contamination(
        docs, docs.sparkSession.createDataFrame([(0, BENCHMARK_ITEM)], BENCHMARK.ddl)
    ),
    "pages": lambda docs: with_main_text(docs.selectExpr("text AS html")).select(
        "text"
    ),
}


@pytest.fixture
def corrupted(spark):
    binary_df = spark.createDataFrame(
        list(enumerate(INVALID_UTF8_TEXTS)), "doc_id long, text binary"
    ).coalesce(1)
    return binary_df.withColumn("text", col("text").cast("string"))


def test_sanitize_utf8_replaces_only_invalid_bytes_in_string_arrays():
    raw = pa.array([None, b"", "été".encode(), INVALID_UTF8_TEXTS[1]])
    assert sanitize_utf8(raw.view(pa.string())).to_pylist() == [
        None,
        "",
        "été",
        "caf\ufffd jo@example.com",
    ]
    assert sanitize_utf8(raw) is raw


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_bytes_are_decoded_as_replacement_characters(spark, corrupted, name):
    sanitized_df = documents(
        spark,
        [text.decode(errors="replace") for text in INVALID_UTF8_TEXTS],
        partitions=1,
    )
    assert sorted(OPERATORS[name](corrupted).collect()) == sorted(
        OPERATORS[name](sanitized_df).collect()
    )


def test_redaction_preserves_bytes_of_texts_without_pii(corrupted):
    redacted_df = pii.redact(corrupted, pii.train_pii_model(corrupted)).select(
        col("text").cast("binary")
    )
    assert [row.text for row in redacted_df.collect()] == [
        INVALID_UTF8_TEXTS[0],
        "caf\ufffd [EMAIL]".encode(),
        INVALID_UTF8_TEXTS[2],
    ]
