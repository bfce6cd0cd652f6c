import re

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    awkward,
    collect_by_id,
    documents,
    generate_text,
    replace_words,
)
from tillhouse.llm import licenses, queries, sql
from tillhouse.llm.license_templates import NOTICES, Template
from tillhouse.llm.licenses import scan_licenses

NOTICE_TEXTS = {template.label: template.text for template in NOTICES}


def summarize_spans(row):
    return [
        (span.label, span.first_word, span.last_word, round(span.score, 2))
        for span in row.spans
    ]


def test_matches_notices_with_insertions_deletions_and_substitutions(spark):
    words = generate_text(50, 1).split()
    edited_words = [
        *words[:10],
        "added",
        "twice",
        *words[10:25],
        *words[26:40],
        "other",
        *words[41:],
    ]
    texts = [
        f"{generate_text(7, 2)} {' '.join(words).upper()}, {generate_text(9, 3)}",
        f"{generate_text(7, 2)} {' '.join(edited_words)} {generate_text(30, 3)}",
        " ".join(words * 2),
        " ".join(words[:30]),
        " ".join(words[25:] + words[:25]),
    ]
    results = collect_by_id(
        scan_licenses(documents(spark, texts), [Template("own", " ".join(words), 0.8)])
    )
    assert [summarize_spans(results[doc_id]) for doc_id in range(5)] == [
        [("own", 7, 56, 1.0)],
        [("own", 7, 57, round(48 / 51, 2))],
        [("own", 0, 49, 1.0), ("own", 50, 99, 1.0)],
        [],
        [],
    ]


def test_selects_best_match_among_similar_templates(spark):
    texts = [
        f"/*\n * {text}\n */".replace(", ", ",\n * ") for text in NOTICE_TEXTS.values()
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts), NOTICES))
    assert [
        [label for label, *_ in summarize_spans(results[doc_id])]
        for doc_id in range(len(texts))
    ] == [[x] for x in NOTICE_TEXTS]


def test_selects_best_match_for_thousands_of_notices_in_one_document(spark):
    notice_text = generate_text(20, 1)
    num_copies = 5000
    templates = [
        Template("own", notice_text, 0.8),
        Template("rival", replace_words(notice_text, [5], "other"), 0.8),
    ]
    (result,) = scan_licenses(
        documents(spark, [f"{replace_words(notice_text, [12])} " * num_copies]),
        templates,
    ).collect()
    assert summarize_spans(result) == [
        ("own", 20 * i, 20 * i + 19, 0.95) for i in range(num_copies)
    ]


def test_non_broadcast_fallback_returns_same_spans_without_shuffling_text(
    spark, settings, monkeypatch
):
    docs = awkward(
        documents(spark, ["MIT License", *NOTICE_TEXTS.values(), *EDGE_CASE_TEXTS]),
        "cell",
        "bits",
    )
    expected = sorted(scan_licenses(docs).collect(), key=str)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", 100)
    result_df = scan_licenses(docs)
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    shuffled_columns = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert "gram#" in shuffled_columns and not re.search(
        r"\b(words|text)#", shuffled_columns
    )
    assert sorted(result_df.collect(), key=str) == expected


def test_returns_one_result_per_edge_case_row(spark):
    docs = awkward(
        documents(spark, ["MIT License", *EDGE_CASE_TEXTS]),
        "words",
        "at",
        "size",
        "template",
        "spans",
    )
    results = scan_licenses(docs).collect()
    assert len(results) == len(EDGE_CASE_TEXTS) + 3
    for row in results:
        assert [span.label for span in row.spans] == (
            ["mit"] if row.doc_id in (0, None) else []
        )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_plan_has_one_file_scan_and_one_hash_shuffle(spark, sample_data):
    plan = (
        queries.license_findings(spark, sample_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1


def test_license_findings_query_matches_sql(spark, sample_data, tmp_path):
    license_variants = [
        "cc by CC-BY cc_by cc cc by by",
        "GNU General\nPublic  License; gnu general public licence, Apache Licensed, apache license",
        "MIT License émit license mit licenseé K MİT license MIT.LICENSE",
        "the gnu general public",
    ]
    documents(spark, [*license_variants, *EDGE_CASE_TEXTS[:-1]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (str(tmp_path), sample_data):
        findings_df = queries.license_findings(spark, data_dir).cache()
        assert_matches_sql(
            findings_df.drop("labels", "score"), data_dir, sql.LICENSE_FAMILY_MENTIONS
        )
        for row in findings_df.collect():
            assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            assert (0 < row.score <= 1) == bool(row.labels)
        findings_df.unpersist()
