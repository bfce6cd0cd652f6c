import re
from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    awkward,
    collect_by_id,
    documents,
    generate_text,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from tillhouse.llm.quality_rules import (
    NUM_LEVELS,
    POOLED_STRATUM,
    select_best_certified_level,
    calibrate,
    evaluate_quality,
    filter_by_quality,
)
from tillhouse.llm.quality_signals import SIGNAL_COLUMNS, count_signals
from tillhouse.llm.tables import LABELS
from tillhouse.sources.inputs import read_input


def reference_signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labels(spark, quality_labels):
    return spark.createDataFrame(
        [(doc_id, quality, None) for doc_id, quality in quality_labels], LABELS.ddl
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "é# ", "\r\n", " "]), max_size=50
        ).map("".join)
    )
)
def test_signals_match_reference(texts):
    signals = count_signals(pa.array(texts, pa.string()))
    assert list(zip(*(signals[name] for name in SIGNAL_COLUMNS[:5]), strict=True)) == [
        reference_signals(text) for text in texts
    ]


@pytest.mark.parametrize(
    "events, trials", [(0, 1), (0, 59), (3, 40), (17, 300), (5, 5)]
)
def test_binomial_cdf_and_upper_bound_match_exact_values(events, trials):
    rate = Fraction(1, 20)
    exact = sum(
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert binomial_cdf(events, trials, 0.05) == pytest.approx(float(exact), rel=1e-9)
    assert clopper_pearson_upper_bound(0, trials, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / trials)
    )


def test_risk_bound_holds_when_stricter_levels_reject_more_bad_documents():
    rng = np.random.default_rng(1)
    true_risks = np.append(np.linspace(0, 0.2, NUM_LEVELS + 1), 1)
    bad_rejected = np.arange(NUM_LEVELS + 2) * 1000
    good_rejected = np.cumsum(
        rng.multinomial(600, np.diff(true_risks, prepend=0), size=2000), axis=1
    )
    risks = true_risks[
        [
            select_best_certified_level(sample, bad_rejected, 0.05, 0.05)
            for sample in good_rejected
        ]
    ]
    assert (risks > 0.05).mean() <= 0.05
    assert risks.mean() > 0.02


def test_cutoffs_are_calibrated_per_stratum(spark):
    def make_symbol_text(seed, interval):
        return " ".join(
            word + "#" * (i % interval == 0)
            for i, word in enumerate(generate_text(40, seed).split())
        )

    examples = [
        *((generate_text(40, seed), "en", 1) for seed in range(160)),
        *((make_symbol_text(seed, 2), "en", 0) for seed in range(20)),
        *((make_symbol_text(seed, 2), "code", 1) for seed in range(160)),
        *(
            (make_symbol_text(seed, 1).replace("#", "###"), "code", 0)
            for seed in range(20)
        ),
        *((generate_text(40, seed), None, 1) for seed in range(10)),
        *((make_symbol_text(seed, 1), "rare", 0) for seed in range(10)),
    ]
    rows = [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(examples)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).withColumn("kept", lit("mine"))
    calibration_df = calibrate(
        docs, labels(spark, enumerate(quality for _, _, quality in examples))
    )
    strata = collect_by_id(calibration_df, "stratum")
    assert strata["en"].cutoffs["symbols"] < strata["code"].cutoffs["symbols"]
    assert strata["en"].risk_bound == pytest.approx(1 - (0.05 / 3) ** (1 / 160))
    assert strata[POOLED_STRATUM].level == 0, "ten good labels certify nothing"
    accepted_rows = filter_by_quality(docs, calibration_df).collect()
    assert {row.doc_id for row in accepted_rows} == {
        *range(160),
        *range(180, 340),
        *range(360, 380),
    }
    assert {row.kept for row in accepted_rows} == {"mine"}


def test_every_edge_case_row_is_evaluated(spark):
    texts = [generate_text(50, 0), *EDGE_CASE_TEXTS]
    docs = awkward(
        documents(spark, texts), "n_words", "kept", "group", "level", "quality"
    )
    rows = evaluate_quality(
        docs, labels(spark, [(0, 1), (0, 0), (1, None), (None, 1), (99, 1)])
    ).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row[1:6] == reference_signals(texts[row.doc_id or 0])
        assert (
            row.kept
            == (not row.base_failed)
            == (row.doc_id in (None, 0, len(texts) - 1))
        )


def test_empty_tables(spark):
    assert evaluate_quality(documents(spark, []), labels(spark, [])).collect() == []


def test_query_matches_sql_and_labels(spark, sample_data):
    result_df = queries.quality_verdicts(spark, sample_data)
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), sample_data, sql.BASE_QUALITY_SIGNALS
    )
    labeled_df = result_df.filter("NOT base_failed").join(
        read_input(spark, sample_data, LABELS), "doc_id"
    )
    retention_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05
