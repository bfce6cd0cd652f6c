from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from tests.llm.corpora import EDGE_CASE_TEXTS, awkward, collect_by_id, documents
from tillhouse.llm import language, queries
from tillhouse.llm.language import count_ngrams, build_language_profiles, with_language
from tillhouse.llm.tables import DOCUMENTS
from tillhouse.sources.inputs import read_input

EXAMPLES = [
    (
        "en",
        "The weather is rather nice, and they think that the others will walk to the shore with them.",
    ),
    (
        "de",
        "Das Wetter ist ziemlich schön, und sie denken, dass die anderen mit ihnen zum Ufer gehen.",
    ),
    (
        "ru",
        "Погода довольно хорошая, и они думают, что остальные пойдут с ними к берегу.",
    ),
    (None, "zzz zzz zzz"),
    ("xx", None),
]


def reference_profile(text, size):
    words = [
        "".join(chars)
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    ]
    counts = Counter(
        f" {w} "[pos : pos + n]
        for w in words
        for n in (1, 2, 3)
        for pos in range(len(w) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    return build_language_profiles(
        spark.createDataFrame(EXAMPLES, "lang string, text string"), size=100
    )


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    texts = [
        "They walk with the others.",
        "Die anderen denken schön!",
        "ОНИ ДУМАЮТ",
        "中文",
    ]
    predictions = collect_by_id(
        with_language(documents(spark, texts), profiles, text_profile_size=30)
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(4)] == [
        "en",
        "de",
        "ru",
        "de",
    ]
    for doc_id, text in enumerate(texts):
        lang_profile, text_profile = reference_profile(
            dict(EXAMPLES)[predictions[doc_id].lang_pred], 100
        ), reference_profile(text, 30)
        distance = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 100
            for rank, ngram in enumerate(text_profile)
        )
        assert predictions[doc_id].score == pytest.approx(
            1 - distance / (100 * len(text_profile))
        )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    expected = count_ngrams(EXAMPLES[1][1])
    monkeypatch.setattr(language, "SLAB_CHARACTERS", 7)
    assert [part.tolist() for part in count_ngrams(EXAMPLES[1][1])] == [
        part.tolist() for part in expected
    ]


def test_handles_edge_case_rows(spark, profiles):
    texts = ["the", "12 + ½ = ² 🙂", *EDGE_CASE_TEXTS]
    predictions = with_language(
        awkward(documents(spark, texts), "lang_pred", "score"), profiles
    ).collect()
    assert len(predictions) == len(texts) + 2
    assert sorted(
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    ) == [1, 2, 3, 4]
    assert all(0 <= row.score <= 1 for row in predictions)
    assert with_language(documents(spark, []), profiles).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    assert (
        with_language(
            documents(spark, ["text"]), build_language_profiles(documents(spark, []))
        )
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, sample_data):
    docs = read_input(spark, sample_data, DOCUMENTS)
    held_out_df = (
        queries.predicted_languages(spark, sample_data)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), avg(expr("int(lang = lang_pred)"))
    ).first()
    assert count > docs.count() / 4 and accuracy >= 0.98
