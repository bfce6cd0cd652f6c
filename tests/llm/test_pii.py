"""All addresses, numbers, names and credentials in this module are synthetic test data."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, awkward, documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.pii import (
    find_pii_spans,
    train_pii_model,
    predict_spans,
    redact,
    with_pii_spans,
)
from tillhouse.llm.pii_examples import generate_examples
from tillhouse.llm.pii_patterns import find_pattern_spans
from tillhouse.llm.semi_crf import Candidates, Model
from tillhouse.llm.tables import DOCUMENTS
from tillhouse.sources.inputs import read_input


def reference_spans(text):
    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(int(d) * (1 + i % 2), 10))
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def enumerate_segmentations(num_tokens, start=0):
    """Yield every segmentation into non-entity tokens (label 0) and entities of up to three tokens (label 1 or 2)."""
    if start == num_tokens:
        yield []
    for end in range(start + 1, min(start + 3, num_tokens) + 1):
        for label in (0, 1, 2) if end == start + 1 else (1, 2):
            yield from (
                [(start, end, label), *rest]
                for rest in enumerate_segmentations(num_tokens, end)
            )


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return train_pii_model(read_input(spark, sample_data, DOCUMENTS))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._+- (é", "b.c", "1.", "0", "256", "0000", "4111111111111111"]
        )
    ).map("".join)
)
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize("seed", range(20))
def test_crf_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    segments = [
        (start, end)
        for start in range(5)
        for end in range(start + 1, min(start + 3, 5) + 1)
    ]
    candidates = Candidates(*np.array(segments).T, np.arange(len(segments))[:, None])
    crf = Model(rng.normal(-seed / 5, 2, (len(segments), 2)), rng.normal(0, 1, (3, 3)))
    crf.transitions[0, 0] = 0
    paths = [
        (path, [0, *(label for _, _, label in path), 0])
        for path in enumerate_segmentations(5)
    ]
    paths = [
        ([entity for entity in path if entity[2]], labels) for path, labels in paths
    ]
    potentials = np.exp(
        [
            sum(
                crf.weights[segments.index((start, end)), label - 1]
                for start, end, label in entities
            )
            + crf.transitions[labels[:-1], labels[1:]].sum()
            for entities, labels in paths
        ]
    )
    assert crf.decode([candidates]) == paths[potentials.argmax()][0]

    marginals = np.zeros_like(crf.weights)
    transition_counts = np.zeros((3, 3))
    for (entities, labels), probability in zip(
        paths, potentials / potentials.sum(), strict=True
    ):
        np.add.at(transition_counts, (labels[:-1], labels[1:]), probability)
        for start, end, label in entities:
            marginals[segments.index((start, end)), label - 1] += probability
    for actual, expected in zip(
        crf.expectations([candidates]), (marginals, transition_counts), strict=True
    ):
        assert actual == pytest.approx(expected)


def test_model_without_patterns_is_accurate_on_held_out_examples(model):
    examples = list(
        generate_examples([generate_text(30, seed) for seed in range(50)], 500, seed=99)
    )
    expected = {
        (i, span) for i, example in enumerate(examples) for span in example.spans
    }
    predicted = {
        (i, span)
        for i, example in enumerate(examples)
        for span in predict_spans(example.text, model)
    }
    assert len(predicted & expected) >= 0.96 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "🙂 Write to jo.doe@example.com or call (415) 555-0132.",
            ["jo.doe@example.com", "(415) 555-0132"],
        ),
        ("Please ask Dr. Jane Roe about it", ["Jane Roe"]),
        (
            "No answer?\nThen try jroe [at] example [dot] com",
            ["jroe [at] example [dot] com"],
        ),
        (
            "The form shows SSN 987-65-4320 and 12 Elm Street as well",
            ["987-65-4320", "12 Elm Street"],
        ),
        (
            "pay to DE89 3704 0044 0532 0130 00 by Friday",
            ["DE89 3704 0044 0532 0130 00"],
        ),
        (f'then set token = "{"0a1b2c3d4e" * 4}" there', ["0a1b2c3d4e" * 4]),
        (
            "Version 2.0 came out on 2019-03-07 at 10:45 and cost $12.50, up 3% from 1,200 in 2018.",
            [],
        ),
        (
            f"See commit {'0a1b2c3d4e' * 4}, order 4111111111111112 and build 10.4.1000.7 for CC BY-NC 4.0.",
            [],
        ),
    ],
)
def test_finds_pii_in_handwritten_examples(model, text, expected):
    assert [
        text[start:end] for _, start, end, _ in find_pii_spans(text, model)
    ] == expected


def test_edge_case_rows_are_fully_scanned_and_redacted(spark, model):
    texts = [
        "from 10.0.0.1",
        *EDGE_CASE_TEXTS,
        "7" * 50_000 + "@",
        "1.2.3." + "0" * 9000,
        EDGE_CASE_TEXTS[-1] + " a@example.org",
    ]
    docs = awkward(documents(spark, texts), "pii", "masked", "row")
    rows = with_pii_spans(docs, model).collect()
    assert Counter(
        span.kind for row in rows for span in row.pii if span.by_pattern
    ) == {"ip": 4, "email": 1}
    redacted_df = redact(docs, model)
    assert redacted_df.columns == docs.columns
    expected = [
        "from [IP]",
        *EDGE_CASE_TEXTS,
        texts[-3],
        "[IP]",
        EDGE_CASE_TEXTS[-1] + " [EMAIL]",
    ]
    assert [row.text == expected[row.doc_id or 0] for row in redacted_df.collect()] == [
        True
    ] * (len(texts) + 2)


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        with_pii_spans(empty_df, train_pii_model(empty_df, generated=50)).collect()
        == []
    )


def test_query_preserves_pattern_spans_and_adds_only_true_positives(spark, sample_data):
    rows = (
        queries.personal_data(spark, sample_data)
        .join(read_input(spark, sample_data, DOCUMENTS), "doc_id")
        .collect()
    )
    for row in rows:
        spans = reference_spans(row.text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        # The regex patterns miss credentials and any value adjacent to another number.
        true_spans = {
            ("secret", *match.span(1))
            for match in re.finditer(r'token = "(\w+)"', row.text)
        }
        for word in re.finditer(r"\+1 \(\d+\) [\d-]+|\S*[0-9@]\S*", row.text):
            true_spans |= {
                (kind, word.start() + start, word.start() + end)
                for kind, start, end in reference_spans(word[0])
            }
        missed_spans = (
            span
            for span in true_spans
            if not any(start < span[2] and span[1] < end for _, start, end in spans)
        )
        assert set(row.spans.split(",")) - {""} == {
            *serialized_spans,
            *(f"{kind}:{start}:{end}" for kind, start, end in missed_spans),
        }
