import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    awkward,
    collect_by_id,
    documents,
    generate_text,
)
from tillhouse.llm import anchors, queries, repeated_passages
from tillhouse.llm.repeated_passages import remove_duplicate_substrings
from tillhouse.llm.suffix_array import build_lcp_array, build_suffix_array
from tillhouse.llm.tables import DOCUMENTS
from tillhouse.llm.words import Texts
from tillhouse.sources.inputs import read_input


def reference_remove_passages(texts, length=100):
    seen, results = set(), {}
    for doc_id, text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            deduplicated,
        )
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"a" * 20])).map(
        b"".join
    ),
    st.integers(1, 50),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(data, depth):
    suffixes = build_suffix_array(data, depth)
    assert sorted(suffixes.tolist()) == list(range(len(data)))
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
    ]
    assert build_lcp_array(data, suffixes, depth).tolist() == expected_lcp


@pytest.mark.parametrize("size", [32, 83, 100])
def test_each_window_has_one_content_defined_anchor(monkeypatch, size):
    monkeypatch.setattr(anchors, "SLAB_WINDOWS", 37)
    texts = [
        generate_text(80, 1),
        "",
        "short",
        "ab" * 900,
        generate_text(9, 2) + generate_text(80, 1)[50:],
        "x" * 100,
        generate_text(60, 3),
    ]
    runs = anchors.compute_anchor_runs(Texts.of(pa.array(texts)), 100, size)
    windows = []
    anchors_by_window = defaultdict(list)
    anchor_counts = Counter()
    for text_index, anchor, start, num_windows, occurrences in zip(
        *runs.values(), strict=True
    ):
        anchor_counts[anchor] += occurrences
        for offset in range(start, start + num_windows):
            windows.append((text_index, offset))
            anchors_by_window[texts[text_index][offset : offset + 100]].append(anchor)
    assert windows == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 99)
    ]
    assert all(
        len(set(hashes)) == 1 and (len(hashes) == 1 or anchor_counts[hashes[0]] > 1)
        for hashes in anchors_by_window.values()
    )
    assert anchor_counts[anchors_by_window[texts[-1][:100]][0]] == 1


@pytest.mark.parametrize("length, crowd", [(100, 1024), (100, 3), (12, 5)])
def test_removal_matches_brute_force(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeated_passages, "BLOCK_SNIPPETS", 64)
    rng = Random(length + crowd)
    passages = [
        generate_text(rng.randint(5, 40), seed).replace("a", "ä") for seed in range(12)
    ] + ["ha " * 70, "z" * 130]
    texts = [generate_text(40, 99)] * 60
    for seed in range(120):
        parts = [
            rng.choice(passages)[rng.randrange(9) :]
            + generate_text(rng.randrange(3), seed)
            for _ in range(3)
        ]
        texts.append("".join(parts))
    rng.shuffle(texts)
    result_df = remove_duplicate_substrings(documents(spark, texts), length, crowd)
    assert collect_by_id(result_df) == reference_remove_passages(
        enumerate(texts), length
    )


def test_removal_handles_edge_case_rows(spark):
    base_text = generate_text(40, 1)
    texts = [
        base_text,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][-5000:],
        base_text[:99],
        base_text[:100],
        base_text[:60],
        base_text[60:120],
    ]
    docs = awkward(documents(spark, texts), "bytes", "start", "kept", "ranges")
    rows = remove_duplicate_substrings(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {row.doc_id: row for row in rows} == reference_remove_passages(
        enumerate(texts)
    ) | reference_remove_passages([(None, base_text)])
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_data):
    texts = sorted(
        read_input(spark, sample_data, DOCUMENTS).select("doc_id", "text").collect()
    )
    assert collect_by_id(queries.repeated_passages(spark, sample_data)) == {
        doc_id: (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated in reference_remove_passages(
            texts
        ).values()
    }


def test_windows_shared_by_near_duplicates_are_not_compared_again(spark, monkeypatch):
    base_text = generate_text(60, 1)
    original_compare = repeated_passages._compare
    window_counts = []
    texts = [base_text[:i] + "#" + base_text[i + 1 :] for i in range(len(base_text))]

    def spy_on_compare(snippets, length):
        window_counts.append(snippets.groupBy().sum("windows").first()[0] or 0)
        return original_compare(snippets, length)

    monkeypatch.setattr(repeated_passages, "_compare", spy_on_compare)
    assert collect_by_id(
        remove_duplicate_substrings(documents(spark, texts), crowd=64)
    ) == reference_remove_passages(enumerate(texts))
    assert 0 < sum(window_counts[1:]) < window_counts[0] / 8
