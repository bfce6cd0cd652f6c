import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    awkward,
    collect_by_id,
    documents,
    generate_text,
    replace_words,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.superminhash import EMPTY, choose_rows_per_band, compute_signatures
from tillhouse.llm.union_find import compute_component_roots
from tillhouse.llm.words import mix64, odd_constant


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_groups(texts, shingle_size, threshold_pct):
    shingles = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in pairs
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    components = reference_components(range(len(shingles)), edges)
    return {
        node: (node, len(shingles[node]), root, node == root)
        for node, root in components.items()
    }


def reference_signature(elements, num_slots):
    """Compute a SuperMinHash signature with a full permutation per element and no early termination."""
    signature = [int(EMPTY)] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for step in range(num_slots):
            random_bits = int(mix64(np.array([element ^ odd_constant(step)]))[0])
            swap_index = step + ((random_bits % 2**32) * (num_slots - step) >> 32)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            signature[permutation[step]] = min(
                signature[permutation[step]], step << 32 | random_bits >> 32
            )
    return signature


def test_early_termination_does_not_change_signatures():
    sets = [mix64(np.arange(size) + 1000 * size) for size in (0, 1, 2, 7, 40, 150)]
    assert compute_signatures(sets, 16).tolist() == [
        reference_signature(elements, 16) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(3000 * 20)).reshape(3000, 20)
    estimates = (
        compute_signatures(list(unions[:, :15]), 64)
        == compute_signatures(list(unions[:, 5:]), 64)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 64


def test_rows_per_band_depends_on_similarity_threshold():
    assert [
        choose_rows_per_band(192, similarity, 1e-6) for similarity in (0.8, 0.85)
    ] == [5, 6]
    with pytest.raises(ValueError, match="too few"):
        choose_rows_per_band(4, 0.5, 1e-6)


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(3, 85, block_documents=8), SimilarityConfig(5, 80)]
)
def test_groups_match_brute_force_near_threshold(spark, likeness):
    rng, base_text = Random(5), generate_text(120, 1)
    variants = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 5)), f"m{n}x")
        for n in range(90)
    ]
    edit_chain = [
        replace_words(generate_text(120, 2), range(0, 8 * num_edits, 8))
        for num_edits in range(14)
    ]
    texts = [
        *variants,
        *edit_chain,
        *[generate_text(30, 3), generate_text(30, 3).upper()] * 40,
        *(generate_text(25, seed) for seed in range(10, 40)),
    ]
    rng.shuffle(texts)
    expected = reference_groups(texts, likeness.shingle_words, likeness.percent)
    assert (
        collect_by_id(find_near_duplicate_groups(documents(spark, texts), likeness))
        == expected
    )


def test_groups_handle_edge_case_rows(spark):
    threshold_words = generate_text(22, 4).split()
    texts = [
        "two words",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(threshold_words),
        " ".join(threshold_words[:19]),
    ]
    texts += [
        replace_words(EDGE_CASE_TEXTS[-1], range(0, 120_000, 50)),
        "again again again",
    ]
    docs = awkward(documents(spark, texts), "pivot", "kept", "component_id", "bands")
    rows = find_near_duplicate_groups(docs, SimilarityConfig(3, 85)).collect()
    assert len(rows) == len(texts) + 1
    assert {row.doc_id: row for row in rows} == reference_groups(texts, 3, 85) | {
        None: (None, 1, None, True)
    }


def test_drop_near_duplicates_preserves_columns_and_keeps_one_row_per_group(spark):
    docs = awkward(documents(spark, ["a b", "A  b", "c", None, None]), "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        2,
        3,
        4,
        None,
    ]
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_union_find_merges_components_across_tasks(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((100, n) for n in range(101, 160)),
        (200, 201),
    ]
    Random(2).shuffle(edges)
    roots_df = compute_component_roots(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    assert dict(roots_df.collect()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_query_matches_sql(spark, sample_data):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_data),
        sample_data,
        sql.NEAR_DUPLICATE_GROUPS,
    )
