from collections import Counter, defaultdict
from math import comb
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, awkward, documents, generate_text
from tillhouse.llm import queries, sql
from tillhouse.llm.hypergeometric import (
    SOURCES_PER_GROUP,
    sample_hypergeometric,
    split_quotas,
)
from tillhouse.llm.mixing import (
    MixConfig,
    build_mixed_corpus,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)

SMALL_BLOCK_CONFIG = MixConfig(
    round_robin_weights([1, 2, 3]), block_words=16, shard_blocks=20
)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            source: 3 * sizes[source]
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_meets_targets(usage_rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in usage_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in usage_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        full_epochs = sampled_sizes[row.source] // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(1)
    counts = {"B": 150, "a": 2, "b": 11, "z": 30, "é": 25, "￿": 1, "🙂": 20, None: 12}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng.randrange(50), doc_id), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        [*rows, (-1, None, "empty")], "doc_id long, text string, source string"
    )


@pytest.mark.parametrize(
    "total, marked, draws",
    [(20, 7, 12), (10, 10, 4), (9, 0, 3), (1, 1, 0), (3000, 1000, 1500)],
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, draws):
    sample_col = sample_hypergeometric(
        *(lit(value).cast("long") for value in (total, marked, draws)),
        (col("id") + 0.5) / 500,
    )
    counts = Counter(
        outcome for (outcome,) in spark.range(500).select(sample_col).collect()
    )
    for outcome in range(draws + 1):
        probability = (
            comb(marked, outcome)
            * comb(total - marked, draws - outcome)
            / comb(total, draws)
        )
        assert abs(counts[outcome] - 500 * probability) <= 1


@pytest.mark.parametrize(
    "quotas, shards",
    [([30_000, 0, 59_999, 5, 1], 300), ([4 * 10**9, 8 * 10**9], 3), ([2], 1)],
)
def test_split_quotas_assigns_each_draw_exactly_once(spark, quotas, shards):
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_no int, quota long"
    )
    rows = split_quotas(quotas_df, shards, seed=7).collect()
    source_offsets, shard_sizes = Counter(), Counter()
    for shard, source, start, count in sorted(rows):
        assert start == source_offsets[source]
        source_offsets[source] += count
        shard_sizes[shard] += count
    assert [source_offsets[source] for source in range(len(quotas))] == quotas
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    if shards > 100:
        assert np.var(
            [row["count"] for row in rows if row.source_no == 0]
        ) == pytest.approx(300 * 2 / 9, rel=0.25)


def test_sources_meet_targets_regardless_of_partitioning(skewed):
    mix_plan = plan_mix(skewed, SMALL_BLOCK_CONFIG)
    assert_meets_targets(mix_plan.usage().collect())
    assert sorted(
        plan_mix(skewed.repartition(5), SMALL_BLOCK_CONFIG).pieces.collect()
    ) == sorted(mix_plan.pieces.collect())


def test_mixed_corpus_packs_planned_words_into_full_blocks(skewed):
    texts = dict(skewed.select("doc_id", "text").collect())
    mixed_df = build_mixed_corpus(skewed, SMALL_BLOCK_CONFIG)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    block_sizes = defaultdict(int)
    word_usage = Counter()
    for row in mixed_df.collect():
        assert (
            row.text.split()
            == texts[row.doc_id].split()[row.first_word :][: row.n_words]
        )
        assert row.offset == block_sizes[row.shard, row.position]
        block_sizes[row.shard, row.position] += row.n_words
        word_usage.update(
            (row.doc_id, row.epoch, row.first_word + i) for i in range(row.n_words)
        )
    assert set(word_usage.values()) == {1}
    assert (
        max(block_sizes.values()) == 16
        and np.mean([size == 16 for size in block_sizes.values()]) > 0.9
    )


def test_weights_by_name_excludes_unlisted_sources(skewed):
    sources = plan_mix(
        skewed, MixConfig(weights_by_name({"B": 0.1, "a": 0.7}), share=0.5)
    ).sources.collect()
    targets, sizes = (
        {row.source: row[name] for row in sources} for name in ("target", "source_size")
    )
    assert targets.pop("a") == 3 * sizes["a"]
    assert targets.pop("B") == pytest.approx(sum(sizes.values()) / 2 - 3 * sizes["a"])
    assert set(targets.values()) == {0}


def test_split_quotas_allocates_many_sources_exactly_and_independently(spark):
    quotas_df = spark.range(20_000).selectExpr("int(id) AS source_no", "4L AS quota")
    counts = np.zeros((2, 20_000))
    for row in split_quotas(quotas_df, 2, seed=1).collect():
        counts[row.shard, row.source_no] = row["count"]
    assert set(counts.sum(axis=0)) == {4} and set(counts.sum(axis=1)) == {40_000}
    frequencies = np.bincount(counts[0].astype(int)) / 20_000
    assert frequencies == pytest.approx([comb(4, k) / 16 for k in range(5)], abs=0.012)
    for lag in (1, SOURCES_PER_GROUP):
        assert abs(np.corrcoef(counts[0, :-lag], counts[0, lag:])[0, 1]) < 0.03


def test_rejects_too_many_sources_before_loading_them_into_one_task(
    skewed, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.mixing.MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="group them"):
        plan_mix(
            skewed,
            MixConfig(lambda source, source_no: raise_error("weighed").cast("double")),
        )


def test_handles_edge_case_rows(spark):
    texts = [" one\ttwo\n", *EDGE_CASE_TEXTS]
    docs = awkward(documents(spark, texts), "size", "shard", "words", "start")
    reconstructed_texts = defaultdict(str)
    for row in (
        build_mixed_corpus(docs, queries.STANDARD_MIX).orderBy("first_word").collect()
    ):
        assert row.size == row.words == "clash"
        reconstructed_texts[row.doc_id] += row.text
    assert reconstructed_texts == {
        doc_id: text for doc_id, text in enumerate(texts) if text and text.strip()
    }
    assert plan_mix(documents(spark, []), queries.STANDARD_MIX).usage().collect() == []
    assert plan_mix(
        documents(spark, [None]), queries.STANDARD_MIX
    ).usage().collect() == [(0, 0, 0, 0.0, 0, "web")]


def test_source_mix_query_matches_sql_and_meets_targets(spark, sample_data):
    usage_df = queries.source_mix(spark, sample_data)
    assert_matches_sql(
        usage_df.select("doc_id", "size", "source_size"),
        sample_data,
        sql.DOCUMENT_AND_SOURCE_SIZES,
    )
    assert_meets_targets(usage_df.collect())
