from itertools import combinations
from random import Random

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    awkward,
    documents,
    generate_text,
    replace_words,
)
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    detect_contamination,
    drop_contaminated,
)
from tillhouse.llm.tables import BENCHMARK, DOCUMENTS
from tillhouse.sources.inputs import read_input


def benchmark(spark, items):
    return spark.createDataFrame(list(items), BENCHMARK.ddl).coalesce(2)


def reference_has_overlap(text, item):
    words, item_words = text.split(), item.split()
    for shift in range(-len(item_words), len(words)):
        matches = [
            pos
            for pos, word in enumerate(item_words)
            if 0 <= pos + shift < len(words) and words[pos + shift] == word
        ]
        if any(
            last - first < 17
            for first, last in zip(matches, matches[12:], strict=False)
        ):
            return True
    return False


def test_masks_cover_all_overlap_patterns():
    config = OverlapConfig()
    masks = [int(mask[::-1], 2) for mask in config.masks]
    assert min(map(len, config.masks)) <= config.min_item_words
    for positions in combinations(range(config.window), config.equal_words):
        match_bits = sum(1 << pos for pos in positions)
        assert any(
            match_bits >> shift & mask == mask
            for mask in masks
            for shift in range(config.window)
        )


def test_overlaps_match_brute_force_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = Random(3)
    items = [generate_text(num_words, num_words) for num_words in (20, 45, 600)]
    texts = []
    for seed in range(100):
        words = rng.choice(items).split()
        start = rng.randrange(len(words) - 12)
        excerpt = replace_words(
            " ".join(words[start : start + 22]),
            rng.sample(range(22), rng.randint(2, 9)),
        )
        texts.append(
            f"{generate_text(rng.choice([0, 5, 245]), 1000 + seed)} {excerpt} {generate_text(seed % 3, 2000 + seed)}"
        )
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if reference_has_overlap(text, item)
    }
    assert 20 < len(expected) < 80
    overlaps = find_benchmark_overlaps(
        documents(spark, texts), benchmark(spark, enumerate(items))
    ).collect()
    assert {(row.doc_id, row.item_id) for row in overlaps} == expected


def test_overlap_spans_with_short_items_and_text_normalization(spark):
    item = generate_text(40, 1) + " été"
    short_item = generate_text(9, 2)
    too_short_item = generate_text(7, 3)
    texts = [
        f"{generate_text(5, 4)} {replace_words(item, range(4, 40, 5))}",
        ",\n".join(item.upper().split()[28:]),
        f"{generate_text(3, 5)} {short_item}",
        replace_words(short_item, [8]),
        too_short_item,
        " ".join(item.split()[:12]),
    ]
    overlaps = find_benchmark_overlaps(
        documents(spark, texts),
        benchmark(spark, enumerate([item, short_item, too_short_item])),
    ).collect()
    assert sorted(overlaps) == [
        (0, 0, 5, 45, 0, 33),
        (1, 0, 0, 12, 28, 13),
        (2, 1, 3, 11, 0, 9),
    ]


def test_handles_edge_case_rows(spark):
    item = " ".join(EDGE_CASE_TEXTS[-1].split()[-20:])
    docs = awkward(
        documents(spark, [item, *EDGE_CASE_TEXTS]),
        "piece",
        "words",
        "contaminated",
        "item_id",
    )
    benchmark_df = benchmark(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "again " * 30)],
    )
    results = detect_contamination(docs, benchmark_df).collect()
    assert len(results) == len(EDGE_CASE_TEXTS) + 3
    assert {(row.doc_id, row.n_items) for row in results if row.contaminated} == {
        (0, 2),
        (None, 2),
        (8, 1),
        (9, 2),
    }
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == list(range(1, 8))


def test_handles_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(0, generate_text(20, 0))])
        ).collect()
        == []
    )
    assert detect_contamination(
        documents(spark, [generate_text(20, 0)]), benchmark(spark, [])
    ).collect() == [(0, False, 0, 0)]


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, sample_data
):
    items = [
        " ".join(row.text.split())
        for row in read_input(spark, sample_data, BENCHMARK).collect()
    ]
    result_df = queries.benchmark_contamination(spark, sample_data).join(
        read_input(spark, sample_data, DOCUMENTS), "doc_id"
    )
    flagged_count = 0
    for row in result_df.collect():
        has_exact_match = any(item in " ".join(row.text.split()) for item in items)
        assert (
            row.contaminated == has_exact_match
            or row.contaminated
            and any(reference_has_overlap(row.text, x) for x in items)
        )
        flagged_count += row.contaminated
    assert flagged_count > 5
