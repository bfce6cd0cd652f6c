import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    awkward,
    documents,
    generate_text,
    replace_words,
)
from tillhouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS

BENCHMARK_ITEM = generate_text(30, -5)
NUM_CLEAN_DOCS = 100


def junk(seed):
    return generate_text(40, seed).replace(" ", "### ")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < NUM_CLEAN_DOCS), 0)
        for doc_id in range(NUM_CLEAN_DOCS + 5)
    ]
    spark.createDataFrame(labels, LABELS.ddl).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(0, BENCHMARK_ITEM)], BENCHMARK.ddl).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    DOCUMENTS.empty(spark).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    texts = [
        *(generate_text(100, seed) for seed in range(10, 10 + NUM_CLEAN_DOCS)),
        *map(junk, range(6)),
        *EDGE_CASE_TEXTS,
    ]
    long_doc_id = len(texts) - 1
    duplicate_id, near_duplicate_id, contaminated_id, pii_id = range(
        len(texts), len(texts) + 4
    )
    # The email address is synthetic test data.
    texts += [
        texts[1],
        replace_words(texts[2], [50]),
        f"{generate_text(40, -6)} {BENCHMARK_ITEM}",
        f"{generate_text(40, -7)} jo@example.com",
    ]
    docs, ids_by_stage = (
        awkward(documents(spark, texts), "kept", "size", "row", "pii"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == DOCUMENTS.columns or name == "source_mix"
        ids_by_stage[name] = sorted(
            (row.doc_id for row in docs.select("doc_id").collect()), key=str
        )

    clean_ids = [*range(NUM_CLEAN_DOCS), long_doc_id, pii_id]
    assert ids_by_stage["quality_rules"] == sorted(
        [*clean_ids, 0, None, duplicate_id, near_duplicate_id, contaminated_id], key=str
    )
    assert ids_by_stage["near_duplicates"] == sorted(
        [*clean_ids, None, contaminated_id], key=str
    )
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["personal_data"]
        == sorted(clean_ids, key=str)
    )
    assert set(ids_by_stage["source_mix"]) == set(clean_ids)
    chunks = docs.filter(docs.doc_id == pii_id).orderBy("first_word").collect()
    assert "".join(row.text for row in chunks) == f"{generate_text(40, -7)} [EMAIL]"
    assert all(row.n_chars == len(row.text) for row in chunks)


def test_empty_corpus_produces_empty_mix(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
