import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents
from tillhouse.llm.steps import CHUNK_BYTES, chunk_ranges, with_text_columns
from tillhouse.llm.tables import deduplicate_by_doc_id
from tillhouse.llm.words import Texts, Words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aab \n\t\0é", max_size=60), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(Texts.of(pa.array(["skipped", *texts], pa.string())[1:]))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    pairs = set(
        zip(
            [word for doc_words in expected for word in doc_words],
            words.hashes.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_chunks_cover_all_texts_once():
    texts = pa.array(
        ["a" * (CHUNK_BYTES // 2), None, "b" * (3 * CHUNK_BYTES), "c", "d"]
    )
    assert [(chunk.start, chunk.stop) for chunk in chunk_ranges(texts)] == [
        (0, 3),
        (3, 5),
    ]


def test_text_udf_runs_once_and_reads_only_its_input_column(spark):
    schema = pa.schema({"Source": pa.int64()})
    result_df = with_text_columns(
        documents(spark, ["a", "bc"]),
        lambda texts: {"Source": [2] * len(texts)},
        schema,
        "text",
    )
    filtered_df = result_df.filter("source > 1")
    assert filtered_df.columns == ["doc_id", "text", "lang", "n_chars", "Source"]
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.count() == 2


def test_deduplicate_by_doc_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (2, None, "x"),
        (None, "c", "x"),
        (None, "c", "x"),
    ]
    deduplicated = deduplicate_by_doc_id(
        spark.createDataFrame(rows, "doc_id long, text string, row string")
    ).collect()
    assert sorted(map(tuple, deduplicated), key=str) == sorted(
        [rows[1], *rows[3:]], key=str
    )
