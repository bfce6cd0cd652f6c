import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, awkward, documents, generate_text
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import (
    TokenFormat,
    list_token_files,
    resolve_filesystem,
    write_token_files,
)


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


def reference_split_documents(tokens, separator):
    start = doc_no = 0
    for offset, token in enumerate(tokens):
        if token == separator:
            yield doc_no, start, offset - start, True
            start, doc_no = offset + 1, doc_no + 1
    if start < len(tokens):
        yield doc_no, start, len(tokens) - start, False


@pytest.mark.parametrize(
    "layout, block_tokens", [(TokenFormat(0x0101, 2), 4), (TokenFormat(70_000, 4), 1)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, layout, block_tokens):
    separator = layout.end_of_document
    files = {
        "empty.bin": [],
        "only separators.bin": [separator] * 9,
        "100%.bin": [5] * 13,
        "edges.bin": [
            1,
            2,
            3,
            separator,
            separator,
            *[0x0100, 0x0001] * 9,
            separator,
            7,
        ],
        "random.bin": np.random.default_rng(0)
        .choice([1, 2, 3, 4, separator], 200)
        .tolist(),
    }
    for name, tokens in files.items():
        np.array(tokens, layout.dtype).tofile(tmp_path / name)
    files_df = list_token_files(spark, str(tmp_path))
    files_df = (
        files_df.union(files_df)
        .union(spark.sql("SELECT null, 4"))
        .withColumn("block", lit("clash"))
    )
    actual = [
        (Path(row.path).name, *row[1:])
        for row in count_tokens(files_df, layout, block_tokens).collect()
    ]
    assert sorted(actual) == sorted(
        (name, *row)
        for name in files
        for row in reference_split_documents(files[name], separator)
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends within a token"):
        count_tokens(list_token_files(spark, str(tmp_path)))


def test_documents_round_trip_through_token_files(spark, tmp_path, vocabularies):
    texts = [
        "a <|endoftext|> b",
        *EDGE_CASE_TEXTS,
        *(generate_text(50, seed) for seed in range(30)),
    ]
    docs = awkward(documents(spark, texts), "path", "doc_no")
    ranks_path = str(vocabularies / "byte_bpe_50k.tiktoken")
    manifest = write_token_files(docs, str(tmp_path), ranks_path, file_tokens=1000)
    written_files = sorted(tmp_path.iterdir())
    assert sorted(
        write_token_files(docs, str(tmp_path), ranks_path, file_tokens=1000).collect(),
        key=str,
    ) == sorted(manifest.collect(), key=str)
    assert sorted(tmp_path.iterdir()) == written_files, "writing again adds no file"

    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = (
        count_tokens(manifest, block_tokens=5000)
        .join(manifest, ["path", "doc_no"], "full")
        .collect()
    )
    assert len(rows) == len(texts) + 2
    for row in rows:
        tokens = np.fromfile(resolve_filesystem(row.path)[1], "<u2")[row.first_token :][
            : row.n_tokens
        ]
        assert (
            tokens.tolist()
            == tokenizer.encode(
                texts[row.doc_id or 0] or "", add_special_tokens=False
            ).ids
        )


def test_tokenizes_very_long_whitespace_run(spark, tmp_path, vocabularies):
    docs = documents(spark, [" " * 1_200_000 + "a"])
    manifest = write_token_files(
        docs, str(tmp_path), str(vocabularies / "byte_bpe_50k.tiktoken")
    )
    assert count_tokens(manifest).first().n_tokens == 1_200_000


def test_invalid_utf8_is_tokenized_as_replacement_characters(
    spark, tmp_path, vocabularies
):
    # The first text deliberately contains invalid UTF-8.
    docs = spark.sql(
        "VALUES (0, string(X'6120FF')), (1, 'a \ufffd') AS docs(doc_id, text)"
    )
    manifest = write_token_files(
        docs, str(tmp_path), str(vocabularies / "byte_bpe_50k.tiktoken"), file_tokens=1
    )
    corrupted, repaired = manifest.collect()
    assert corrupted.path == repaired.path


def test_empty_table(spark, tmp_path, vocabularies):
    manifest = write_token_files(
        documents(spark, []), str(tmp_path), str(vocabularies / "byte_bpe_50k.tiktoken")
    )
    assert count_tokens(manifest).collect() == []
