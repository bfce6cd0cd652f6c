"""Flat token files: raw little-endian token ids, with an end-of-document id after each document.

Tasks access these files through pyarrow, which supports local or mounted directories, HDFS, S3, GCS and Azure.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.steps import limit_batch_size, settle, sanitize_utf8
from tillhouse.sources.folder import Folder

# Pre-tokenization pattern for byte-level BPE vocabularies of 50,000 ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FILE_TOKENS = 2**23
# Whitespace runs are tokenized in chunks of this length; a million characters would overflow the regex stack.
MAX_BLANKS = 500_000

MANIFEST_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "path": pa.string(),
        "length": pa.int64(),
        "doc_no": pa.int64(),
    }
)


@dataclass(frozen=True)
class TokenFormat:
    """Binary format of a token file: the end-of-document id and the width of each id in bytes."""

    end_of_document: int = 50256
    width: int = 2

    @property
    def dtype(self) -> str:
        return f"<u{self.width}"


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a pyarrow filesystem and a path within that filesystem."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `path` and `length` in bytes of the non-empty files under `folder`, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select("path", "length")


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocab_path: str,
    layout: TokenFormat = TokenFormat(),
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each full `text` with the tiktoken rank file at `vocab_path` into files of about `file_tokens` ids.

    Returns a manifest with each row's `doc_id`, its file's `path` and `length`, and `doc_no`, its zero-based
    position in that file. Files are content-addressed and written atomically, so task retries are safe. Only
    files listed in the manifest belong to the corpus.

    A null or empty text becomes an empty document. Special-token strings are encoded as ordinary text.
    Every row is written, including duplicates and rows with a null id. Other columns are ignored.
    """
    lines = Path(vocab_path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if (
        layout.end_of_document in ranks.values()
        or max(layout.end_of_document, *ranks.values()) >= 256**layout.width
    ):
        raise ValueError(f"The ids of {vocab_path} do not fit {layout}.")
    spark = docs.sparkSession
    limit_batch_size(spark)
    write_partition = partial(
        _write_files,
        spark.sparkContext.broadcast(ranks),
        Folder(spark, folder).path,
        layout,
        file_tokens,
    )
    doc_texts = docs.select(col("doc_id").cast("long"), "text")
    return settle(
        doc_texts.mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA)),
        "token-manifest",
    )


def _write_files(
    ranks: Broadcast,
    folder: str,
    layout: TokenFormat,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    import tiktoken

    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={}
    )
    doc_ids, content = [], bytearray()
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(),
            sanitize_utf8(batch["text"]).to_pylist(),
            strict=True,
        ):
            doc_ids.append(doc_id)
            for chunk in _split_text(text or ""):
                content += encoding.encode_to_numpy(chunk).astype(layout.dtype).data
            content += layout.end_of_document.to_bytes(layout.width, "little")
            if len(content) >= file_tokens * layout.width:
                yield _write_file(folder, doc_ids, content)
                doc_ids, content = [], bytearray()
    if doc_ids:
        yield _write_file(folder, doc_ids, content)


def _split_text(text: str) -> list[str]:
    whitespace_runs = re.finditer(r"\s\s+", text) if len(text) > MAX_BLANKS else ()
    split_points = [
        pos
        for run in whitespace_runs
        for pos in range(run.start() + MAX_BLANKS, run.end(), MAX_BLANKS)
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


def _write_file(folder: str, doc_ids: list[int], content: bytearray) -> pa.RecordBatch:
    filesystem, output_dir = resolve_filesystem(folder)
    filename = f"{hashlib.sha256(content).hexdigest()}.bin"
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.pending"
    if not filesystem.get_file_info(f"{output_dir}/{filename}").is_file:
        filesystem.create_dir(output_dir)
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{output_dir}/{filename}")
    columns = [
        doc_ids,
        [f"{folder}/{filename}"] * len(doc_ids),
        [len(content)] * len(doc_ids),
        np.arange(len(doc_ids)),
    ]
    return pa.record_batch(columns, schema=MANIFEST_SCHEMA)
