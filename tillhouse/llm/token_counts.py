"""Per-document token counts for flat, unindexed token files.

Files are split into blocks, and each block is scanned independently for the end-of-document id. A document
can span any number of blocks, so a prefix scan over one summary row per block computes how many documents
ended before each block and where. Tokens are read once and never shuffled, regardless of file size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.steps import settle
from tillhouse.llm.token_files import TokenFormat, resolve_filesystem

BLOCK_TOKENS = 2**21
BLOCKS_PER_TASK = 32

BLOCK_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_tokens": pa.int64(),
        "block": pa.int64(),
        "ends": pa.list_(pa.int64()),
    }
)


def count_tokens(
    files: DataFrame,
    layout: TokenFormat = TokenFormat(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in `files`, which lists each file's `path` and `length` in bytes.

    Returns one row per document: `path`, `doc_no` and `first_token` (both zero-based within the file),
    `n_tokens` (excluding the separator), and `terminated` (false for tokens after a file's last separator).

    Consecutive separators delimit an empty document. Empty files and null paths are skipped, duplicate file
    entries are counted once, and other columns are ignored. A file truncated mid-token raises an error.
    """
    scanned_blocks = _scan_blocks(files, layout, block_tokens)
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned_blocks.select("path", "block", "n_ends", "last_end").select(
        "path",
        "block",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("ended_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias(
            "previous_end"
        ),
    )
    first_token = coalesce(get("ends", col("place") - 1), "previous_end") + 1
    return (
        scanned_blocks.join(block_offsets, ["path", "block"])
        .select("*", posexplode("ends").alias("place", "end"))
        .select(
            "path",
            (col("ended_before") + col("place")).alias("doc_no"),
            first_token.alias("first_token"),
            (col("end") - first_token).alias("n_tokens"),
            (col("end") < col("file_tokens")).alias("terminated"),
        )
    )


def _scan_blocks(files: DataFrame, layout: TokenFormat, block_tokens: int) -> DataFrame:
    truncation_error = raise_error(concat("path", lit(" ends within a token.")))
    token_count = when(col("length") % layout.width != 0, truncation_error).otherwise(
        expr(f"length DIV {layout.width}")
    )
    file_sizes = (
        files.where("path IS NOT NULL AND length > 0")
        .select("path", token_count.alias("file_tokens"))
        .distinct()
    )
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    blocks = settle(
        file_sizes.withColumn("block", explode(block_starts)), "token-blocks"
    )
    num_partitions = max(
        -(-blocks.count() // BLOCKS_PER_TASK),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    scanned_blocks = blocks.repartition(num_partitions).mapInArrow(
        partial(_find_document_ends, layout, block_tokens),
        from_arrow_schema(BLOCK_SCAN_SCHEMA),
    )
    return settle(
        scanned_blocks.withColumns(
            {"n_ends": size("ends"), "last_end": array_max("ends")}
        ),
        "separators",
    )


def _find_document_ends(
    layout: TokenFormat, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each block's document end offsets: its separators, plus EOF if the file has no trailing separator."""
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, fs_path = resolve_filesystem(row["path"])
            block_end = min(row["block"] + block_tokens, row["file_tokens"])
            with filesystem.open_input_file(fs_path) as file:
                content = file.read_at(
                    (block_end - row["block"]) * layout.width,
                    row["block"] * layout.width,
                )
            tokens = np.frombuffer(
                content, layout.dtype, count=block_end - row["block"]
            )
            doc_ends = row["block"] + np.flatnonzero(tokens == layout.end_of_document)
            if block_end == row["file_tokens"] and tokens[-1] != layout.end_of_document:
                doc_ends = np.append(doc_ends, block_end)
            yield pa.RecordBatch.from_pylist(
                [row | {"ends": doc_ends}], BLOCK_SCAN_SCHEMA
            )
