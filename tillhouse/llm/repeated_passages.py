"""Exact substring deduplication with suffix arrays, keeping the first occurrence in the corpus.

A *window* is a substring of `length` bytes. A corpus-wide suffix array would not fit in a single task,
so windows are partitioned to co-locate duplicates, and each task sorts them in bounded blocks.

1. Runs of windows whose anchor is unique in the corpus cannot be duplicates and are filtered out.
2. The remaining runs are extracted as *snippets* and shuffled by anchor. In a block's suffix array, identical
   windows are adjacent and share a prefix of `length` bytes. All but the first occurrence are marked as duplicates.
3. A hot anchor would skew one partition, so its snippets are salted into groups that are deduplicated
   independently. Only the remaining windows are reprocessed, with longer anchors and finally with whole windows.
4. Duplicate ranges are merged per document and removed from the text.

Hashes are used only to route windows. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.anchors import compute_anchor_runs
from tillhouse.llm.steps import (
    chunk_ranges,
    limit_batch_size,
    settle,
    with_text_columns,
)
from tillhouse.llm.suffix_array import build_lcp_array, build_suffix_array
from tillhouse.llm.tables import deduplicate_by_doc_id
from tillhouse.llm.words import Texts, find_true_runs, expand_segment_indices
from tillhouse.sources.scratch import workspace

WINDOW_BYTES = 100
# Anchor size for each pass, as a fraction of the window length.
ANCHOR_SHARES = (0.32, 0.8, 1, 1)
CROWD = 1024
BLOCK_SNIPPETS = 4096

RUNS = pa.schema(
    {"anchor": pa.int64(), "doc_id": pa.int64()}
    | dict.fromkeys(["start", "skipped", "windows"], pa.int32())
    | {"periodic": pa.bool_()}
)
# Comparison result for a run of windows: a null `snippet` marks a duplicate; otherwise the run needs another pass.
VERDICTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "snippet": pa.binary(),
    }
)
CUT = pa.schema(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "rest": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = WINDOW_BYTES, crowd: int = CROWD
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the merged `removed` byte ranges (end exclusive) and the `kept` bytes of each text.

    A byte is removed if it lies in a substring of `length` UTF-8 bytes that also starts earlier, either in a
    document with a smaller id or in the same document. Removal can split a character, so `kept` is binary.
    `crowd` is the number of runs above which an anchor is salted; it does not affect the result.

    Null text is treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows with a null id
    cannot be ordered and are left intact. Other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    docs = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("bytes")
    )
    duplicate_runs = find_duplicate_windows(
        docs.where("doc_id IS NOT NULL"), length, crowd
    )
    ranges = struct("start", (col("start") + col("windows") + length - 1).alias("end"))
    docs_with_ranges = docs.join(
        duplicate_runs.groupBy("doc_id").agg(collect_list(ranges).alias("ranges")),
        "doc_id",
        "left",
    )
    deduped = with_text_columns(
        docs_with_ranges,
        _remove_byte_ranges,
        CUT,
        when(isnotnull("ranges"), col("bytes")),
        "ranges",
    )
    n_bytes = octet_length("bytes").cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "removed",
        coalesce("rest", "bytes").alias("kept"),
    )


def find_duplicate_windows(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return runs (`doc_id`, `start`, number of `windows`) covering every window that has an earlier occurrence."""
    if length < 8:
        raise ValueError("Windows must have 8 bytes or more.")
    limit_batch_size(docs.sparkSession)
    segments = docs.select(
        "doc_id", lit(0).alias("start"), col("bytes").alias("snippet")
    )
    duplicate_runs = []
    for pass_number, fraction in enumerate(ANCHOR_SHARES, 1):
        skew_threshold = crowd if pass_number < len(ANCHOR_SHARES) else None
        with workspace(docs.sparkSession) as run_outside:
            results = run_outside(
                _compare,
                _build_candidate_snippets(
                    segments, length, max(round(fraction * length), 8), skew_threshold
                ),
                length,
            )
        duplicate_runs.append(results.where("snippet IS NULL").drop("snippet"))
        segments = results.where("snippet IS NOT NULL").drop("windows")
        if segments.isEmpty():
            break
    return reduce(DataFrame.union, duplicate_runs)


def _build_candidate_snippets(
    segments: DataFrame, length: int, anchor_bytes: int, crowd: int | None
) -> DataFrame:
    """Return candidate duplicate runs with their partition `key` and a `final` flag, true if the key is unsalted."""
    runs = segments.mapInArrow(
        partial(_extract_anchor_runs, length, anchor_bytes), from_arrow_schema(RUNS)
    )
    anchor_counts = runs.groupBy("anchor").agg(
        count("*").alias("runs"), bool_or("periodic").alias("periodic")
    )
    # One copy of a window remains per salt, so each pass reduces a hot window's copies by a factor of about `crowd`.
    n_salts = when(col("runs") > lit(crowd), ceil(col("runs") / lit(crowd)).cast("int"))
    repeated_anchors = settle(
        anchor_counts.where("runs > 1 OR periodic").select(
            "anchor", n_salts.alias("salts")
        ),
        "repeated-anchors",
    )
    candidates = (
        runs.drop("periodic")
        .join(repeated_anchors, "anchor")
        .groupBy("doc_id", "start")
    )
    candidates = settle(
        candidates.agg(
            collect_list(struct("anchor", "salts", "skipped", "windows")).alias("runs")
        ),
        "runs",
    )
    salted_key = xxhash64(
        "anchor", pmod(xxhash64("doc_id", "start", "anchor"), "salts")
    )
    return (
        segments.join(candidates, ["doc_id", "start"])
        .select("doc_id", "start", "snippet", inline("runs"))
        .withColumn(
            "snippet",
            substring("snippet", col("skipped") + 1, col("windows") + length - 1),
        )
        .withColumns({"start": col("start") + col("skipped"), "final": isnull("salts")})
        .withColumn("key", when(col("final"), col("anchor")).otherwise(salted_key))
    )


def _extract_anchor_runs(
    length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_ranges(batch["snippet"]):
            runs = compute_anchor_runs(
                Texts.of(batch["snippet"][chunk]), length, anchor_bytes
            )
            segment_keys = (
                batch.select(["doc_id", "start"])[chunk].take(runs["text"]).columns
            )
            columns = [
                runs["anchor"],
                *segment_keys,
                runs["start"],
                runs["windows"],
                runs["places"] > 1,
            ]
            yield pa.record_batch(columns, schema=RUNS)


def _compare(snippets: DataFrame, length: int) -> DataFrame:
    partitioned = (
        snippets.select("key", "final", *VERDICTS.names)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return settle(
        partitioned.mapInArrow(
            partial(_find_duplicates_in_blocks, length), from_arrow_schema(VERDICTS)
        ),
        "window-verdicts",
    )


def _find_duplicates_in_blocks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in snippets sorted by key, one block at a time.

    The last key of a block may continue into the next. Its snippets that still contain a first occurrence
    are carried over, so a key of any size is fully compared without loading all its rows into memory.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        for block_start in range(0, len(batch), BLOCK_SNIPPETS):
            block = pa.concat_batches(
                [*carryover, batch.slice(block_start, BLOCK_SNIPPETS)]
            )
            doc_ids, starts, window_counts, keys = (
                block[name].to_numpy() for name in ("doc_id", "start", "windows", "key")
            )
            dup_rows, dup_offsets, dup_counts = find_duplicate_window_runs(
                block["snippet"], np.lexsort((starts, doc_ids)), length
            )
            yield pa.record_batch(
                [
                    doc_ids[dup_rows],
                    starts[dup_rows] + dup_offsets,
                    dup_counts,
                    pa.nulls(len(dup_rows)),
                ],
                schema=VERDICTS,
            )
            has_first_occurrence = (
                np.bincount(dup_rows, dup_counts, len(block)) < window_counts
            )
            is_new = np.arange(len(block)) >= sum(map(len, carryover))
            needs_recheck = (
                has_first_occurrence
                & is_new
                & ~block["final"].to_numpy(zero_copy_only=False)
            )
            if needs_recheck.any():
                yield _extract_non_duplicate_runs(
                    block, needs_recheck, dup_rows, dup_offsets, dup_counts, length
                )
            carryover = [block.filter(has_first_occurrence & (keys == keys[-1]))]


def _extract_non_duplicate_runs(
    block: pa.RecordBatch,
    row_mask: np.ndarray,
    dup_rows: np.ndarray,
    dup_offsets: np.ndarray,
    dup_counts: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Drop duplicate windows from the snippets selected by `row_mask` and return the remaining runs as new snippets."""
    texts = Texts.of(block["snippet"])
    keep_mask = np.zeros(len(texts.data), np.bool_)
    snippet_indices, offsets = expand_segment_indices(
        np.where(row_mask, block["windows"].to_numpy(), 0)
    )
    keep_mask[texts.bounds[snippet_indices] + offsets] = True
    run_indices, offsets = expand_segment_indices(
        np.where(row_mask[dup_rows], dup_counts, 0)
    )
    keep_mask[
        texts.bounds[dup_rows[run_indices]] + dup_offsets[run_indices] + offsets
    ] = False

    starts, ends = find_true_runs(keep_mask)
    source_rows = np.searchsorted(texts.bounds, starts, side="right") - 1
    snippets = [
        bytes(texts.data[start : end + length - 1])
        for start, end in zip(starts, ends, strict=True)
    ]
    doc_ids, snippet_starts = (
        block[name].to_numpy()[source_rows] for name in ("doc_id", "start")
    )
    return pa.record_batch(
        [
            doc_ids,
            snippet_starts + starts - texts.bounds[source_rows],
            ends - starts,
            snippets,
        ],
        schema=VERDICTS,
    )


def find_duplicate_window_runs(
    snippets: pa.Array, order: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of windows that have an earlier occurrence when the snippets are read in the given `order`.

    Returns each run's snippet index, offset within that snippet and window count.
    """
    # Only the first of any identical snippets enters the suffix array; all windows in the others are duplicates.
    encoded = pc.dictionary_encode(snippets.take(order))
    is_first = (
        np.diff(np.maximum.accumulate(encoded.indices.to_numpy()), prepend=-1) > 0
    )
    dup_rows = order[~is_first]
    dup_counts = pc.binary_length(snippets).to_numpy()[dup_rows] - length + 1

    block = Texts.of(encoded.dictionary)
    snippet_indices, offsets = expand_segment_indices(np.diff(block.bounds) - length)
    window_mask = np.zeros(len(block.data), np.bool_)
    window_mask[block.bounds[snippet_indices] + offsets] = True
    suffixes = build_suffix_array(block.data, length)
    suffixes = suffixes[window_mask[suffixes]]
    group_starts = np.flatnonzero(
        build_lcp_array(block.data, suffixes, length) < length
    )
    # The block is laid out in order, so a window's first occurrence is the one with the smallest position.
    window_mask[np.minimum.reduceat(suffixes, group_starts)] = False

    starts, ends = find_true_runs(window_mask)
    source_rows = np.searchsorted(block.bounds, starts, side="right") - 1
    return (
        np.concatenate([order[is_first][source_rows], dup_rows]),
        np.concatenate([starts - block.bounds[source_rows], np.zeros_like(dup_rows)]),
        np.concatenate([ends - starts, dup_counts]),
    )


def _remove_byte_ranges(texts: pa.Array, ranges: pa.Array) -> dict:
    removed, remaining = [], []
    for text, text_ranges in zip(texts.to_pylist(), ranges, strict=True):
        if text is None:
            removed.append([])
            remaining.append(None)
            continue
        starts, ends = (
            np.sort(offsets.to_numpy()) for offsets in text_ranges.values.flatten()
        )
        gaps = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, gaps)].tolist(),
            ends[np.append(gaps, True)].tolist(),
        )
        removed.append(list(zip(starts, ends, strict=True)))
        remaining.append(
            b"".join(
                text[start:end]
                for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
            )
        )
    return {"removed": removed, "rest": remaining}
