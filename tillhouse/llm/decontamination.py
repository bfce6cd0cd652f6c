"""Detect benchmark passages in training documents using spaced seeds, tolerating some word substitutions.

A *seed* hashes the words at the 1 positions of a fixed mask and ignores those at the 0 positions. The masks
guarantee that every overlap has at least one matching seed, wherever the substitutions occur (Kucherov
et al., "Multiseed lossless filtration", 2005). Documents and benchmark items are joined on their seeds,
and each candidate match is then verified by comparing the surrounding words.

Seeds are grouped into chunks (`piece` in column names) of bounded length that include the word hashes needed
for verification, so the corpus is read once and no text is shuffled. A Bloom filter of the benchmark's seeds
prunes document seeds that cannot match. Its size is capped and it has no false negatives, so a larger
benchmark only lets more chunks through to the join.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
    zip_with,
)

from tillhouse.llm.steps import settle, with_text_columns
from tillhouse.llm.tables import exclude_doc_ids
from tillhouse.llm.words import ALPHANUMERIC, Texts, Words

PIECE_WORDS = 256
SEED = pa.struct({"seed": pa.int64(), "at": pa.int32()})
PIECE = pa.struct(
    {"first_word": pa.int64(), "words": pa.list_(pa.int64()), "seeds": pa.list_(SEED)}
)

FILTER_BITS_PER_SEED = 128
MAX_FILTER_BITS = 2**27
# Each Bloom filter probe derives its bit index by right-shifting the seed by one of these offsets.
FILTER_PROBES = (0, 12, 24, 36)


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: a document overlaps an item when `equal_words` of at most `window` aligned words match.

    Items shorter than `equal_words` must match in full, and items shorter than `min_item_words` are ignored as too
    generic. The default `masks` find every overlap at the default thresholds; other thresholds need their own masks.
    """

    equal_words: int = 13
    window: int = 17
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111011", "110010111", "11010001101", "11010000010011")


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return document-item overlaps as `doc_id`, `item_id`, `first_word`, `last_word`, `item_first_word`, `n_equal`.

    Words are alphanumeric sequences, compared in lowercase and indexed from 0. An overlap of hundreds
    of words may be split across rows. Null and empty texts never match, duplicate rows count once, null
    ids are reported as null, and other columns are ignored.
    """
    item_chunks = _build_seed_chunks(
        benchmark.select("item_id", "text"),
        overlap,
        lambda seeds: np.arange(len(seeds)),
    )
    item_chunks = settle(
        item_chunks.filter(col("n_words") >= overlap.min_item_words), "item-pieces"
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_chunks.select(inline("seeds")))
    )
    doc_chunks = _build_seed_chunks(
        docs.select("doc_id", "text"),
        overlap,
        lambda seeds: _probe_bloom_filter(bloom_filter.value, seeds),
    )
    doc_chunks = settle(doc_chunks, "document-pieces")

    # Deduplicate chunks so each is matched once, regardless of how many documents or items contain it.
    required_matches = least("n_words", lit(overlap.equal_words)).cast("int")
    item_chunks = item_chunks.select(
        "item_id",
        "seeds",
        required_matches.alias("needed"),
        xxhash64("piece", required_matches).alias("item_piece"),
        col("first_word").alias("item_start"),
        col("words").alias("item_words"),
    )
    distinct_doc_chunks = settle(
        doc_chunks.select("piece", "words", "seeds").dropDuplicates(["piece"]),
        "distinct-pieces",
    )
    item_seeds = (
        item_chunks.select("item_piece", inline("seeds"))
        .withColumnRenamed("at", "item_at")
        .distinct()
    )
    candidates = (
        distinct_doc_chunks.select("piece", inline("seeds"))
        .join(settle(item_seeds, "item-seeds"), "seed")
        .select("piece", "item_piece", (col("at") - col("item_at")).alias("diagonal"))
        .distinct()
    )
    distinct_item_chunks = item_chunks.select(
        "item_piece", "item_words", "needed"
    ).dropDuplicates(["item_piece"])
    verified = _verify_overlaps(
        candidates.join(distinct_doc_chunks, "piece").join(
            settle(distinct_item_chunks, "item-words"), "item_piece"
        ),
        overlap,
    )
    return (
        doc_chunks.select("doc_id", "piece", "first_word")
        .join(
            settle(
                verified.join(
                    item_chunks.select("item_id", "item_piece", "item_start"),
                    "item_piece",
                ),
                "hits",
            ),
            "piece",
        )
        .select(
            "doc_id",
            "item_id",
            (col("first_word") + col("first")).alias("first_word"),
            (col("first_word") + col("last")).alias("last_word"),
            (col("item_start") + col("first") - col("diagonal")).alias(
                "item_first_word"
            ),
            "n_equal",
        )
        .distinct()
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the largest overlap's matching word count for each row of `docs`.

    Rows with the same id, including null, get the same result. With an empty benchmark nothing is contaminated.
    """
    doc_overlaps = find_benchmark_overlaps(docs, benchmark, overlap).groupBy(
        col("doc_id").alias("found_id")
    )
    doc_overlaps = doc_overlaps.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("n_equal").alias("n_equal"),
    )
    return (
        docs.select("doc_id")
        .join(doc_overlaps, col("doc_id").eqNullSafe(col("found_id")), "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("n_equal", lit(0)).alias("max_equal_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` whose id has no benchmark overlap, preserving all columns.

    Rows with a null id cannot be verified as clean, so they are also dropped.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    return exclude_doc_ids(
        docs,
        find_benchmark_overlaps(docs, benchmark, overlap).select("doc_id").distinct(),
    )


def _build_seed_chunks(
    df: DataFrame, overlap: OverlapConfig, choose: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    schema = pa.schema({"n_words": pa.int64(), "pieces": pa.list_(PIECE)})
    chunked = with_text_columns(
        df, partial(_chunk_texts, overlap, choose), schema, "text"
    )
    return chunked.select(df.columns[0], "n_words", inline("pieces")).withColumn(
        "piece", xxhash64("words", "seeds")
    )


def _chunk_texts(
    overlap: OverlapConfig, choose: Callable[[np.ndarray], np.ndarray], texts: pa.Array
) -> dict:
    """Group the seeds at the indices returned by `choose` into chunks, with a window of context words on each side."""
    words = Words.of(Texts.of(pc.utf8_lower(texts)), ALPHANUMERIC)
    remaining_words = words.remaining()
    positions, seeds = [], []
    for mask in overlap.masks:
        hashes = words.grams(
            [offset for offset, digit in enumerate(mask) if digit == "1"]
        )
        selected_indices = choose(hashes)
        positions.append(
            selected_indices[remaining_words[selected_indices] >= len(mask)]
        )
        seeds.append(hashes[positions[-1]].view(np.int64))
    order = np.argsort(np.concatenate(positions), kind="stable")
    positions = np.concatenate(positions)[order]
    seeds = np.concatenate(seeds)[order]
    text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    split_indices = (
        np.flatnonzero(
            (np.diff(text_indices) != 0) | (np.diff(positions) > overlap.window)
        )
        + 1
    )

    chunks = [[] for _ in range(len(texts))]
    seed_start = 0
    for group_end in [*split_indices, len(positions)]:
        while seed_start < group_end:
            seed_end = min(
                group_end,
                np.searchsorted(positions, positions[seed_start] + PIECE_WORDS),
            )
            text_start, text_end = words.bounds[
                text_indices[seed_start] : text_indices[seed_start] + 2
            ]
            start = max(text_start, positions[seed_start] - overlap.window)
            end = min(text_end, positions[seed_end - 1] + overlap.window)
            chunk_seeds = list(
                zip(
                    seeds[seed_start:seed_end].tolist(),
                    (positions[seed_start:seed_end] - start).tolist(),
                    strict=True,
                )
            )
            chunks[text_indices[seed_start]].append(
                (
                    start - text_start,
                    words.hashes[start:end].view(np.int64),
                    chunk_seeds,
                )
            )
            seed_start = seed_end
    return {"n_words": words.counts, "pieces": chunks}


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build the Bloom filter as a byte array whose length is a power of two, capped at `MAX_FILTER_BITS / 8`."""
    bit_count = min(
        1 << max(seeds.count() * FILTER_BITS_PER_SEED, 64).bit_length(), MAX_FILTER_BITS
    )
    probes = array(
        *(
            shiftrightunsigned("seed", shift).bitwiseAND(bit_count - 1)
            for shift in FILTER_PROBES
        )
    )
    nonzero_cells = (
        seeds.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(bit_count // 64, "<i8")
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    candidate_indices = np.arange(len(seeds))
    seeds = seeds.view(np.int64)
    for shift in FILTER_PROBES:
        bit_indices = (seeds >> shift) & (8 * len(bloom_filter) - 1)
        hits = np.flatnonzero(
            (bloom_filter[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7)) & 1
        )
        candidate_indices = candidate_indices[hits]
        seeds = seeds[hits]
    return candidate_indices


def _verify_overlaps(candidates: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the `first` and `last` word index and `n_equal` for each maximal chain of matching windows on a diagonal."""
    words, item_words, diagonal, match_positions = (
        col(name) for name in ("words", "item_words", "diagonal", "equal")
    )
    aligned_positions = sequence(
        greatest(diagonal, lit(0)), least(size(words), size(item_words) + diagonal) - 1
    )
    end_offset = col("needed") - 1
    window_starts = col("opens")

    def are_disjoint(earlier_start: Column, later_start: Column) -> Column:
        return coalesce(later_start - earlier_start > end_offset, lit(True))

    # The `opens` column holds the indices into `match_positions` where a window that meets the threshold starts.
    qualifying_starts = F.filter(
        sequence(lit(0), size(match_positions)),
        lambda start: get(match_positions, start + end_offset)
        - get(match_positions, start)
        < overlap.window,
    )
    chains = zip_with(
        F.filter(
            window_starts,
            lambda start, i: are_disjoint(get(window_starts, i - 1), start),
        ),
        F.filter(
            window_starts,
            lambda start, i: are_disjoint(start, get(window_starts, i + 1)),
        ),
        lambda first, last: struct(
            match_positions[first].alias("first"),
            match_positions[last + end_offset].alias("last"),
            (last + end_offset - first + 1).cast("long").alias("n_equal"),
        ),
    )
    return (
        candidates.withColumn(
            "equal",
            F.filter(
                aligned_positions, lambda pos: words[pos] == item_words[pos - diagonal]
            ),
        )
        .withColumn("opens", qualifying_starts)
        .select("piece", "item_piece", "diagonal", inline(chains))
    )
