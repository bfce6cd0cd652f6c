"""Near-duplicate detection with SuperMinHash signatures, LSH banding, exact verification and union-find.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated first.
The minimum ID in an LSH bucket is its *pivot*, and buckets with the same pivot are merged into a
*candidate group*, so each document is shuffled once per pivot rather than once per band. Candidate groups are
split into blocks of bounded size. A task compares the full shingle sets in a *tile* (one or two blocks) and
returns only a spanning forest of the similarity edges it finds. Verification runs in two phases:

1. Compare the documents in each block with each other and with the pivot. This fully resolves single-block
   groups and connects most of a large duplicate cluster at a cost linear in its size.
2. In multi-block groups, compare documents outside the largest component so far with all other documents.
   Pairs within that component are skipped because they cannot change the result.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.steps import settle, with_text_columns
from tillhouse.llm.superminhash import (
    compute_band_keys,
    choose_rows_per_band,
    build_shingle_sets,
    compute_signatures,
)
from tillhouse.llm.tables import deduplicate_by_doc_id, exclude_doc_ids
from tillhouse.llm.union_find import find_roots, compute_component_roots
from tillhouse.sources.scratch import workspace

SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "set_hash": pa.binary(), "bands": pa.list_(pa.int64())}
)
# Maximum number of cells of a tile's document-by-shingle matrix to multiply in one batch.
MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.
    Signatures have `slots` values. Bands are as selective as possible while keeping the false negative rate
    at the threshold within `miss_rate`; the rate is much lower for more similar pairs.
    A block holds about `block_documents` documents or `block_shingles` shingles, whichever limit is reached first.
    """

    shingle_words: int = 5
    percent: int = 80
    slots: int = 192
    miss_rate: float = 1e-6
    block_documents: int = 512
    block_shingles: int = 2**18


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (minimum ID in the connected component) and `kept` per document.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size yields one
    shingle. Null or blank texts have no shingles and never match. Rows are deduplicated by ID, keeping the
    greatest text. Rows with a null ID never match and are kept, with a null `component_id`. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _build_duplicate_groups(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), likeness
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, as chosen by `find_near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_doc_ids(
        docs,
        _build_duplicate_groups(docs.select("doc_id", "text"), likeness).filter(
            "NOT kept"
        ),
    )


def _build_duplicate_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    docs = docs.withColumn("doc_id", col("doc_id").cast("long"))
    rows_per_band = choose_rows_per_band(
        likeness.slots, likeness.percent / 100, likeness.miss_rate
    )
    sketches = with_text_columns(
        docs, partial(_compute_sketches, likeness, rows_per_band), SKETCH_SCHEMA, "text"
    ).drop("text")
    sketches = settle(sketches, "sketches")
    with workspace(docs.sparkSession) as run_outside_workspace:
        edges = _find_similarity_edges(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"), docs, likeness
        )
        roots = run_outside_workspace(
            settle,
            compute_component_roots(edges).withColumnRenamed("node", "doc_id"),
            "components",
        )
    component_id = coalesce("root", "doc_id")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_similarity_edges(
    sketches: DataFrame, docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph."""
    exact_edges = (
        _with_pivots(sketches, "set_hash")
        .filter("doc_id <> pivot")
        .selectExpr("doc_id AS a", "pivot AS b")
    )
    exact_edges = settle(exact_edges, "equal-sets")
    distinct_sketches = sketches.join(
        exact_edges.selectExpr("a AS doc_id"), "doc_id", "left_anti"
    )
    members = settle(
        _build_candidate_groups(distinct_sketches, likeness), "neighbourhoods"
    )
    candidate_ids = settle(members.select("doc_id").distinct(), "candidate-ids")
    texts = settle(docs.join(candidate_ids, "doc_id", "left_semi"), "candidate-texts")

    edges = _verify_candidates(_assign_blocks(members), texts, likeness)
    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        edges = edges.union(
            _verify_candidates(
                _assign_remaining_tiles(
                    multi_block_members, compute_component_roots(edges)
                ),
                texts,
                likeness,
            )
        )
    return edges.union(exact_edges)


def _compute_sketches(likeness: SimilarityConfig, rows: int, texts: pa.Array) -> dict:
    shingle_sets = build_shingle_sets(texts, likeness.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(shingle_sets, likeness.slots), rows
    )
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_hash": [
            blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
        ],
        "bands": pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * band_keys.shape[1], band_keys.reshape(-1)
        ),
    }


def _with_pivots(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs more than once, adding the minimum `doc_id` per key as `pivot`."""
    pivots = (
        rows.groupBy(key)
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    # Materialize the pivots so they don't constrain the join's partitioning and AQE can split skewed keys.
    return rows.join(settle(pivots.drop("rows"), "pivots"), key)


def _build_candidate_groups(
    sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return `pivot`, `doc_id`, `load` (fraction of a block the document fills) and `blocks` (the group's block count)."""
    block_fraction = col("n_shingles") / likeness.block_shingles
    load = least(
        greatest(block_fraction, lit(1 / likeness.block_documents)), lit(1.0)
    ).cast("decimal(10,9)")
    doc_bands = sketches.select(
        "doc_id", load.alias("load"), explode("bands").alias("band")
    )
    members = (
        _with_pivots(doc_bands, "band").select("pivot", "doc_id", "load").distinct()
    )
    members = settle(members, "bucket-members")
    return members.join(
        settle(
            members.groupBy("pivot").agg(_block_count(F.sum("load")).alias("blocks")),
            "blocks",
        ),
        "pivot",
    )


def _block_count(load: Column) -> Column:
    return ceil(load).cast("long")


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), block_count_col)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each document to one block of its candidate group, replicating the pivot to every block."""
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("doc_id") == col("pivot"), all_block_ids).otherwise(
        array(_block_id("blocks"))
    )
    return members.select(
        "pivot", "doc_id", explode(block_ids).alias("low")
    ).withColumn("high", col("low"))


def _assign_remaining_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign documents to tiles that cover all pairs in a group except those within its largest known component.

    The `outer` blocks hold the documents outside that component and are numbered before the `inner` blocks.
    """
    member_roots = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    member_roots = member_roots.withColumn("root", coalesce("root", "doc_id"))
    tile_layout = (
        member_roots.groupBy("pivot", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(
            F.max(struct("load", "root"))["root"].alias("biggest"),
            _block_count(F.max("load")).alias("inner"),
            _block_count(F.sum("load") - F.max("load")).alias("outer"),
        )
        .filter(col("outer") > 0)
    )
    in_largest_component = col("root") == col("biggest")
    block_id = when(in_largest_component, col("outer") + _block_id("inner")).otherwise(
        _block_id("outer")
    )
    paired_block_ids = sequence(
        lit(0), col("outer") + when(in_largest_component, 0).otherwise(col("inner")) - 1
    )
    return (
        member_roots.join(settle(tile_layout, "tile-layout"), "pivot")
        .select(
            "pivot",
            "doc_id",
            block_id.alias("own"),
            explode(paired_block_ids).alias("other"),
        )
        .select(
            "pivot",
            "doc_id",
            least("own", "other").alias("low"),
            greatest("own", "other").alias("high"),
        )
    )


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    tiles = tile_assignments.join(texts, "doc_id").groupBy("pivot", "low", "high")
    return settle(
        tiles.applyInArrow(
            lambda tile: _find_spanning_edges(likeness, tile), "a long, b long"
        ),
        "links",
    )


def _find_spanning_edges(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return at most one edge per document, preserving the connected components of the tile's similarity graph."""
    doc_ids = tile["doc_id"].to_numpy()
    shingle_sets = build_shingle_sets(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = intersection_sizes(shingle_sets)
    a, b = np.nonzero(
        np.triu(
            100 * intersections
            >= likeness.percent * (sizes[:, None] + sizes - intersections),
            1,
        )
    )
    roots = doc_ids[find_roots(len(doc_ids), a, b)]
    return pa.table({"a": doc_ids[doc_ids != roots], "b": roots[doc_ids != roots]})


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying an incidence matrix by its transpose.

    The matrix omits elements unique to one set, so only the off-diagonal entries are intersection sizes.
    """
    elements = np.concatenate(sets)
    sort_order = np.argsort(elements, kind="stable")
    row_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        sort_order
    ]
    equals_previous = np.concatenate(
        [[False], np.diff(elements[sort_order]) == 0, [False]]
    )
    is_shared = equals_previous[:-1] | equals_previous[1:]
    row_indices = row_indices[is_shared]
    col_indices = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    num_cols = col_indices.max(initial=-1) + 1
    batch_size = max(MAX_MATRIX_CELLS // len(sets), 1)
    for batch_start in range(0, num_cols, batch_size):
        batch = slice(
            *np.searchsorted(col_indices, [batch_start, batch_start + batch_size])
        )
        matrix = np.zeros(
            (len(sets), min(batch_size, num_cols - batch_start)), np.float32
        )
        matrix[row_indices[batch], col_indices[batch] - batch_start] = 1
        sizes += (matrix @ matrix.T).astype(np.int64)
    return sizes
