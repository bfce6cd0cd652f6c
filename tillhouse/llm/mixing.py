"""Mix sources to target weights using only DataFrame functions.

The documents of each source are concatenated in random order, and the resulting stream is split into
fixed-size blocks. Each source's target is converted to an exact block quota: full epochs over its stream
followed by a partial epoch, each with its own permutation. A hypergeometric splitting tree distributes the
quotas across the output shards as disjoint ranges, and each shard shuffles its blocks locally. The result is
as uniform as a global shuffle, and no task has to hold an entire source.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    nvl,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.hypergeometric import split_quotas
from tillhouse.llm.steps import settle
from tillhouse.llm.tables import deduplicate_by_doc_id
from tillhouse.operators.lookups import null_safe_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_WITH_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"

# The targets and the root of the splitting tree are computed in a single task, with one row per source.
MAX_SOURCES = 100_000
DOCUMENTS_PER_SLICE = 2**14
# A prime larger than any block count, so modular multiplication by it permutes the block indices.
LARGE_PRIME = 6_364_136_223_846_793_061

CHUNK_COLUMNS = ("shard", "position", "offset", "epoch", "first_word", "n_words")

WeightFunction = Callable[[Column, Column], Column]


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` to sources in round-robin order."""
    return lambda source, source_no: lit([float(weight) for weight in weights])[
        (source_no % len(weights)).cast("int")
    ]


def weights_by_name(weights: dict[str, float]) -> WeightFunction:
    """Return a weight function that looks up weights by source name, defaulting to 0."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return lambda source, source_no: coalesce(
        try_element_at(weight_map, source), lit(0.0)
    )


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. `weights` maps a source and its index (0-based, code point order, nulls last) to a weight.

    The mix contains `share` times the corpus word count and reads each source for at most `max_epochs`
    epochs. Any shortfall from a source is redistributed across the other sources by weight.
    """

    weights: WeightFunction
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Sizes are word counts, with words delimited by ASCII whitespace.

    - `documents`: `doc_id`, `source`, `size`
    - `sources`: `source`, `source_no`, `source_size`, `weight`, `target`
    - `pieces`: one row per chunk, mapping `n_words` words of `doc_id`, starting at `first_word`, to `offset`
      in the block at `position` of `shard`. `epoch` is the source epoch in which the chunk was sampled.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each `doc_id` and `size`, its source's `source_size` and `target`, the words `taken`, and `source`."""
        sampled_word_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            null_safe_join(self.documents, self.sources, ["source"], "inner")
            .join(sampled_word_counts, "doc_id", "left")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                coalesce("taken", lit(0)).alias("taken"),
                "source",
            )
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan which document chunks go to which shards. Each source supplies its target, rounded to a whole word.

    Null or empty texts have size 0 and are never sampled. A null source is treated as a separate source.
    Rows are deduplicated by ID, keeping the greatest text. Rows with a null ID are dropped because no chunk
    could reference them. Other columns are ignored. The plan depends only on the rows and `config`, not on
    the input partitioning.
    """
    return _build_plan(
        deduplicate_by_doc_id(docs.select("doc_id", "source", "text")), config
    )


def build_mixed_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by `plan_mix`: one row per chunk, partitioned by shard and sorted in read order.

    The output has the columns of `docs`, with `text` set to the chunk's text, plus the chunk columns, which
    overwrite input columns of the same name. A document that crosses a block boundary yields multiple chunks.
    """
    docs = deduplicate_by_doc_id(docs.drop(*CHUNK_COLUMNS))
    # Make the temporary column names longer than any in `docs` to avoid collisions.
    chunks_col, words_col = (
        "_" * max(map(len, docs.columns)) + name for name in ("pieces", "words")
    )
    chunks = (
        _build_plan(docs, config)
        .pieces.groupBy("doc_id")
        .agg(collect_list(struct(*CHUNK_COLUMNS)).alias(chunks_col))
    )
    chunk_text = array_join(
        F.slice(
            words_col, (col("first_word") + 1).cast("int"), col("n_words").cast("int")
        ),
        "",
    )
    return (
        docs.join(settle(chunks, "mix-pieces"), "doc_id")
        .withColumn(
            words_col,
            explode(
                array(regexp_extract_all("text", lit(WORD_WITH_WHITESPACE_PATTERN), 0))
            ),
        )
        .select("*", inline(chunks_col))
        .withColumn("text", chunk_text)
        .drop(chunks_col, words_col)
        .repartition("shard")
        .sortWithinPartitions("shard", "position", "offset")
    )


def _build_plan(docs: DataFrame, config: MixConfig) -> MixPlan:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    documents = settle(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id", "source", word_count.alias("size")
        ),
        "sizes",
    )
    source_sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    if (num_sources := source_sizes.count()) > MAX_SOURCES:
        raise ValueError(
            f"There are {num_sources} sources; group them into at most {MAX_SOURCES}."
        )
    sources = settle(
        _with_quotas(_with_targets(source_sizes, config), config), "source-targets"
    )
    (total_blocks,) = sources.agg(F.sum("quota")).first()
    num_shards = max(-(-(total_blocks or 0) // config.shard_blocks), 1)
    sampled_blocks = _sample_blocks(
        split_quotas(sources, num_shards, config.seed), sources, config
    )
    chunks = _build_document_chunks(
        _with_stream_offsets(documents, sources, config.seed),
        sampled_blocks,
        config.block_words,
    )
    return MixPlan(
        documents,
        sources.select("source", "source_no", "source_size", "weight", "target"),
        chunks,
    )


def _with_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, capping each source at its capacity (water-filling).

    Sources saturate in ascending order of capacity / weight. Each row computes the rate, in words per unit
    weight, for the remaining sources, assuming only the preceding ones are saturated. This rate increases
    while the next source would exceed its capacity and decreases afterwards, so the maximum is the true rate.
    """
    capacity = col("source_size") * config.max_epochs
    weight = col("weight")
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source_no"
    )
    capped_words = coalesce(
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )
    reverse_window = global_window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("source_no")
    )
    rate = try_divide(
        F.sum("source_size").over(global_window) * config.share - capped_words,
        F.sum(weight).over(reverse_window),
    )
    return (
        source_sizes.withColumn(
            "source_no",
            row_number().over(global_window.orderBy(asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", config.weights(col("source"), col("source_no")))
        .withColumn("rate", rate)
        .withColumn(
            "target",
            least(
                capacity.cast("double"),
                weight * nvl(F.max("rate").over(global_window), lit(0.0)),
            ),
        )
    )


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `words` (rounded target), `blocks` (blocks per epoch) and `quota` (blocks needed to reach the target)."""

    def block_count_sql(words_sql: str) -> str:
        return f"(({words_sql}) + {config.block_words - 1}) DIV {config.block_words}"

    quota = expr(
        f"(words DIV source_size) * blocks + {block_count_sql('words % source_size')}"
    )
    count_columns = {
        "words": F.round("target").cast("long"),
        "blocks": expr(block_count_sql("source_size")),
    }
    return sources.withColumns(count_columns).withColumn(
        "quota", when(col("words") > 0, quota).otherwise(0)
    )


def _sample_blocks(
    shard_ranges: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per sampled block: `shard`, `position` in the shard, `source_no`, `epoch`, `block` and `length`.

    Each epoch permutes the full blocks with an affine map and ends with the partial block. The last sampled
    block is truncated to match the target.
    """
    block_size, seed = config.block_words, config.seed
    epoch_step = col("turn")
    num_full_blocks = expr(f"source_size DIV {block_size}")
    affine_index = epoch_step.cast("decimal(18,0)") * LARGE_PRIME + xxhash64(
        lit(seed), "source_no", "epoch"
    )
    remaining_words = (
        least("source_size", col("words") - col("epoch") * col("source_size"))
        - epoch_step * block_size
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    return (
        shard_ranges.join(
            sources.select("source_no", "source_size", "words", "blocks"), "source_no"
        )
        .repartition("shard")
        .withColumn("draw", explode(sequence("first", col("first") + col("count") - 1)))
        .withColumns(
            {"epoch": expr("int(draw DIV blocks)"), "turn": col("draw") % col("blocks")}
        )
        .select(
            "shard",
            (row_number().over(shuffle_window) - 1).alias("position"),
            "source_no",
            "epoch",
            when(
                epoch_step < num_full_blocks,
                pmod(affine_index, num_full_blocks).cast("long"),
            )
            .otherwise(epoch_step)
            .alias("block"),
            least(remaining_words, lit(block_size)).alias("length"),
        )
    )


def _with_stream_offsets(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add `start`, the word offset of each document in its source's stream.

    Each source is hash-partitioned into slices of bounded size. Offsets combine a prefix sum within each slice
    with a prefix sum over the slice totals.
    """
    joined_docs = null_safe_join(
        documents,
        sources.select("source", "source_no", "documents"),
        ["source"],
        "inner",
    )
    doc_hash = xxhash64(lit(seed), "doc_id")
    num_slices = ceil(
        greatest(col("documents") / DOCUMENTS_PER_SLICE, sqrt("documents"))
    )
    sliced_docs = joined_docs.filter("size > 0").select(
        "doc_id", "size", "source_no", pmod(doc_hash, num_slices).alias("slice")
    )
    slice_sizes = sliced_docs.groupBy("source_no", "slice").agg(
        F.sum("size").alias("size")
    )

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    slice_offsets = slice_sizes.withColumn(
        "base", exclusive_prefix_sum(Window.partitionBy("source_no").orderBy("slice"))
    ).drop("size")
    offset_in_slice = exclusive_prefix_sum(
        Window.partitionBy("source_no", "slice").orderBy(doc_hash, "doc_id")
    )
    return sliced_docs.join(slice_offsets, ["source_no", "slice"]).withColumn(
        "start", col("base") + offset_in_slice
    )


def _build_document_chunks(
    doc_offsets: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    spanned_blocks = expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words
    chunk_start = greatest("start", block_start)
    chunk_end = least(col("start") + col("size"), block_start + col("length"))
    return (
        doc_offsets.withColumn("block", explode(spanned_blocks))
        .join(sampled_blocks, ["source_no", "block"])
        .filter(chunk_start < chunk_end)
        .withColumns(
            {
                "offset": chunk_start - block_start,
                "first_word": chunk_start - col("start"),
                "n_words": chunk_end - chunk_start,
            }
        )
        .select("doc_id", *CHUNK_COLUMNS)
    )
