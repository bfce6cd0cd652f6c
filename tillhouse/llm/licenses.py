"""Scan documents for license names and notices using diagonal voting.

Every word n-gram in a document is hashed and joined to an index of template n-grams. Each hit votes for its
*diagonal*, its position in the document minus its position in the template, so all hits from one verbatim
match share a diagonal. Insertions and deletions shift the diagonal slightly, so neighbouring diagonals are
merged into a band. A band with enough votes is verified by aligning its words with the template.

Each hit includes a few words of trailing context, which are used to reconstruct the span. The corpus is
therefore read once, and only hits are shuffled, once, by document.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    struct,
    translate,
    udf,
    when,
    xxhash64,
)

from tillhouse.llm.license_templates import TEMPLATES, Template

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
CARRIED_WORDS = 12
# The index has at most one row per template word. Larger ones use a shuffle join with a bitmap prefilter of this many rows.
MAX_BROADCAST_WORDS = 500_000

SPANS = "array<struct<first_word: long, last_word: long, template: int, label: string, score: double>>"


class Span(NamedTuple):
    first_word: int
    last_word: int
    template: int
    label: str
    score: float

    @property
    def places(self) -> range:
        return range(self.first_word, self.last_word + 1)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return `doc_id`, `n_words` and the verified license `spans`, sorted by position, for each document.

    A span has zero-based `first_word` and `last_word` positions, its `template` index, its `label`, and a
    `score` from 0 to 1. When two notices overlap, the one with the lower score is dropped.
    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased.

    Null or empty text has no words and no spans. Every input row produces one output row, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    wordings = [_tokenize_template(template) for template in templates]
    ngrams_df = _extract_ngrams(
        docs, {min(len(words), GRAM_WORDS) for words in wordings}
    )
    match_ngrams = (
        _match_with_broadcast_join
        if sum(map(len, wordings)) <= MAX_BROADCAST_WORDS
        else _match_with_shuffle_join
    )
    hits_df = match_ngrams(
        ngrams_df, _build_template_index(docs.sparkSession, templates, wordings)
    )

    doc_keys = ["doc_id", "text_hash", "n_words"]
    template_keys = ["template", "slack", "min_votes"]
    diagonals_df = (
        hits_df.repartition("doc_id", "text_hash")
        .groupBy(
            *doc_keys,
            *template_keys,
            (col("at") - col("template_at")).alias("diagonal"),
        )
        .agg(
            collect_set(struct("at", "carried")).alias("votes"),
            count_if("first").alias("copies"),
        )
    )
    diagonal_window = Window.partitionBy(*doc_keys, "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("slack")
    bands_df = (
        diagonals_df.withColumn("leap", is_new_band)
        .withColumn("band", count_if("leap").over(diagonal_window))
        .groupBy(*doc_keys, *template_keys, "band")
        .agg(
            flatten(collect_list("votes")).alias("votes"),
            F.max("copies").alias("copies"),
        )
    )
    candidate_band = when(
        F.size("votes") >= col("min_votes"), struct("template", "votes")
    )
    verify_udf = udf(
        lambda candidates: _verify_spans(templates, wordings, candidates),
        SPANS,
        useArrow=True,
    )
    return (
        bands_df.groupBy(*doc_keys)
        .agg(
            collect_list(candidate_band).alias("bands"),
            F.max("copies").cast("int").alias("copies"),
        )
        .select(
            "doc_id",
            "n_words",
            explode(array_repeat(verify_udf("bands"), "copies")).alias("spans"),
        )
    )


def _tokenize_template(template: Template) -> list[str]:
    words = [
        word
        for word in re.split(SEPARATORS, template.text.encode().lower().decode())
        if word
    ]
    if not words:
        raise ValueError(f"The template for {template.label} has no words.")
    return words


def _hash_ngram(words: Column, at: Column, size: Column) -> Column:
    """Hash the `size` words starting at `at`. An n-gram truncated by the end of the text never matches a full one."""
    return xxhash64(
        size,
        *(when(size > offset, get(words, at + offset)) for offset in range(GRAM_WORDS)),
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], wordings: list[list[str]]
) -> DataFrame:
    """Build an index with one row per template n-gram. `slack` is the number of words by which a span may differ."""
    rows = []
    for template_id, (template, words) in enumerate(
        zip(templates, wordings, strict=True)
    ):
        size = min(len(words), GRAM_WORDS)
        max_edits = math.floor(len(words) / template.min_score - len(words))
        # Each differing word invalidates at most `size` n-grams.
        rows.append(
            (
                template_id,
                words,
                size,
                max_edits,
                max(len(words) - size + 1 - size * max_edits, 1),
            )
        )
    return (
        spark.createDataFrame(
            rows,
            "template int, words array<string>, size int, slack int, min_votes int",
        )
        .withColumn(
            "template_at", explode(sequence(lit(0), F.size("words") - col("size")))
        )
        .withColumn("gram", _hash_ngram(col("words"), col("template_at"), col("size")))
        .drop("words", "size")
    )


def _extract_ngrams(docs: DataFrame, sizes: set[int]) -> DataFrame:
    """Return each n-gram's `gram` hash and its document's `words`. `first` flags one sentinel n-gram per input row."""
    lowercase_text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    words = col("words")
    position = col("at")
    sizes = sorted(sizes or [GRAM_WORDS])
    # Use a generator to stop Catalyst from re-evaluating the split wherever the words are referenced.
    tokens = array_remove(split(lowercase_text, SEPARATORS), "").alias("words")
    return (
        docs.select(
            "doc_id", inline(array(struct(tokens, xxhash64("text").alias("text_hash"))))
        )
        .withColumn("size", explode(lit(sizes)))
        .withColumn(
            "at",
            explode(sequence(lit(0), greatest(F.size(words) - col("size"), lit(0)))),
        )
        .withColumns(
            {
                "gram": _hash_ngram(words, position, col("size")),
                "first": (position == 0) & (col("size") == sizes[0]),
            }
        )
    )


def _match_with_broadcast_join(runs: DataFrame, index: DataFrame) -> DataFrame:
    """Match n-grams against the broadcast index, keeping `first` rows so documents without hits still get a result."""
    return _prune_ngram_rows(
        runs.join(broadcast(index), "gram", "left"), isnotnull("template")
    )


def _match_with_shuffle_join(runs: DataFrame, index: DataFrame) -> DataFrame:
    """Match n-grams against an index of any size, using a hash bitmap to drop most non-matches before the shuffle."""
    bucket = pmod(shiftright("gram", 6), lit(MAX_BROADCAST_WORDS)).alias("cell")
    bit_position = "int(gram & 63)"
    bitmap_df = index.groupBy(bucket).agg(
        expr(f"bit_or(shiftleft(1L, {bit_position})) AS bits")
    )
    probed_df = runs.select("*", bucket).join(broadcast(bitmap_df), "cell", "left")
    candidates_df = _prune_ngram_rows(
        probed_df, expr(f"getbit(bits, {bit_position}) = 1")
    )
    return candidates_df.join(index, "gram", "left").filter(
        col("first") | isnotnull("template")
    )


def _prune_ngram_rows(runs: DataFrame, is_match: Column) -> DataFrame:
    """Keep matching and `first` n-grams, replacing `words` with `n_words` and the context words in `carried`."""
    context_words = when(is_match, F.slice("words", col("at") + 1, CARRIED_WORDS))
    filtered_df = runs.filter(col("first") | is_match)
    return filtered_df.withColumns(
        {"n_words": F.size("words").cast("long"), "carried": context_words}
    ).drop("words")


def _verify_spans(
    templates: Sequence[Template], wordings: list[list[str]], bands: list
) -> list[tuple]:
    spans = []
    for template_id, votes in bands:
        if alignment := _align(
            wordings[template_id], templates[template_id].min_score, votes
        ):
            spans.append(
                Span(
                    *alignment[:2],
                    template_id,
                    templates[template_id].label,
                    alignment[2],
                )
            )
    best_notice_scores = defaultdict(float)
    for span in sorted(spans, key=lambda span: span.score):
        if templates[span.template].min_score < 1:
            best_notice_scores.update(dict.fromkeys(span.places, span.score))
    return sorted(
        tuple(span)
        for span in spans
        if all(best_notice_scores[position] <= span.score for position in span.places)
    )


def _align(
    template_words: list[str], min_score: float, votes: list
) -> tuple[int, int, float] | None:
    """Return the first and last word positions and the score of the span in a band that best matches the template.

    The score is the number of words matched in order, divided by the length of the longer sequence.
    """
    word_by_position = {
        position + offset: word
        for position, context_words in votes
        for offset, word in enumerate(context_words)
    }
    start = min(word_by_position)
    words = [
        word_by_position.get(position)
        for position in range(start, max(word_by_position) + 1)
    ]
    blocks = SequenceMatcher(
        None, words, template_words, autojunk=False
    ).get_matching_blocks()[:-1]
    best_alignment = None
    for i, first_block in enumerate(blocks):
        num_matched = 0
        for last_block in blocks[i:]:
            num_matched += last_block.size
            length = last_block.a + last_block.size - first_block.a
            score = num_matched / max(length, len(template_words))
            if score >= min_score and (
                best_alignment is None or score > best_alignment[2]
            ):
                best_alignment = (
                    start + first_block.a,
                    start + first_block.a + length - 1,
                    score,
                )
    return best_alignment
