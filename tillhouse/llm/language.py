"""Identify languages using rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most frequent
n-grams of a text or a language. Each text is assigned the language whose profile has the smallest
out-of-place distance from its own.

N-grams have one to three characters. They are extracted from lowercased text with non-letter sequences
collapsed to one space, and each is packed losslessly into an integer at 21 bits per code point.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8, row_number

from tillhouse.llm.steps import (
    chunk_ranges,
    limit_batch_size,
    settle,
    sanitize_utf8,
    with_text_columns,
)

UNDETERMINED = "und"
PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 400
# Cap the total number of ranked n-grams so the profiles stay small enough to broadcast.
MAX_PROFILE_ROWS = 2_000_000

SPACE = ord(" ")
SLAB_CHARACTERS = 2**20
PREDICTION = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


def build_language_profiles(
    labelled_df: DataFrame, size: int = PROFILE_SIZE
) -> DataFrame:
    """Return `lang`, `gram` and zero-based `rank` for each language's `size` most frequent n-grams across all `text`.

    Rows with a null `lang` or `text` are ignored, and duplicate rows each count. Ties are broken by code point.
    """
    limit_batch_size(labelled_df.sparkSession)
    examples_df = labelled_df.select(
        make_valid_utf8(col("lang").cast("string")).alias("lang"), "text"
    ).dropna()
    counts_df = examples_df.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    # Spark also applies rank limits of up to 1,000 before the shuffle, so no task receives all n-grams of a language.
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked_df = totals_df.withColumn("n", row_number().over(rank_window))
    return settle(
        ranked_df.filter(col("n") <= size).select(
            "lang", "gram", (col("n") - 1).alias("rank")
        ),
        "profiles",
    )


def with_language(
    docs_df: DataFrame,
    profiles_df: DataFrame,
    text_profile_size: int = TEXT_PROFILE_SIZE,
) -> DataFrame:
    """Add `lang_pred`, the language closest to the full `text`, and a similarity `score` from 0 (farthest) to 1.

    Returns `und` and 0 if the text is null or has no letters, or if there are no profiles. Ties resolve to the first
    language in code point order. Rows are classified independently, and existing columns with these names are replaced.
    """
    if profiles_df.count() > MAX_PROFILE_ROWS:
        raise ValueError(
            f"The profiles have more than {MAX_PROFILE_ROWS} rows; use fewer languages or a smaller size."
        )
    broadcast_profiles = docs_df.sparkSession.sparkContext.broadcast(
        tuple(Profiles.of(profiles_df.toArrow()))
    )

    def predict(texts: pa.Array) -> dict:
        profiles = Profiles(*broadcast_profiles.value)
        predictions = [
            profiles.nearest(text or "", text_profile_size)
            for text in texts.to_pylist()
        ]
        return {
            "lang_pred": [lang for lang, _ in predictions],
            "score": [score for _, score in predictions],
        }

    return with_text_columns(docs_df, predict, PREDICTION, "text")


class Profiles(NamedTuple):
    """All language profiles as parallel arrays sorted by n-gram. `owners` holds each entry's index into `languages`."""

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, table: pa.Table) -> "Profiles":
        table = table.sort_by("gram")
        languages = pc.unique(table["lang"]).sort()
        language_indices = pc.index_in(table["lang"], languages).to_numpy()
        ranks = table["rank"].to_numpy()
        return cls(
            languages.to_pylist(),
            table["gram"].to_numpy(),
            language_indices,
            ranks,
            int(ranks.max(initial=0)) + 1,
        )

    def nearest(self, text: str, text_profile_size: int) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:text_profile_size]]
        # An n-gram missing from a language's profile gets the maximum out-of-place distance.
        penalty = max(self.size, text_profile_size)
        match_starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, side="right") - match_starts
        match_indices = np.repeat(
            match_starts - np.cumsum(match_counts) + match_counts, match_counts
        ) + np.arange(match_counts.sum())
        rank_distances = np.abs(
            self.ranks[match_indices] - np.repeat(np.arange(len(profile)), match_counts)
        )
        scores = np.bincount(
            self.owners[match_indices], penalty - rank_distances, len(self.languages)
        )
        return self.languages[scores.argmax()], float(
            scores.max() / (penalty * len(profile))
        )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, along with their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, SPACE)[
        is_letter | np.concatenate([[True], is_letter[:-1]])
    ]
    partial_counts = []
    for start in range(0, len(code_points), SLAB_CHARACTERS):
        unigrams = code_points[start : start + SLAB_CHARACTERS + 2].astype(np.int64)
        bigrams = unigrams[:-1] << 21 | unigrams[1:]
        trigrams = bigrams[:-1] << 21 | unigrams[2:]
        intraword_trigrams = trigrams[unigrams[1:-1] != SPACE]
        unigrams = unigrams[:SLAB_CHARACTERS]
        bigrams = bigrams[:SLAB_CHARACTERS]
        partial_counts.append(
            np.unique(
                np.concatenate(
                    [unigrams[unigrams != SPACE], bigrams, intraword_trigrams]
                ),
                return_counts=True,
            )
        )
    return _merge_ngram_counts(partial_counts)


def _merge_ngram_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = sanitize_utf8(batch["text"].filter(pc.equal(batch["lang"], lang)))
            ngrams, counts = _merge_ngram_counts(
                [
                    count_ngrams(" ".join(texts[chunk].to_pylist()))
                    for chunk in chunk_ranges(texts)
                ]
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )
