"""Per-document text statistics used by the quality rules."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.steps import with_text_columns
from tillhouse.llm.words import WHITE_SPACE, Texts, Words, build_byte_mask_table, mix64

REPEAT_WINDOW = 8

SYMBOL_BYTES = build_byte_mask_table(b"#*$%&|<>")
UPPERCASE_BYTES = build_byte_mask_table(string.ascii_uppercase.encode())
PUNCTUATION_BYTES = build_byte_mask_table(string.punctuation.encode())
# Whitespace and UTF-8 continuation bytes.
WHITESPACE_OR_CONTINUATION_BYTES = build_byte_mask_table(
    [*WHITE_SPACE, *range(0x80, 0xC0)]
)

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_doubled_words",
)


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add quality signal counts computed over the full `text`, tokenised on ASCII whitespace.

    - `n_words` and `word_chars`: words and the code points they contain
    - `n_symbols` (#*$%&|<>), `n_capitals` (A-Z) and `n_punctuation` (ASCII)
    - `n_lines` and `n_dup_lines`: non-blank lines and those that duplicate an earlier line
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text
    - `n_doubled_words`: words equal to the previous word

    All are 0 for null or empty text. Rows are processed independently, and existing columns with these names are replaced.
    """
    return with_text_columns(
        docs,
        count_signals,
        pa.schema([(name, pa.int64()) for name in SIGNAL_COLUMNS]),
        "text",
    )


def count_signals(chunk: pa.Array) -> dict:
    texts = Texts.of(chunk)
    words = Words.of(texts)
    text_indices = words.owners()
    is_doubled = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    lines_per_text = [
        [line for line in texts.data[start:end].split(b"\n") if line.strip()]
        for start, end in pairwise(texts.bounds.tolist())
    ]
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.bounds)
        - texts.count(WHITESPACE_OR_CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOL_BYTES),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": np.bincount(
            text_indices[_repeated_ngram_mask(words, text_indices)],
            minlength=len(chunk),
        ),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": texts.count(UPPERCASE_BYTES),
        "n_punctuation": texts.count(PUNCTUATION_BYTES),
        "n_doubled_words": np.bincount(
            text_indices[1:][is_doubled], minlength=len(chunk)
        ),
    }


def _repeated_ngram_mask(words: Words, text_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    # Salt each n-gram hash with its text index so that a single sort finds the repeats within every text.
    ngram_hashes = (
        words.grams(range(REPEAT_WINDOW))
        + mix64(np.arange(len(words.counts)))[text_indices]
    )[starts]
    order = np.argsort(ngram_hashes)
    match_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate([match_indices, match_indices + 1])]]
    mask = np.zeros(len(words.hashes), np.bool_)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
