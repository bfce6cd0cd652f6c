"""Generate candidate PII spans for a line and extract their span-level features.

A candidate has at most `MAX_TOKENS` tokens and contains a *trigger*: a digit, an at sign, or the word after an
honorific. Text without a trigger has only one possible segmentation, so it needs no model inference.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.pii_patterns import extract_digits, iban_remainder, passes_luhn
from tillhouse.llm.semi_crf import FEATURE_BITS, Candidates
from tillhouse.llm.words import mix64

MAX_TOKENS = 16
SPAN_STARTS_PER_BATCH = 2048

TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
HONORIFICS = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
# Each match ends inside its trigger token. The pattern must be compatible with Python, Java and RE2.
TRIGGER_PATTERN = rf"[0-9]+|@|[\[(]at[\])]|(?:{'|'.join(HONORIFICS)})\.? [^\sa-z]|[Nn]ame(?: is|:) [^\sa-z]"
HEX_PATTERN = re.compile("[0-9a-f]+|[0-9A-F]+")
IBAN_PATTERN = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


class Tokens(NamedTuple):
    """Token offsets for a line. A token is an alphanumeric run or any other single non-whitespace character."""

    line: str
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, line: str) -> "Tokens":
        return cls(
            line,
            *np.array(
                [match.span() for match in TOKEN_PATTERN.finditer(line)], np.int64
            )
            .reshape(-1, 2)
            .T,
        )


class TokenFeatures(NamedTuple):
    """Numeric features per token. Each array ends with a sentinel entry that represents both line boundaries."""

    word: np.ndarray
    kind: np.ndarray
    shape: np.ndarray
    digits: np.ndarray
    letters: np.ndarray
    above_byte: np.ndarray
    at_sign: np.ndarray
    may_open: np.ndarray


def candidates(tokens: Tokens) -> Iterator[Candidates]:
    """Yield the candidate spans of a line with their hashed features, in batches of bounded size."""
    line, num_tokens = tokens.line, len(tokens.starts)
    token_texts = [
        line[start:end]
        for start, end in zip(tokens.starts.tolist(), tokens.ends.tolist(), strict=True)
    ]
    features = TokenFeatures(
        *np.array(
            [_extract_token_features(text) for text in [*token_texts, ""]], np.int64
        ).T
    )
    space_before = np.concatenate(
        [[True], tokens.starts[1:] > tokens.ends[:-1], [True]]
    )
    is_word = (features.letters[:-1] > 0) & (features.digits[:-1] == 0)
    previous_word = np.concatenate(
        [[-1], np.maximum.accumulate(np.where(is_word, np.arange(num_tokens), -1))]
    )
    triggers = (
        np.searchsorted(
            tokens.starts, [match.end() for match in re.finditer(TRIGGER_PATTERN, line)]
        )
        - 1
    )
    next_trigger = np.append(triggers, num_tokens + MAX_TOKENS)[
        np.searchsorted(triggers, np.arange(num_tokens))
    ]
    span_starts = np.flatnonzero(
        (next_trigger - np.arange(num_tokens) < MAX_TOKENS)
        & (features.may_open[:-1] > 0)
    )

    for batch_offset in range(0, len(span_starts), SPAN_STARTS_PER_BATCH):
        batch_starts = span_starts[batch_offset : batch_offset + SPAN_STARTS_PER_BATCH]
        windows = np.minimum(batch_starts[:, None] + np.arange(MAX_TOKENS), num_tokens)
        end_mask = (windows >= next_trigger[batch_starts, None]) & (
            (features.digits + features.letters)[windows] > 0
        )
        first = batch_starts[np.nonzero(end_mask)[0]]
        last = windows[end_mask]
        if len(first):
            inner_features = _extract_inner_features(
                tokens, features, space_before, windows, end_mask
            )
            context_word = previous_word[first]
            left = features.kind[first - 1] * 2 + space_before[first]
            right = features.kind[last + 1] * 2 + space_before[last + 1]
            lookahead = np.minimum(last + 2, num_tokens)
            context_features = [
                left,
                right,
                # Capture whether the span is part of a longer string with no spaces, such as a number in a date.
                left * 7
                + np.where(
                    space_before[first] | space_before[first - 1],
                    0,
                    features.kind[np.maximum(first - 2, -1)],
                ),
                right * 7
                + np.where(
                    space_before[last + 1] | space_before[lookahead],
                    0,
                    features.kind[lookahead],
                ),
                features.word[context_word],
                features.word[context_word] * 7 + features.kind[first],
            ]
            feature_matrix = np.stack(
                [
                    feature.astype(np.uint64)
                    for feature in (*inner_features, *context_features)
                ],
                axis=1,
            )
            hashed_features = mix64(
                feature_matrix + mix64(np.arange(feature_matrix.shape[1]))
            ) >> np.uint64(64 - FEATURE_BITS)
            yield Candidates(first, last + 1, hashed_features.astype(np.int32))


def _extract_token_features(token: str) -> tuple[int, ...]:
    num_digits = 0 if token.isalpha() else len(extract_digits(token))
    if token.isalpha():
        kind = "lower" if token.islower() else "upper" if token.isupper() else "title"
        shape = kind
    elif num_digits and num_digits == len(token):
        kind, shape = "number", f"number {min(num_digits, 20)}"
    elif token.isalnum():
        kind = "mixed"
        shape = f"mixed {bool(HEX_PATTERN.fullmatch(token))} {min((len(token) - 1).bit_length(), 6)}"
    else:
        kind = shape = token
    hashes = (
        zlib.crc32(text.encode())
        for text in (shape if num_digits else token.lower(), kind, shape)
    )
    num_letters = len(token) - num_digits if token.isalnum() else 0
    exceeds_byte = kind == "number" and (num_digits > 3 or int(token) > 255)
    return (
        *hashes,
        num_digits,
        num_letters,
        exceeds_byte,
        token == "@",
        token.isalnum() or token in ("+", "("),
    )


def _extract_inner_features(
    tokens: Tokens,
    features: TokenFeatures,
    space_before: np.ndarray,
    windows: np.ndarray,
    end_mask: np.ndarray,
) -> list:
    """Extract features from the tokens inside each span.

    Each row of `windows` holds the token indices from one span start, and `end_mask` marks each span's last token.
    """
    first = windows[np.nonzero(end_mask)[0], 0]
    last = windows[end_mask]
    inner_spaces = space_before[windows] & (np.arange(MAX_TOKENS) > 0)

    def sum_per_span(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values, axis=1)[end_mask]

    def hash_sequence(token_hashes: np.ndarray) -> np.ndarray:
        return sum_per_span(
            mix64(
                (token_hashes[windows] * 2 + inner_spaces) * MAX_TOKENS
                + np.arange(MAX_TOKENS)
            )
        )

    num_digits = sum_per_span(features.digits[windows])
    num_letters = sum_per_span(features.letters[windows])
    num_spaces = sum_per_span(inner_spaces)
    num_lowercase_words = sum_per_span(
        inner_spaces & (features.kind[windows] == zlib.crc32(b"lower"))
    )
    checksum = np.zeros(len(first), np.int64)
    for i in np.flatnonzero(
        (num_digits >= 12)
        & (num_digits + num_letters <= 34)
        & (num_lowercase_words == 0)
    ):
        checksum[i] = _checksum_feature(
            tokens.line[tokens.starts[first[i]] : tokens.ends[last[i]]]
        )
    return [
        np.zeros_like(first),
        last - first,
        hash_sequence(features.kind),
        hash_sequence(features.shape),
        hash_sequence(features.kind) + (sum_per_span(features.above_byte[windows]) > 0),
        hash_sequence(features.shape) + checksum.astype(np.uint64),
        checksum,
        np.minimum(num_digits, 24) * 2 + (num_letters > 0),
        np.minimum(num_digits + num_letters, 64) // 4 * 2 + (num_spaces > 0),
        np.minimum(sum_per_span(features.at_sign[windows]), 2) * 2 + (num_spaces > 0),
        np.minimum(num_lowercase_words, 3),
        features.shape[first],
        features.shape[last],
        features.word[first],
        features.word[last],
    ]


def _checksum_feature(span_text: str) -> int:
    """Return 1 for a valid card number, 2 for a valid IBAN, -1 or -2 if the respective checksum fails, otherwise 0."""
    normalized = span_text.replace(" ", "").replace("-", "")
    if 13 <= len(normalized) <= 19 and normalized == extract_digits(normalized):
        return 1 if passes_luhn(normalized) else -1
    if IBAN_PATTERN.fullmatch(normalized):
        return 2 if iban_remainder(normalized) == 1 else -2
    return 0
