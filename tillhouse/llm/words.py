"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"


def build_byte_mask_table(byte_values) -> bytes:
    """Build a `bytes.translate` table that maps the given byte values to 1 and all others to 0."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


NOT_WHITE_SPACE = build_byte_mask_table(set(range(256)) - set(WHITE_SPACE))
# ASCII letters and digits, plus every byte of a non-ASCII character.
ALPHANUMERIC = build_byte_mask_table(
    value for value in range(256) if value > 127 or chr(value).isalnum()
)


class Texts(NamedTuple):
    """Newline-terminated texts concatenated into one UTF-8 buffer. Text i starts at offset `bounds[i]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build the buffer from an Arrow array, treating nulls as empty strings."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            (
                terminated.buffers()[2].slice(0, offsets[-1]).to_pybytes()
                if len(texts)
                else b""
            ),
            offsets,
        )

    def flags(self, mask_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a table from `build_byte_mask_table`."""
        return np.frombuffer(self.data.translate(mask_table), np.bool_)

    def count(self, mask_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a table from `build_byte_mask_table`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.flags(mask_table)), self.bounds)
        )


class Words(NamedTuple):
    """64-bit word hashes for a batch of texts. The words of text i start at index `bounds[i]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, mask_table: bytes = NOT_WHITE_SPACE) -> "Words":
        """Split texts into words and hash them. A word is a maximal run of bytes that match `mask_table`."""
        starts, ends = find_true_runs(texts.flags(mask_table))
        return cls(
            hash_ranges(texts.data, starts, ends), np.searchsorted(starts, texts.bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, offsets) -> np.ndarray:
        """Compute an n-gram hash for each word from the words at the given offsets after it.

        N-grams that extend past the end of their text are invalid; use `remaining` to identify them.
        """
        ngram_hashes = np.zeros(len(self.hashes), np.uint64)
        for offset in offsets:
            shifted_hashes = self.hashes[offset:]
            ngram_hashes[: len(shifted_hashes)] += shifted_hashes * odd_constant(offset)
        return ngram_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_constant(seed: int) -> np.uint64:
    """Return a deterministic, pseudorandom odd multiplier for `seed`."""
    return mix64(np.array([seed]))[0] | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def expand_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given consecutive segment sizes."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view of the 8 bytes at each offset of `data` as a uint64, zero-padded past the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range of `data`, reading it in 8-byte chunks."""
    view = sliding_uint64_view(data)
    lengths = ends - starts

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        remaining_bytes = remaining_bytes.astype(np.uint64)
        excess_bits = np.uint64(64) - np.minimum(
            remaining_bytes, np.uint64(8)
        ) * np.uint64(8)
        return mix64(
            (view[positions] << excess_bits) + remaining_bytes * odd_constant(0)
        )

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    segment_indices, chunk_indices = expand_segment_indices(
        (lengths[long_ranges] - 1) // 8
    )
    range_indices = long_ranges[segment_indices]
    offsets = 8 * (chunk_indices + 1)
    np.add.at(
        hashes,
        range_indices,
        hash_chunks(starts[range_indices] + offsets, lengths[range_indices] - offsets),
    )
    hashes[long_ranges] = mix64(hashes[long_ranges])
    return hashes
