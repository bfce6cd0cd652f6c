"""Two-stage suffix array construction for a single bounded block of bytes.

Based on Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999), with the
suffix types of Ko and Aluru (2003). Only *S-type* suffixes, which are smaller than their successors, are
sorted directly. A single scan over the first-byte buckets then induces the positions of the *L-type* suffixes:
each is derived from the position of its successor, which the scan has already visited.

Suffixes are ordered by at least their first `depth` bytes, and the data is treated as zero-padded.
"""

import numpy as np

from tillhouse.llm.words import sizes_to_offsets, sliding_uint64_view


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix offsets of `data` in lexicographic order. Ties on the first `depth` bytes may be in any order."""
    values = np.frombuffer(data, np.uint8)
    s_suffixes = _radix_sort_suffixes(
        sliding_uint64_view(data, ">").astype(np.uint64),
        np.flatnonzero(_is_s_type(values)),
        depth,
    )
    return _induced_sort(values, s_suffixes)


def build_lcp_array(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each entry in `suffixes` and the previous one, capped at `depth`."""
    view = sliding_uint64_view(data).astype(np.uint64)
    lcp = np.full(len(suffixes), depth)
    lcp[:1] = 0
    indices = np.arange(1, len(suffixes))
    previous = suffixes[:-1]
    current = suffixes[1:]
    for offset in range(0, depth, 8):
        diff_bits = _read_at_offset(view, previous, offset) ^ _read_at_offset(
            view, current, offset
        )
        is_equal = diff_bits == 0
        mismatches = diff_bits[~is_equal]
        lcp[indices[~is_equal]] = offset + (
            np.bitwise_count(~mismatches & (mismatches - np.uint64(1))) // 8
        ).astype(np.int64)
        indices = indices[is_equal]
        previous = previous[is_equal]
        current = current[is_equal]
    return np.minimum(lcp, depth)


def _read_at_offset(view: np.ndarray, positions: np.ndarray, offset: int) -> np.ndarray:
    """Read the integer `offset` bytes after each position, returning zero past the end of the data."""
    shifted = positions + offset
    values = view.take(shifted, mode="clip")
    values[shifted >= len(view)] = 0
    return values


def _is_s_type(values: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those whose first byte is less than the next byte that differs from it."""
    run_ends = np.flatnonzero(values[:-1] != values[1:])
    is_ascending = np.append(values[run_ends] < values[run_ends + 1], False)
    return np.repeat(
        is_ascending, np.diff(run_ends, prepend=-1, append=len(values) - 1)
    )


def _radix_sort_suffixes(
    view: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """MSD radix sort the suffixes a few bytes per pass, refining only those that are still tied.

    Each sort key packs the tie group id into its high bits, followed by as many of the next bytes as fit.
    """
    indices = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    tied = suffixes.copy()
    while len(indices) and offset < depth:
        width = (64 - int(group_ids[-1]).bit_length()) // 8
        keys = _read_at_offset(view, tied, offset) >> np.uint64(64 - 8 * width)
        if width < 8:
            keys |= group_ids << np.uint64(8 * width)
        # Keys are nearly sorted in later passes, which favours the merge-based stable sort.
        order = np.argsort(keys, kind="stable" if offset > 8 else None)
        keys, tied = keys[order], tied[order]
        suffixes[indices] = tied
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        indices = indices[unresolved]
        tied = tied[unresolved]
        group_ids = np.cumsum(is_group_start[unresolved], dtype=np.uint64)
        offset += width
    return suffixes


def _induced_sort(values: np.ndarray, s_suffixes: np.ndarray) -> np.ndarray:
    """Induce the full suffix array in one ascending bucket scan. L-type suffixes lead each bucket, in discovery order."""
    s_offsets = sizes_to_offsets(np.bincount(values[s_suffixes], minlength=256))
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    sorted_buckets = [s_suffixes[:0]]
    if len(values):
        pending[values[-1]].append(np.array([len(values) - 1]))
    for byte in np.flatnonzero(np.bincount(values, minlength=256)):
        bucket = []
        l_suffixes = np.concatenate([s_suffixes[:0], *pending[byte]])
        # An L-type suffix preceded by the same byte adds its predecessor to the current bucket.
        while len(l_suffixes):
            bucket.append(l_suffixes)
            l_suffixes = (
                l_suffixes[(values[l_suffixes - 1] == byte) & (l_suffixes > 0)] - 1
            )
        bucket = np.concatenate(
            [*bucket, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]]
        )
        sorted_buckets.append(bucket)
        induced = bucket[(values[bucket - 1] > byte) & (bucket > 0)] - 1
        first_bytes = values[induced]
        counts = np.bincount(first_bytes)
        induced = induced[np.argsort(first_bytes, kind="stable")]
        offsets = sizes_to_offsets(counts)
        for target_byte in np.flatnonzero(counts).tolist():
            pending[target_byte].append(
                induced[offsets[target_byte] : offsets[target_byte + 1]]
            )
    return np.concatenate(sorted_buckets)
