"""Compute anchors (minimizers), which route identical substrings to the same task without emitting a row for each.

Based on Schleimer, Wilkerson and Aiken, "Winnowing" (2003). The anchor of a byte window is its fixed-size
substring with the smallest hash. It depends only on the window's content, so identical windows have identical
anchors. Adjacent windows usually share an anchor, so a run of windows is emitted as a single row.
Shorter anchors give longer runs, but also more false positives: different windows that share an anchor.
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.words import (
    Texts,
    sliding_uint64_view,
    mix64,
    odd_constant,
    expand_segment_indices,
)

SLAB_WINDOWS = 2**15
MAX_RUN_WINDOWS = 512
PLACE_BITS = np.uint64(2**24 - 1)


def compute_anchor_runs(texts: Texts, length: int, size: int) -> dict[str, np.ndarray]:
    """Group the `length`-byte windows of each `text` into runs that share an `anchor` of `size` bytes.

    Each run has a `start` offset, a count of `windows` and a count of anchor occurrences (`places`). Two identical
    windows imply two occurrences, so a window can only be a duplicate if its anchor's `places` sum to at least 2.
    """
    batches = list(_iter_anchor_changes(texts.data, length, size))
    change_offsets, anchors = map(
        np.concatenate,
        zip((np.empty(0, np.int64), np.empty(0, np.int64)), *batches, strict=True),
    )
    text_starts = texts.bounds[:-1]
    window_limits = np.maximum(texts.bounds[1:] - length, text_starts)

    starts = np.union1d(change_offsets, text_starts)
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(texts.data)), window_limits[text_indices]
    )
    valid = starts < ends
    starts = starts[valid]
    ends = ends[valid]
    text_indices = text_indices[valid]
    anchors = anchors[np.searchsorted(change_offsets, starts, side="right") - 1]

    # Merge adjacent runs with the same anchor. In periodic text, its position shifts each period but its value does not.
    is_run_start = np.ones(len(starts), np.bool_)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    run_start_indices = np.flatnonzero(is_run_start)
    anchor_counts = np.diff(run_start_indices, append=len(starts))
    window_counts = (
        ends[run_start_indices + anchor_counts - 1] - starts[run_start_indices]
    )
    run_indices, chunk_indices = expand_segment_indices(
        -(-window_counts // MAX_RUN_WINDOWS)
    )
    row_indices = run_start_indices[run_indices]
    chunk_offsets = chunk_indices * MAX_RUN_WINDOWS
    return {
        "text": text_indices[row_indices],
        "anchor": anchors[row_indices],
        "start": starts[row_indices]
        - text_starts[text_indices[row_indices]]
        + chunk_offsets,
        "windows": np.minimum(
            window_counts[run_indices] - chunk_offsets, MAX_RUN_WINDOWS
        ),
        "places": anchor_counts[run_indices],
    }


def _iter_anchor_changes(
    data: bytes, length: int, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the window offsets where the anchor position changes, with the new anchors' hashes."""
    view = sliding_uint64_view(data)
    candidates_per_window = length - size + 1
    previous_position = -1
    for batch_start in range(0, len(data) - length + 1, SLAB_WINDOWS):
        window_count = min(SLAB_WINDOWS, len(data) - length + 1 - batch_start)
        hash_count = window_count + candidates_per_window - 1
        lanes = mix64(view[batch_start : batch_start + hash_count + size - 8])
        hashes = lanes[:hash_count].copy()
        for offset in range(size - 8, 0, -8):
            hashes += lanes[offset : offset + hash_count] * odd_constant(offset)
        # Pack the position into each hash's low bits, so the minimum also gives the argmin and ties go to the leftmost.
        min_hashes = (hashes & ~PLACE_BITS) | np.arange(hash_count, dtype=np.uint64)
        span = 1
        while span < candidates_per_window:
            step = min(span, candidates_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        positions = (min_hashes & PLACE_BITS).view(np.int64)
        change_offsets = np.flatnonzero(
            np.diff(positions, prepend=previous_position - batch_start) != 0
        )
        previous_position = batch_start + positions[-1]
        yield batch_start + change_offsets, hashes[positions[change_offsets]].view(
            np.int64
        )
