"""Word shingles and their SuperMinHash signatures.

Based on Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
Each set element permutes the signature slots and draws a candidate value in [j, j + 1) for its j-th slot.
Because an element cannot be small in every slot, the slots are negatively correlated, and the fraction of
matching slots estimates similarity with as little as half the variance of plain MinHash. Once every slot
holds a value below j, later candidates cannot lower it, so large sets need only one step per element.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import Texts, Words, mix64, odd_constant

EMPTY = np.iinfo(np.uint64).max
HALF_BITS = np.uint64(32)
LOW_HALF_MASK = np.uint64(2**32 - 1)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text shorter than `shingle_size` words yields one shingle of all its words. A null text or a text
    with no words yields none.
    """
    words = Words.of(Texts.of(pc.ascii_lower(texts)))
    ngram_hashes = words.grams(range(shingle_size))

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_size:
            return Words(words.hashes[start:end], np.array([0, end - start])).grams(
                range(end - start)
            )[:1]
        sorted_hashes = np.sort(ngram_hashes[start : end - shingle_size + 1])
        return np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )

    return [get_shingles(start, end) for start, end in pairwise(words.bounds.tolist())]


def compute_signatures(shingle_sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` values for each set, one set per row.

    Each value packs the step into its upper 32 bits and a random fraction into its lower 32 bits. Each step
    is vectorized over all elements of all sets, and a set is skipped once all of its slots are filled.
    """
    signatures = np.full((len(shingle_sets), num_slots), EMPTY)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    elements = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
    permutations = row_indices = None
    for step in range(num_slots):
        if not len(elements):
            break
        hashes = mix64(elements ^ odd_constant(step))
        swap_indices = step + (
            ((hashes & LOW_HALF_MASK) * np.uint64(num_slots - step)) >> HALF_BITS
        ).astype(np.intp)
        slots = permutations[row_indices, swap_indices] if step else swap_indices
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + slots,
            (np.uint64(step) << HALF_BITS) | (hashes >> HALF_BITS),
        )
        active = np.flatnonzero((signatures == EMPTY).any(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        swap_indices = swap_indices[active]
        if step:
            row_indices = row_indices[active]
        else:
            # Allocate permutations after the first step: most elements belong to sets that are already complete.
            row_indices = np.arange(len(active))
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
                (len(row_indices), 1),
            )
        permutations[row_indices, swap_indices] = permutations[row_indices, step]
    return signatures


def choose_rows_per_band(
    num_slots: int, similarity: float, max_miss_rate: float
) -> int:
    """Return the largest LSH band size whose false negative rate at `similarity` is at most `max_miss_rate`."""
    valid_sizes = [
        rows
        for rows in range(1, num_slots + 1)
        if (1 - similarity**rows) ** (num_slots // rows) <= max_miss_rate
    ]
    if not valid_sizes:
        raise ValueError(
            f"{num_slots} slots are too few to find pairs at a similarity of {similarity}."
        )
    return max(valid_sizes)


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band to a 64-bit key. Slots are salted by position, so different bands get different keys."""
    num_signatures = len(signatures)
    num_bands = signatures.shape[1] // rows_per_band
    slot_hashes = mix64(
        signatures[:, : num_bands * rows_per_band]
        ^ mix64(np.arange(num_bands * rows_per_band))
    )
    return (
        slot_hashes.reshape(num_signatures, num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
