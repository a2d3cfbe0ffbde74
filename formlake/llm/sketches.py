"""Shingle sets and their fast similarity sketches.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formlake.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    iter_equal_runs,
    mix64,
    rolling_hashes,
)
from formlake.llm.words import TokenizedTexts

EMPTY_BIN = np.iinfo(np.uint64).max
MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words, or none if it has no words.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = rolling_hashes(word_hashes, shingle_size)

    def build_shingle_set(start: int, n_words: int) -> np.ndarray:
        if n_words < shingle_size:
            return rolling_hashes(word_hashes[start : start + n_words], max(n_words, 1))
        sorted_shingles = np.sort(shingles[start : start + n_words - shingle_size + 1])
        return sorted_shingles[run_start_mask(sorted_shingles)]

    return list(map(build_shingle_set, words.first.tolist(), words.counts.tolist()))


def flatten(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all sets and the set index of each element."""
    return np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(elements) for elements in sets]
    )


def fast_sketches(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute one sketch per set. Two sketches match in a bin with probability equal to their Jaccard similarity.

    In each of the first ``n_bins`` rounds, every element is hashed to a bin. In round ``n_bins + b``,
    all elements go to bin ``b``, so a non-empty set fills every bin. Each bin keeps the minimum
    (round, hash), so a sketch is final once its bins are filled, after O(n + n_bins log n_bins) hashes.
    """
    sketches = np.full((len(sets), n_bins), EMPTY_BIN)
    elements, set_ids = flatten(sets)
    next_round = 0
    while len(elements):
        # Only small sets need many rounds, so later rounds are processed in batches.
        rounds = np.arange(
            next_round,
            min(next_round + next_round // 3 + 1, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + mix64((rounds + 1) * GOLDEN_GAMMA))
        bins = np.where(
            rounds < n_bins, (hashes & 0xFFFFFFFF) * n_bins >> 32, rounds - n_bins
        )
        flat_indices = set_ids * n_bins + bins.view(np.int64)
        np.minimum.at(
            sketches.reshape(-1),
            flat_indices.ravel(),
            (rounds << 32 | hashes >> 32).ravel(),
        )
        unfinished = (sketches == EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[unfinished]
        set_ids = set_ids[unfinished]
        next_round = next_round + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` equal LSH bands and hash each band with its index."""
    bands = sketches.reshape(len(sketches), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinate in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, coordinate])
    return keys.view(np.int64)


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise set intersection sizes. Only off-diagonal entries are valid."""
    elements, set_ids = flatten(sets)
    order = np.argsort(elements)
    is_first = run_start_mask(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[order][is_shared]
    element_ids = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for chunk in iter_equal_runs(element_ids // max(MATRIX_CELLS // len(sets), 1)):
        columns = element_ids[chunk] - element_ids[chunk.start]
        membership = np.zeros((len(sets), columns[-1] + 1), np.float32)
        membership[set_ids[chunk], columns] = 1
        sizes += (membership @ membership.T).astype(np.int64)
    return sizes
