"""Partition vectors into Voronoi cells by nearest pivot, and find the cells that may contain near duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from formlake.llm.arrays import run_start_mask, list_array, lengths_to_offsets

MATRIX_CELLS = 1 << 21
# Tolerance added to bounds; much larger than any float64 rounding error.
ROUNDING_MARGIN = 1e-9


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null components become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale them by powers of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between ``left`` and ``right`` in float64."""
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def normalize_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the finite, nonzero vectors and their L2-normalized values.

    After normalization, vectors are zero-padded or truncated to ``dim``, which preserves their
    dot products with vectors of that dimension.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    unit_vectors = np.zeros((len(vectors), dim))
    is_valid = np.zeros(len(vectors), bool)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = as_matrix(vectors.take(rows))
        is_finite_nonzero = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        rows = rows[is_finite_nonzero]
        matrix = rescale_vectors(matrix[is_finite_nonzero])
        unit_vectors[rows, :length] = (
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        )[:, :dim]
        is_valid[rows] = True
    return np.flatnonzero(is_valid), unit_vectors[is_valid]


def quantize_vectors(vectors: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Quantize finite, nonzero vectors to int8. Return the codes and the L2 error in each unit vector.

    The cosine similarity of two codes differs from that of the originals by at most the sum of their errors.
    """
    lengths = vectors.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]

    def norms(values: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(values**2, starts))

    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    codes = np.rint(127 * values)
    residuals = values / np.repeat(norms(values), lengths) - codes / np.repeat(
        norms(codes), lengths
    )
    return (
        list_array(codes.astype(np.int8), lengths),
        norms(residuals) + ROUNDING_MARGIN,
    )


def select_diverse_pivots(sample: pa.Array, max_cosine: float) -> np.ndarray:
    """Select unit-length pivots from the sample, skipping vectors too similar to an earlier one.

    Near-duplicate pivots would split a duplicate group across many cells. A sample with no
    valid vectors yields a single pivot, so all vectors are compared with each other.
    """
    dim = sample.value_lengths().fill_null(0).to_numpy().max(initial=1)
    unit_vectors = normalize_vectors(sample, dim)[1]
    if not len(unit_vectors):
        return np.ones((1, 1))
    duplicate_masks = [
        np.tril(
            unit_vectors[chunk] @ unit_vectors.T >= max_cosine, chunk.start - 1
        ).any(axis=1)
        for chunk in iter_row_chunks(len(unit_vectors), len(unit_vectors))
    ]
    return unit_vectors[~np.concatenate(duplicate_masks)]


def sort_pivots_by_density(
    pivots: np.ndarray, sample: pa.Array, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivots sorted by sample neighbour count, and the sample fraction in the cells before each."""
    unit_vectors = normalize_vectors(sample, pivots.shape[1])[1]
    neighbour_counts, cell_sizes = np.zeros((2, len(pivots)), np.int64)
    for chunk in iter_row_chunks(len(unit_vectors), len(pivots)):
        similarities = unit_vectors[chunk] @ pivots.T
        neighbour_counts += (similarities >= min_cosine).sum(axis=0)
        cell_sizes += np.bincount(similarities.argmax(axis=1), minlength=len(pivots))
    order = np.argsort(neighbour_counts, kind="stable")
    return pivots[order], lengths_to_offsets(cell_sizes[order])[:-1] / max(
        len(unit_vectors), 1
    )


def iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that limit the memory used by a matrix with ``n_columns`` columns."""
    chunk_size = max(MATRIX_CELLS // n_columns, 1)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def find_candidate_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest pivot, their cosine similarity, and a mask of cells that may contain a match.

    For a vector x with nearest pivot p, the cell of pivot q lies beyond the hyperplane bisecting p and q. The
    sine of the angle from x to that hyperplane is (x.p - x.q) / |p - q|, and no vector in the cell is closer.
    """
    similarities = unit_vectors @ pivots.T
    nearest_pivot = similarities.argmax(axis=1)
    max_similarity = similarities.max(axis=1)
    squared_distances = 2 - 2 * pivots[nearest_pivot] @ pivots.T + ROUNDING_MARGIN
    margins = np.sqrt(squared_distances * (1 - min_cosine**2 + ROUNDING_MARGIN))
    return (
        nearest_pivot,
        max_similarity,
        max_similarity[:, None] - similarities <= margins,
    )


def assign_inverted_lists(
    cell_mask: np.ndarray, cumulative_fractions: np.ndarray, n_lists: np.ndarray
) -> pa.ListArray:
    """Return, for each row, the sorted ids of the inverted lists that contain its selected cells.

    Consecutive cells are grouped into ``n_lists`` lists of roughly equal size using ``cumulative_fractions``.
    """
    rows, cell_ids = np.nonzero(cell_mask)
    list_ids = (cumulative_fractions[cell_ids] * n_lists[rows]).astype(np.int32)
    is_distinct = run_start_mask(rows) | run_start_mask(list_ids)
    return list_array(
        list_ids[is_distinct], np.bincount(rows[is_distinct], minlength=len(cell_mask))
    )
