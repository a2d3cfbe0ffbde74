"""NumPy and Arrow helpers for executor-side processing."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each full sliding window of ``window_size`` values."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:n_windows].copy()
    for offset in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + n_windows]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each maximal run of equal values."""
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``text`` each to bound memory. Rows are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in iter_equal_runs(
            lengths_to_offsets(lengths)[:-1] // target_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with the same ``key``, across batch boundaries. Keys must be non-null."""
    chunks = (
        batch[run]
        for batch in batches
        for run in iter_equal_runs(batch[key].dictionary_encode().indices.to_numpy())
    )
    for _, (first, *rest) in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
        yield pa.concat_batches([first, *rest]) if rest else first


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
