"""Vectorized whitespace tokenization that represents words as UTF-8 byte offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    find_true_runs,
)

SPACE, TAB, CARRIAGE_RETURN = 0x20, 0x09, 0x0D
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """An array of non-null texts, split into words on ASCII whitespace.

    ``data`` holds the texts, each followed by a space, and text ``i`` starts at ``offsets[i]``.
    Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` has ``counts[i]`` words, starting at word ``first[i]``.
    """

    def __init__(self, texts: pa.Array):
        delimited = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        self.offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
        self.data = np.frombuffer(delimited.buffers()[2] or b"", np.uint8)[
            : self.offsets[-1]
        ]
        self._inside = (self.data != SPACE) & (
            (self.data < TAB) | (self.data > CARRIAGE_RETURN)
        )
        self.starts, self.ends = find_true_runs(self._inside)
        bounds = np.searchsorted(self.starts, self.offsets)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix64(chunks + mix64(bytes_left.view(np.uint64) * GOLDEN_GAMMA))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets into it."""
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        text = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        text[offsets[1:] - 1] = SPACE
        return text.tobytes(), offsets
