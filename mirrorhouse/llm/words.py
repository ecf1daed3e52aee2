"""Vectorized word tokenization for blocks of texts, splitting bytes on ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from mirrorhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_view,
    hash_slices,
    expand_counts,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """Word offsets for a block of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``first[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = byte_view(texts)
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        bounds = np.searchsorted(self.starts, self.text_offsets)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset of every ``width``-word window within a text."""
        return expand_counts(np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of every ``width``-word sliding window, ignoring text boundaries."""
        hashes, current_width = self.hashes, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
            hashes ^= hashes >> 29
            current_width += step
        return hashes
