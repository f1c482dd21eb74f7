"""Vectorized word tokenization and hashing of words and n-grams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    get_binary_buffers,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = b" \t\n\v\f\r"

# Odd multipliers that give two independent hashes of an n-gram.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``offsets[t]``, is followed
    by one space, and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Self:
        """Tokenize on runs of ``separators``, which must include a space. Nulls yield no words."""
        data, offsets = get_binary_buffers(texts.fill_null(""))
        # Pad the buffer so that an 8-byte read is safe from any position.
        data = np.insert(data, offsets[1:], ord(" ")).tobytes() + b" " * 8
        offsets = offsets + np.arange(len(offsets))
        edges = np.flatnonzero(np.diff(isin_bytes(data, separators), prepend=True))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        tail_hashes = mix64(tail_hashes + chunk_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each n-gram and the number of n-grams per text.

        Each n-gram has ``length`` words and lies within a single text.
        """
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def run_hashes(
    word_hashes: np.ndarray, firsts: np.ndarray, length: int, base: int = FIRST_BASE
) -> np.ndarray:
    """Return a 64-bit hash of the ``length``-word n-gram starting at each index in ``firsts``."""
    hashes = np.zeros(len(firsts), np.uint64)
    for offset in range(length):
        hashes *= base
        hashes += word_hashes[offset:][firsts]
    return mix64(hashes)


def isin_bytes(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )
