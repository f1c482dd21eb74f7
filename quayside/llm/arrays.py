"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working memory is a few dozen times the text that is handled at once.
SLICE_BYTES = 2 << 20


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to ``limit``, plus at most one more row."""
    cuts = find_run_boundaries(
        counts_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    )
    return (slice(start, stop) for start, stop in pairwise(cuts.tolist()))


def slice_by_text_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts into runs of about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts), limit)


def rebatch_texts(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The same texts in the same order, cut as by ``text_slices``."""
    return (
        texts[rows] for texts in batches for rows in slice_by_text_bytes(texts, limit)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the number of each element's run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, all in one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns starts, and where the last one ends."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, and the offsets that part them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
