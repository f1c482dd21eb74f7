"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
onto the cover by a common offset smaller than the period. Only word n-grams that start on the cover
(anchors) are hashed. An anchor has ``window - period + 1`` words, so two identical windows contain
an anchor at the same offset, regardless of their positions in their documents.

1. Match anchors across the corpus. Text without a shared anchor needs no further comparison.
2. Expand each shared anchor to the windows that contain it, and match those windows.
3. Remove the words of every window that also appears in an earlier document.

Occurrences are never compared pairwise. Each is compared with the minimum id for its hash, first
map-side and then after the shuffle. This limits skew: a very frequent passage is sent to its bucket
from only one document per input slice. Buckets are read in bounded chunks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.arrays import (
    build_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    get_binary_buffers,
    find_run_boundaries,
    slice_by_text_bytes,
)
from quayside.llm.frames import column, id_rank, unpack_row, pack_row
from quayside.llm.words import SECOND_BASE, Words, run_hashes
from quayside.operators.skew import get_task_count

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_SLICE_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_MERGE_BYTES = 24 << 20

_DOCUMENT = ["rank", "variant"]
_OCCURRENCE = np.dtype(
    [("hash", "<u8"), ("rank", "<i8"), ("variant", "<i8"), ("position", "<i4")]
)
_PACKED = "bucket bigint, settled boolean, packed binary"
_OUTCOME = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"

# Maps words and their source rows to n-gram start indices, hashes and partitioning hashes.
_NgramSelector = Callable[
    [Words, pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. All windows are matched
    against the original input. Every row is returned with its deduplicated text, plus ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based, end-exclusive word positions). Whitespace
    within the remaining passages is preserved.

    Null texts and texts shorter than a window are unchanged. Rows with the same id are not
    deduplicated against each other, and null ids are treated as a single id that sorts last.
    Windows are compared by 64-bit hash within a bucket, with a false positive rate of about 1e-13.
    """
    cover = _AnchorCover.for_window(window)
    text_bytes, has_id_conflicts = _profile_corpus(docs, key, text)
    # The join key only needs the text hash when rows share an id but have different texts.
    variant = F.xxhash64(column(text)) if has_id_conflicts else F.lit(0).cast("bigint")
    rows = docs.select(pack_row(), id_rank(key).alias("rank"), variant.alias("variant"))
    buckets = max(
        get_task_count(docs.sparkSession), ceil(text_bytes / _TEXT_BYTES_PER_BUCKET)
    )

    anchors = _find_repeated_positions(
        rows, text, cover.anchors, buckets, with_first=True
    )
    windows = _find_repeated_positions(
        rows.join(anchors, _DOCUMENT), text, cover.windows, buckets
    )
    schema = StructType(
        [rows.schema["row"], *StructType.fromDDL(f"kept string, {_OUTCOME}")]
    )
    annotated = rows.join(windows, _DOCUMENT, "left")
    deduplicated = annotated.mapInArrow(
        partial(_remove_windows, text=text, window=window), schema
    )
    return unpack_row(
        deduplicated.withColumnRenamed("kept", text), [text, *deduplicated.columns[2:]]
    )


@dataclass(frozen=True)
class _AnchorCover:
    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> Self:
        """Return the sparsest cover whose anchors exceed half a window, keeping matches rare."""
        if window < 1:
            raise ValueError("window must be at least 1")
        return cls(
            window,
            max(period for period in DIFFERENCE_COVERS if 2 * period <= window + 1),
        )

    def anchors(self, words: Words, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        length = self.window - self.period + 1
        starts, counts = words.runs(length)
        on_cover = np.isin(
            np.arange(counts.max()) % self.period, DIFFERENCE_COVERS[self.period]
        )
        starts = starts[on_cover[concat_ranges(0, counts)]]
        hashes = run_hashes(words.hashes(), starts, length)
        # A false positive only costs a window expansion, so 32 bits within a bucket are enough.
        return starts, hashes & 0xFFFF_FFFF, hashes >> 32

    def windows(self, words: Words, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Select and hash the windows that contain an anchor listed in the rows' ``positions``."""
        anchors = _get_word_indices(words, rows)
        has_anchor = _build_coverage_mask(
            words, np.maximum(anchors - self.period + 1, 0), anchors + 1
        )
        starts, _ = words.runs(self.window)
        starts = starts[has_anchor[starts]]
        hash_windows = partial(run_hashes, words.hashes(), starts, self.window)
        return starts, hash_windows(), hash_windows(SECOND_BASE)


def _profile_corpus(docs: DataFrame, key: str, text: str) -> tuple[int, bool]:
    """Return the total text size in bytes and whether any id has multiple distinct texts."""
    text_hash = F.xxhash64(column(text))
    stats_by_id = docs.groupBy(id_rank(key)).agg(
        F.sum(F.octet_length(column(text))).alias("bytes"),
        (F.min(text_hash) != F.max(text_hash)).alias("clash"),
    )
    text_bytes, has_id_conflicts = stats_by_id.agg(
        F.sum("bytes"), F.max("clash")
    ).first()
    return text_bytes or 0, bool(has_id_conflicts)


def _find_repeated_positions(
    rows: DataFrame,
    text: str,
    choose: _NgramSelector,
    buckets: int,
    with_first: bool = False,
) -> DataFrame:
    """Return each document's ``positions`` of selected n-grams also found in an earlier document.

    ``with_first`` also includes their positions in the earliest document. Sorting makes task
    retries deterministic: they build the same slices and send the same occurrences to each bucket.
    """
    partition_fn = partial(
        _partition_by_hash,
        text=text,
        choose=choose,
        buckets=buckets,
        with_first=with_first,
    )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        earliest = np.empty(0, _OCCURRENCE)
        for chunk in _coalesce_batches(batches):
            confirmed = _unpack_occurrences(chunk["packed"].filter(chunk["settled"]))
            candidates = _unpack_occurrences(
                chunk["packed"].filter(pc.invert(chunk["settled"]))
            )
            occurrences = np.concatenate([np.unique(earliest), candidates])
            is_duplicate, should_emit = _flag_duplicates(
                occurrences["hash"], occurrences["rank"], with_first
            )
            earliest = occurrences[~is_duplicate]
            yield _partition_by_document(
                np.concatenate([confirmed, occurrences[should_emit]]), buckets
            )

    return (
        rows.sortWithinPartitions(*_DOCUMENT)
        .mapInArrow(partition_fn, _PACKED)
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, _PACKED)
        .groupBy("bucket")
        .applyInArrow(
            _group_by_document, "rank bigint, variant bigint, positions array<int>"
        )
    )


def _partition_by_hash(
    batches: Iterator[pa.RecordBatch],
    text: str,
    choose: _NgramSelector,
    buckets: int,
    with_first: bool,
) -> Iterator[pa.RecordBatch]:
    """Bucket each slice's earliest occurrences by hash.

    Duplicates found within the slice are marked ``settled`` and bucketed by document instead.
    """
    for rows, words in _iter_word_slices(batches, text):
        starts, hashes, partition_hashes = choose(words, rows)
        row_indices = counts_to_segment_ids(words.counts)[starts]
        occurrences = np.empty(len(starts), _OCCURRENCE)
        occurrences["hash"], occurrences["position"] = (
            hashes,
            starts - words.bounds[row_indices],
        )
        for name in _DOCUMENT:
            occurrences[name] = rows[name].to_numpy()[row_indices]
        is_duplicate, should_emit = _flag_duplicates(
            hashes ^ (partition_hashes << 32), occurrences["rank"], with_first
        )
        yield _pack_occurrences(
            occurrences[~is_duplicate],
            partition_hashes[~is_duplicate] % buckets,
            settled=False,
        )
        yield _partition_by_document(occurrences[should_emit], buckets)


def _partition_by_document(occurrences: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Zero the occurrences' hashes in place and pack them into buckets by document."""
    occurrences["hash"] = 0
    bucket_ids = (
        mix64((occurrences["rank"] ^ occurrences["variant"]).view(np.uint64)) % buckets
    )
    return _pack_occurrences(occurrences, bucket_ids, settled=True)


def _flag_duplicates(
    hashes: np.ndarray, ranks: np.ndarray, with_first: bool
) -> tuple[np.ndarray, ...]:
    """Return two masks: occurrences also found in an earlier document, and occurrences to emit."""
    unique_hashes, group_ids = np.unique(hashes, return_inverse=True)
    min_ranks = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, np.ascontiguousarray(ranks))
    is_duplicate = ranks > min_ranks[group_ids]
    if not with_first:
        return is_duplicate, is_duplicate
    is_shared = np.zeros(len(unique_hashes), bool)
    is_shared[group_ids[is_duplicate]] = True
    return is_duplicate, is_shared[group_ids]


def _pack_occurrences(
    occurrences: np.ndarray, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Serialize occurrences to one row per bucket, split into byte planes to compress better."""
    order = np.argsort(buckets, kind="stable")
    bounds = find_run_boundaries(buckets[order])
    planes = (
        occurrences.view(np.uint8)
        .reshape(-1, _OCCURRENCE.itemsize)
        .take(order, axis=0)
        .T
    )
    data = np.empty(occurrences.nbytes, np.uint8)
    for plane, indices in zip(planes, _iter_byte_plane_indices(bounds)):
        data[indices] = plane
    buffers = [None, pa.py_buffer(bounds * _OCCURRENCE.itemsize), pa.py_buffer(data)]
    packed = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int64),
            "settled": np.full(len(packed), settled),
            "packed": packed.cast(pa.binary()),
        }
    )


def _unpack_occurrences(packed: pa.Array) -> np.ndarray:
    data, offsets = get_binary_buffers(packed)
    planes = [
        data[indices]
        for indices in _iter_byte_plane_indices(offsets // _OCCURRENCE.itemsize)
    ]
    return np.stack(planes, axis=1).view(_OCCURRENCE).ravel()


def _iter_byte_plane_indices(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the packed buffer indices of every occurrence's first byte, then second, and so on."""
    counts = np.diff(bounds)
    indices = concat_ranges(bounds[:-1] * _OCCURRENCE.itemsize, counts)
    strides = np.repeat(counts, counts)
    for _ in range(_OCCURRENCE.itemsize):
        yield indices
        indices = indices + strides


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into chunks large enough to merge a typical bucket in one pass."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MERGE_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a bucket into one row per document with its distinct positions."""
    merged = np.empty(0, _OCCURRENCE)
    for chunk in _coalesce_batches(batches):
        merged = np.concatenate([merged, _unpack_occurrences(chunk["packed"])])
        merged = merged[
            np.lexsort([merged["position"], merged["variant"], merged["rank"]])
        ]
        merged = merged[
            find_run_boundaries(merged["position"], merged["variant"], merged["rank"])[
                :-1
            ]
        ]
    bounds = find_run_boundaries(merged["variant"], merged["rank"])
    document_keys = {name: merged[name][bounds[:-1]] for name in _DOCUMENT}
    yield pa.record_batch(
        {
            **document_keys,
            "positions": build_list_array(bounds, merged["position"].copy()),
        }
    )


def _remove_windows(
    batches: Iterator[pa.RecordBatch], text: str, window: int
) -> Iterator[pa.RecordBatch]:
    for rows, words in _iter_word_slices(batches, text):
        window_starts = _get_word_indices(words, rows)
        is_removed = _build_coverage_mask(words, window_starts, window_starts + window)
        word_to_row = counts_to_segment_ids(words.counts)
        bounds = find_run_boundaries(is_removed, word_to_row)
        starts, ends = (
            bounds[:-1][is_removed[bounds[:-1]]],
            bounds[1:][is_removed[bounds[:-1]]],
        )
        row_indices = word_to_row[starts]
        span_counts = np.bincount(row_indices, minlength=len(rows))
        spans = [
            (endpoints - words.bounds[row_indices]).astype(np.int32)
            for endpoints in (starts, ends)
        ]

        texts = rows["row"].field(text)
        cleaned_texts = pa.array(
            _remove_spans(words, row_indices, starts, ends), pa.binary()
        ).view(pa.string())
        yield pa.record_batch(
            {
                "row": rows["row"],
                "kept": pc.replace_with_mask(
                    texts, span_counts > 0, cleaned_texts.cast(texts.type)
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(word_to_row[is_removed], minlength=len(rows)),
                "removed_spans": build_list_array(
                    counts_to_offsets(span_counts),
                    pa.StructArray.from_arrays(spans, ["start", "end"]),
                ),
            }
        )


def _remove_spans(
    words: Words, row: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return each affected text with the given word spans removed.

    A span's trailing whitespace is also removed, as is its leading whitespace if it ends the text.
    """
    is_prefix = starts == words.bounds[row]
    is_suffix = ends == words.bounds[row + 1]
    text_start = words.offsets[row]
    text_end = words.offsets[row + 1] - 1
    prev_word_ends = np.where(is_prefix, text_start, words.ends[starts - 1])
    drop_starts = np.where(is_suffix, prev_word_ends, words.starts[starts]).tolist()
    drop_ends = np.where(
        is_suffix, text_end, words.starts.take(ends, mode="clip")
    ).tolist()
    cleaned_texts = []
    for lo, hi in pairwise(find_run_boundaries(row)):
        keep_starts = [text_start[lo], *drop_ends[lo:hi]]
        keep_ranges = zip(keep_starts, [*drop_starts[lo:hi], text_end[lo]])
        cleaned_texts.append(
            b"".join(words.data[start:end] for start, end in keep_ranges)
        )
    return cleaned_texts


def _iter_word_slices(
    batches: Iterator[pa.RecordBatch], text: str
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        texts = batch["row"].field(text)
        for row_slice in slice_by_text_bytes(texts, _SLICE_BYTES):
            yield batch[row_slice], Words.of(texts[row_slice])


def _get_word_indices(words: Words, rows: pa.RecordBatch) -> np.ndarray:
    """Convert the rows' per-document ``positions`` to indices into ``words``."""
    counts = pc.list_value_length(rows["positions"]).fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], counts) + rows["positions"].flatten().to_numpy()


def _build_coverage_mask(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the given ranges."""
    size = len(words.starts) + 1
    deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    return np.cumsum(deltas[:-1]) > 0
