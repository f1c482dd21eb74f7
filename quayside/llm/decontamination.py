"""Detect short benchmark items in long documents using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
that contains it. Items are therefore partitioned by shingle count, in powers of two, and for each
partition the documents are scanned in overlapping windows of twice that size. The containment
threshold then implies a Jaccard similarity of about 0.2 between an item and the window containing
it (Zhu, Nargesian, Pu and Miller, "LSH Ensemble"). Each partition uses this bound to derive how
many MinHash values a window must share with an item. Candidates are verified by counting the item's
shingles in the whole document.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from math import ceil, comb
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    rebatch_texts,
    build_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
)
from quayside.llm.frames import column
from quayside.llm.shipping import broadcast_with_code
from quayside.llm.words import WHITESPACE, Words, run_hashes
from quayside.scratch import materialize

_MISS_PROBABILITY = 1e-6
_MULTIPLIERS = mix64(np.arange(1, 129, dtype=np.uint64)).astype(np.uint32) | 1

_ASCII_SEPARATORS = WHITESPACE + string.punctuation.encode()
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"

# Upper bounds on the index size in bytes, per item and per byte of item text.
_ITEM_BYTES = 48 * len(_MULTIPLIERS)
_TEXT_BYTES = 4

_MATCHES_TYPE = (
    "array<struct<item_id: bigint, shared_shingles: bigint, item_shingles: bigint>>"
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for matching benchmark items to documents by shingle containment.

    An item matches a document that contains at least a ``threshold`` fraction of its distinct
    shingles. Shingles are n-grams of ``shingle_words`` words, ignoring case and punctuation. A
    shorter item is a single shingle, so even one-word items are searched for; an item with no words
    never matches. For a contiguous occurrence, the false negative rate is about one in a million at
    the default threshold, and falls as containment increases.

    The item index is broadcast. If it would exceed ``index_bytes``, the benchmark is split into
    shards of that size, each of which requires a separate pass over the documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    index_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per match between a document and a benchmark item ``(item_id, text)``.

    The columns are the document id, ``item_id``, ``shared_shingles``, ``item_shingles`` and their
    ratio ``containment``. Null and empty texts never match. Ids are passed through, so null ids and
    duplicate rows are reported like any others. The documents are not shuffled.
    """
    match_dfs = (
        docs_df.select(column(key), F.inline(matches))
        for matches in _build_matchers(benchmark_df, column(text), config)
    )
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return reduce(DataFrame.union, match_dfs).withColumn("containment", containment)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would report, leaving the rest unchanged."""
    *initial_filters, last_filter = (
        F.size(matches) == 0
        for matches in _build_matchers(benchmark_df, column(text), config)
    )
    for is_clean in initial_filters:
        docs_df = materialize(docs_df.filter(is_clean), "decontaminated")
    return docs_df.filter(last_filter)


def required_minhash_matches(
    item_shingles: int, window_shingles: int, threshold: float
) -> int:
    """Return a high-probability lower bound on MinHash matches for an item within a window."""
    shared_shingles = threshold * item_shingles
    jaccard = shared_shingles / (window_shingles + item_shingles - shared_shingles)
    trials = len(_MULTIPLIERS)
    binomial_pmf = (
        comb(trials, hits) * jaccard**hits * (1 - jaccard) ** (trials - hits)
        for hits in range(trials)
    )
    return max(1, sum(cdf <= _MISS_PROBABILITY for cdf in accumulate(binomial_pmf)))


def _build_matchers(
    benchmark_df: DataFrame, text: Column, config: ContainmentConfig
) -> Iterator[Column]:
    """Yield one column per benchmark shard, listing the items found in ``text``."""
    items_df = benchmark_df.select(F.col("item_id").cast("bigint"), "text").filter(
        "text IS NOT NULL"
    )
    items_df = items_df.distinct()
    index_size_df = items_df.agg(
        F.sum(F.octet_length("text").cast("bigint") * _TEXT_BYTES + _ITEM_BYTES)
    )
    num_shards = ceil((index_size_df.first()[0] or 1) / config.index_bytes)
    for shard_id in range(num_shards):
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        yield _build_matcher(shard_df, text, config)


def _build_matcher(
    items_df: DataFrame, text: Column, config: ContainmentConfig
) -> Column:
    index = broadcast_with_code(
        items_df.sparkSession, _BenchmarkIndex.of(items_df.toArrow(), config)
    )

    @F.arrow_udf(_MATCHES_TYPE)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(index.value.matches, rebatch_texts(batches))

    return find_matches(F.make_valid_utf8(text))


@dataclass(frozen=True)
class _SizePartition:
    """A sorted index of the MinHash values of the items in one size class."""

    keys: np.ndarray
    items: np.ndarray
    low_bits_seen: np.ndarray
    agreement: int

    @classmethod
    def of(
        cls, shingle_sets: dict[int, np.ndarray], window: int, threshold: float
    ) -> Self:
        signatures = [
            np.multiply.outer(_MULTIPLIERS, shingles.astype(np.uint32)).min(1)
            for shingles in shingle_sets.values()
        ]
        keys = (np.stack(signatures) + (np.arange(len(_MULTIPLIERS)) << 32)).ravel()
        items = np.repeat(np.fromiter(shingle_sets, np.int32), len(_MULTIPLIERS))
        low_bits_seen = np.zeros(16 << len(keys).bit_length(), bool)
        low_bits_seen[keys & (len(low_bits_seen) - 1)] = True
        min_matches = required_minhash_matches(
            min(map(len, shingle_sets.values())), window, threshold
        )
        order = np.argsort(keys)
        return cls(keys[order], items[order], low_bits_seen, min_matches)

    def probe(self, hash_index: int, minhashes: np.ndarray) -> np.ndarray:
        """Return the pairs that match on one hash function, packed as ``window << 32 | item``."""
        windows = np.flatnonzero(
            self.low_bits_seen.take(minhashes & (len(self.low_bits_seen) - 1))
        )
        keys = minhashes[windows].astype(np.int64) + (hash_index << 32)
        starts = self.keys.searchsorted(keys)
        counts = self.keys.searchsorted(keys, "right") - starts
        return (
            np.repeat(windows << 32, counts) | self.items[concat_ranges(starts, counts)]
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """The items' shingle sets, with a MinHash index partitioned by shingle width and size class."""

    item_ids: pa.Array
    sets: list[np.ndarray]
    partitions: dict[int, dict[int, _SizePartition]]
    threshold: float

    @classmethod
    def of(cls, items: pa.Table, config: ContainmentConfig) -> Self:
        words = _split_normalized_words(items["text"].combine_chunks())
        hashes = words.hashes()
        shingle_sets, size_classes = [], defaultdict(dict)
        for item, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            width = min(end - start, config.shingle_words)
            shingle_sets.append(
                np.unique(run_hashes(hashes, np.arange(start, end - width + 1), width))
            )
            if width:
                size_classes[width, 1 << (len(shingle_sets[item]) - 1).bit_length()][
                    item
                ] = shingle_sets[item]
        partitions = defaultdict(dict)
        for (width, size), members in size_classes.items():
            partitions[width][size] = _SizePartition.of(
                members, 2 * size, config.threshold
            )
        return cls(
            items["item_id"].combine_chunks(),
            shingle_sets,
            partitions,
            config.threshold,
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        words = _split_normalized_words(texts)
        hashes, verified_matches = words.hashes(), []
        for width, partitions in self.partitions.items():
            starts, counts = words.runs(width)
            shingles = run_hashes(hashes, starts, width)
            candidates = _find_candidates(
                shingles.astype(np.uint32), counts, partitions
            )
            verified_matches += self._verified(
                shingles, counts_to_offsets(counts), candidates
            )
        rows, items, shared_counts, item_sizes = (
            np.array(sorted(verified_matches), np.int64).reshape(-1, 4).T
        )
        matches = pa.StructArray.from_arrays(
            [self.item_ids.take(items), shared_counts, item_sizes],
            ["item_id", "shared_shingles", "item_shingles"],
        )
        return build_list_array(
            counts_to_offsets(np.bincount(rows, minlength=len(texts))), matches
        )

    def _verified(
        self, shingles: np.ndarray, offsets: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        rows, items = np.divmod(candidates, 1 << 32)
        for start, end in pairwise(find_run_boundaries(rows)):
            row = rows[start]
            doc_shingles = np.sort(shingles[offsets[row] : offsets[row + 1]])
            for item in items[start:end]:
                item_shingles = self.sets[item]
                shared_count = (
                    doc_shingles.take(
                        doc_shingles.searchsorted(item_shingles), mode="clip"
                    )
                    == item_shingles
                ).sum()
                if shared_count / len(item_shingles) >= self.threshold:
                    yield row, item, shared_count, len(item_shingles)


def _split_normalized_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return Words.of(normalized, _ASCII_SEPARATORS)


def _find_candidates(
    shingles: np.ndarray, counts: np.ndarray, partitions: dict[int, _SizePartition]
) -> np.ndarray:
    """Return the sorted ``row << 32 | item`` pairs with enough MinHash matches in some window.

    A window spans two adjacent blocks. Every second window becomes a block of the next size class,
    so the shingles themselves are scanned only for the smallest class.
    """
    min_size = min(partitions)
    max_size = max(partitions)
    sizes = [min_size << level for level in range((max_size // min_size).bit_length())]
    levels = [_ShingleBlocks.of(counts, size) for size in sizes]
    blocks = levels[0].filled_with(shingles, counts_to_offsets(counts))
    permuted = np.empty_like(blocks)
    hits = defaultdict(list)
    for hash_index, multiplier in enumerate(_MULTIPLIERS):
        block_minhashes = np.multiply(blocks, multiplier, out=permuted).min(0)
        for level in levels:
            windows = np.minimum(block_minhashes, block_minhashes[level.neighbour])
            if level.size in partitions:
                hits[level.size].append(
                    partitions[level.size].probe(hash_index, windows)
                )
            block_minhashes = windows[level.every_other]

    candidates = []
    for level in levels:
        if level.size in partitions:
            pairs, match_counts = np.unique(
                np.concatenate(hits[level.size]), return_counts=True
            )
            is_candidate = match_counts >= partitions[level.size].agreement
            windows, items = np.divmod(pairs[is_candidate], 1 << 32)
            candidates.append(level.row[windows] << 32 | items)
    return np.unique(np.concatenate(candidates))


@dataclass(frozen=True)
class _ShingleBlocks:
    """Fixed-size shingle blocks for a batch of texts. A text's last block is its own neighbour."""

    size: int
    row: np.ndarray
    place: np.ndarray
    neighbour: np.ndarray
    every_other: np.ndarray

    @classmethod
    def of(cls, shingle_counts: np.ndarray, size: int) -> Self:
        block_counts = -(-shingle_counts // size)
        row = counts_to_segment_ids(block_counts)
        block_index = concat_ranges(0, block_counts)
        neighbour = np.arange(len(row)) + (block_index + 1 < block_counts[row])
        return cls(
            size, row, block_index, neighbour, np.flatnonzero(block_index % 2 == 0)
        )

    def filled_with(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one matrix column per block, padding short blocks with their last shingle."""
        indices = (
            offsets[self.row] + self.size * self.place + np.arange(self.size)[:, None]
        )
        return shingles[np.minimum(indices, offsets[self.row + 1] - 1)]
