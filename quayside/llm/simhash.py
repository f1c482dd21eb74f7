"""Near-duplicate document detection using SimHash and pivot distance tables.

Each fingerprint's row in the table holds its Hamming distances to 64 reference fingerprints
(pivots). By the triangle inequality, the largest element-wise difference between two rows is a
lower bound on the distance between their fingerprints. Pairs whose bound exceeds the threshold are
pruned, and the exact distance is computed only for the remaining candidates.

The table also provides the blocking keys. The first 33 pivots form a walk in which each step flips
a disjoint pair of bits, so the distance delta over a step depends only on those two bits.
Fingerprints that differ in ``k`` bits therefore have equal deltas on all but at most ``k`` steps.
With the walk split into ``k + 3`` segments, they match on at least three full segments, and each
combination of three segments identifies a cell (a bucket of candidates). Oversized cells are split
again using a different walk. The search has no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    rebatch_texts,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
)
from quayside.llm.components import EDGE_SCHEMA, add_component_min, to_star_edges
from quayside.llm.frames import column, id_rank, unpack_row, pack_row
from quayside.llm.words import WHITESPACE, Words, isin_bytes
from quayside.scratch import materialize

_SHINGLE_SEED = 42
_NUM_PIVOTS = 64
_WALK_STEPS = 32
_SEGMENTS_PER_CELL = 3

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the XXH64 hashes of the space-joined shingles, including duplicates. A text shorter than
    ``shingle_words`` is treated as a single shingle. Null and blank texts return zero.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches, 1 << 20):
            yield pa.array(_majority_bits(*_hash_shingles(texts, shingle_words)))

    return compute_fingerprints(text)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its cluster).

    Clusters are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Null and blank texts have fingerprint zero, which is linked like any other.
    Duplicate rows are preserved. A cluster with only null ids has a null ``component_id``.
    """
    fingerprint = simhash(column(text), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(column(key).alias("id"), fingerprint), "fingerprints"
    )
    cluster_mins = _compute_group_min(fingerprints, F.col("id"), max_distance)
    return fingerprints.join(materialize(cluster_mins, "groups"), "fingerprint").select(
        F.col("id").alias(key), "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each ``cluster_by_simhash`` cluster.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the smaller
    text hash, and exact duplicates are reduced to one row. Texts are shuffled only if the set of
    rows to drop is too large for Spark to broadcast.
    """
    dedup_keys = ["rank", "text_hash"]
    key_cols = [id_rank(key).alias("rank"), F.xxhash64(column(text)).alias("text_hash")]
    fingerprint = simhash(column(text), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(*key_cols, fingerprint), "fingerprints")
    cluster_mins = _compute_group_min(fingerprints, F.struct(*dedup_keys), max_distance)
    canonical = cluster_mins.filter("own = first").selectExpr("first.*", "true AS kept")
    flagged = (
        fingerprints.groupBy(*dedup_keys).count().join(canonical, dedup_keys, "left")
    )
    duplicates = materialize(
        flagged.filter("kept IS NULL OR count > 1").drop("count"), "surplus"
    )

    rows = docs.select(pack_row(), *key_cols)
    canonical_duplicates = duplicates.filter("kept")
    unique_rows = rows.join(duplicates, dedup_keys, "left_anti")
    if canonical_duplicates.isEmpty():
        return unpack_row(unique_rows)
    # Materialize first: Spark only splits a skewed join if no aggregation directly follows it.
    copies = materialize(
        rows.join(canonical_duplicates, dedup_keys, "left_semi"), "copies"
    )
    return unpack_row(unique_rows.unionByName(copies.dropDuplicates(dedup_keys)))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` that span each cluster of distinct ``fingerprint`` values.

    No task compares a fingerprint with more than ``max_cell_rows`` others at a time. A dense
    cluster yields about one edge per member per cell rather than all pairwise edges.
    """
    if not 0 <= max_distance <= _WALK_STEPS - _SEGMENTS_PER_CELL:
        raise ValueError(
            f"max_distance must be from 0 to {_WALK_STEPS - _SEGMENTS_PER_CELL}"
        )
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("cell"))
    finalized = []
    for depth in count():
        split_fn = partial(
            _split_cells, pivots=_generate_pivots(depth), max_distance=max_distance
        )
        assigned = materialize(
            pending.mapInArrow(split_fn, "fingerprint bigint, cell bigint"), "cells"
        )
        cell_sizes = assigned.groupBy("cell").count()
        oversized = materialize(
            cell_sizes.filter(F.col("count") > max_cell_rows).select("cell"), "crowded"
        )
        if oversized.isEmpty():
            break
        finalized.append(assigned.join(oversized, "cell", "left_anti"))
        pending = assigned.join(oversized, "cell", "left_semi")

    cells = reduce(DataFrame.unionByName, finalized, assigned)
    search_fn = partial(
        _search_cells, pivots=_generate_pivots(0), max_distance=max_distance
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(search_fn, EDGE_SCHEMA)
    )


def _compute_group_min(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return the minimum ``sort_key`` of each fingerprint (``own``) and its cluster (``first``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own")),
        "distinct",
    )
    edges = link_fingerprints(distinct, max_distance)
    cluster_mins = add_component_min(
        distinct.withColumnRenamed("fingerprint", "node"), edges
    )
    return cluster_mins.withColumnRenamed("node", "fingerprint")


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count of each text."""
    words = Words.of(pc.ascii_lower(texts))
    # Normalize to one space after each word so that every shingle is a contiguous slice.
    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = ~isin_bytes(words.data, WHITESPACE)
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = data[keep_mask].tobytes()
    starts = counts_to_offsets(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    ends = starts[first_words + np.repeat(widths, counts)] - 1
    spans = zip(memoryview(starts[first_words]), memoryview(ends))
    hashes = (
        xxhash.xxh64_intdigest(normalized[start:end], _SHINGLE_SEED)
        for start, end in spans
    )
    return np.fromiter(hashes, np.uint64, len(first_words)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = counts_to_segment_ids(counts) * 256
    fingerprints = np.empty((len(counts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=256 * len(counts)
        ).reshape(-1, 256)
        fingerprints[:, byte_index] = np.packbits(
            2 * (histogram @ _BYTE_TO_BITS) > counts[:, None]
        )
    return fingerprints.view(np.int64).ravel()


def _generate_pivots(depth: int) -> np.ndarray:
    """Generate a walk from a random fingerprint to its complement, followed by random pivots."""
    rng = np.random.default_rng(depth)
    random_pivots = rng.integers(0, 2**64, _NUM_PIVOTS - _WALK_STEPS, np.uint64)
    flip_masks = (
        (np.uint64(1) << rng.permutation(64).astype(np.uint64))
        .reshape(_WALK_STEPS, -1)
        .sum(1)
    )
    walk = np.bitwise_xor.accumulate(np.concatenate([random_pivots[:1], flip_masks]))
    return np.concatenate([walk, random_pivots[1:]])


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left.view(np.uint64) ^ right.view(np.uint64)).view(np.int8)


def _split_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to one child cell per combination of walk segments."""
    segments = np.array_split(np.arange(_WALK_STEPS), max_distance + _SEGMENTS_PER_CELL)
    for batch in batches:
        distances = _hamming_distances(
            batch["fingerprint"].to_numpy()[:, None], pivots[: _WALK_STEPS + 1]
        )
        # Each step changes the distance by -2, 0 or 2. Encode this as a base-4 digit from 1 to 3.
        digits = (np.diff(distances) // 2 + 2).astype(np.uint64)
        digits <<= np.arange(0, 2 * _WALK_STEPS, 2, dtype=np.uint64)
        parent_cells = batch["cell"].to_numpy().view(np.uint64)
        for segment_keys in combinations(
            [digits[:, segment].sum(1) for segment in segments], _SEGMENTS_PER_CELL
        ):
            cells = mix64(parent_cells + mix64(sum(segment_keys))).view(np.int64)
            yield pa.record_batch({"fingerprint": batch["fingerprint"], "cell": cells})


def _search_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges within each cell. Input must be sorted by cell; a cell may span batches."""
    cells = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, batch["cell"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        bounds = find_run_boundaries(cells)
        nodes, roots = to_star_edges(
            *_find_linked_pairs(fingerprints, bounds, pivots, max_distance)
        )
        yield pa.record_batch({"a": roots[nodes != roots], "b": nodes[nodes != roots]})
        cells = cells[bounds[-2] :]
        fingerprints = fingerprints[bounds[-2] :]


def _find_linked_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a (2, n) array of matching fingerprint pairs in the cells delimited by ``bounds``."""
    distances = _hamming_distances(fingerprints[:, None], pivots)
    cell_sizes = np.diff(bounds)
    cell_end = np.repeat(bounds[1:], cell_sizes)
    rows, matches = np.arange(len(fingerprints)), []
    for offset in range(1, cell_sizes.max() + 1):
        rows = rows[rows + offset < cell_end[rows]]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(1) <= max_distance
        ]
        pairs = fingerprints[np.stack([candidates, candidates + offset])]
        matches.append(pairs[:, _hamming_distances(*pairs) <= max_distance])
    return np.concatenate(matches, axis=1)
