"""Find near-duplicate vectors with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel).

Unit vectors with a cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of
each other, and so do their projections. The vectors are projected onto their leading principal
axes, sorted by cell in a grid of that width, and split into blocks. The sequence is then
recursively self-joined: interval pairs whose bounding boxes are more than epsilon apart are pruned,
and the rest are subdivided. Spark does this down to block pairs, and each task continues down to a
few hundred vectors before computing cosine similarities.

The result is exact. Pruning depends on the data: if vectors are spread uniformly over very many
dimensions, no blocks can be pruned and the cost is quadratic in the number of vectors. A block is
shuffled once per pair it belongs to, so blocks are as large as memory and parallelism allow.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import build_list_array
from quayside.llm.components import UnionFind, add_component_min
from quayside.llm.frames import column
from quayside.operators.ordering import number_rows
from quayside.operators.skew import get_task_count
from quayside.scratch import materialize

_FAN_OUT = 16
_LEAF_ROWS = 256

# Memory limit for a block's vectors and projections in double precision. A task holds two blocks.
_BLOCK_BYTES = 48 << 20

# PCA uses at most this many leading vector components, which caps the covariance matrix at 8 MB.
_MAX_COMPONENTS = 1024

# Well above the rounding error of a cosine similarity or a squared distance.
_TOLERANCE = 1e-9

_BOUNDING_BOX_SCHEMA = "node bigint, low array<double>, high array<double>"


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    num_axes: int = 32,
    block_rows: int | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster vectors, linking pairs with double-precision cosine similarity >= ``threshold``.

    Returns each row's id, ``n_links`` (the number of other rows linked to it), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is its own).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different dimensions. Identical vectors, including duplicate rows, link
    to each other but are deduplicated before comparison. A null id is kept only if its component
    has no non-null id.

    ``num_axes`` and ``block_rows`` only affect performance. By default, blocks are sized to suit
    the data and the Spark cluster.
    """
    vector_col = column(vector)
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(vector_col, lambda value: value != 0)
    vectors_df = df.select(
        column(key).alias("id"), F.when(is_valid, vector_col).alias("vector")
    )
    by_vector = vectors_df.filter("vector IS NOT NULL").groupBy("vector")
    vector_counts_df = by_vector.agg(
        F.count("*").alias("copies"), F.min("id").alias("own")
    )
    distinct_df = materialize(vector_counts_df, "vectors")

    stats_df = distinct_df.selectExpr(
        "greatest(count(*), 1)", "nvl(max(size(vector)), 1)"
    )
    num_vectors, max_dim = stats_df.first()
    grid = _Grid.fit(distinct_df, min(max_dim, _MAX_COMPONENTS), threshold, num_axes)
    tasks = get_task_count(df.sparkSession)
    num_blocks = ceil(
        num_vectors
        / (block_rows or rows_per_block(num_vectors, max_dim + num_axes, tasks))
    )
    cells_udf = F.arrow_udf(grid.cells, "array<int>")
    ordered_df = number_rows(
        distinct_df.withColumn("cells", cells_udf("vector")), "cells"
    ).selectExpr(
        "sort_position AS node",
        f"(sort_position - 1) DIV {ceil(num_vectors / num_blocks)} AS block",
        *distinct_df.columns,
    )
    links_df = materialize(
        _join_blocks(
            ordered_df, _find_candidate_block_pairs(ordered_df, num_blocks, grid), grid
        ),
        "links",
    )

    edges_df = links_df.filter("node != root").selectExpr("node AS a", "root AS b")
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = ordered_df.select("node", "own", "copies", _vector_digest()).join(
        link_counts_df, "node", "left"
    )
    clusters_df = add_component_min(
        nodes_df.filter("copies > 1 OR links > 0"), edges_df
    )
    digests_df = vectors_df.select("id", _vector_digest())
    component_id = F.nvl("first", "id")
    return digests_df.join(materialize(clusters_df, "groups"), "digest", "left").select(
        F.col("id").alias(key),
        F.expr("nvl(copies - 1, 0) + nvl(links, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def rows_per_block(num_vectors: int, values_per_vector: int, tasks: int) -> int:
    """Return the largest block size that fits in memory and gives every task a block pair."""
    parallelism_limit = max(ceil(num_vectors / ceil(sqrt(2 * tasks))), _LEAF_ROWS)
    return min(parallelism_limit, ceil(_BLOCK_BYTES / (8 * values_per_vector)))


def _vector_digest() -> Column:
    """Return a 128-bit hash of ``vector``, used as a join key to avoid shuffling the vector."""
    return F.array(*(F.xxhash64(F.lit(seed), "vector") for seed in range(2))).alias(
        "digest"
    )


@dataclass(frozen=True)
class _Grid:
    """A grid with orthonormal ``axes``, one per column, centred on the unit vectors' ``mean``."""

    mean: np.ndarray
    axes: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls, distinct_df: DataFrame, dim: int, threshold: float, num_axes: int
    ) -> Self:
        """Fit PCA on the first ``dim`` components of all vectors, using per-task partial sums."""

        def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            products = np.zeros((dim + 1, dim + 1))
            for batch in batches:
                augmented = np.insert(
                    _leading_components(batch["vector"], dim), 0, 1, axis=1
                )
                products += augmented.T @ augmented
            yield pa.record_batch(
                {"place": np.arange(products.size), "value": products.ravel()}
            )

        vectors_df = distinct_df.select("vector")
        partial_sums_df = vectors_df.mapInArrow(
            sum_products, "place bigint, value double"
        )
        sums = (
            partial_sums_df.groupBy("place")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        moments = np.zeros((dim + 1, dim + 1))
        moments.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
        moments /= max(moments[0, 0], 1)
        mean = moments[0, 1:]
        _, eigenvectors_asc = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        return cls(mean, eigenvectors_asc[:, ::-1][:, :num_axes].copy(), threshold)

    @property
    def squared_epsilon(self) -> float:
        return max(2 - 2 * self.threshold, 0) + _TOLERANCE

    def project(self, vectors: pa.Array) -> np.ndarray:
        """Project vectors onto the principal axes.

        An extra first coordinate keeps vectors of different dimensions more than epsilon apart.
        """
        coordinates = (
            _leading_components(vectors, len(self.mean)) - self.mean
        ) @ self.axes
        return np.insert(coordinates, 0, 4 * vectors.value_lengths().to_numpy(), axis=1)

    def cells(self, vectors: pa.Array) -> pa.Array:
        cells = np.floor(self.project(vectors) / sqrt(self.squared_epsilon)).astype(
            np.int32
        )
        return build_list_array(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix per dimension, scaled exactly so squares cannot overflow."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        _, exponents = np.frexp(np.abs(matrix).max(1, keepdims=True))
        yield row_indices, np.ldexp(matrix, -exponents)


def _leading_components(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return the unit vectors truncated or zero-padded to ``dim``. Neither increases distances."""
    components = np.zeros((len(vectors), dim))
    for row_indices, matrix in _group_by_dimension(vectors):
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        components[row_indices, : matrix.shape[1]] = unit_vectors[:, :dim]
    return components


def _find_candidate_block_pairs(
    ordered_df: DataFrame, num_blocks: int, grid: _Grid
) -> DataFrame:
    """Find block pairs ``a <= b`` that may contain a link, pruning a bounding box tree top-down."""

    def compute_block_box(block_key: tuple, table: pa.Table) -> pa.Table:
        points = grid.project(table["vector"].combine_chunks())
        return pa.table(
            {"node": [block_key[0]], "low": [points.min(0)], "high": [points.max(0)]}
        )

    def merge_boxes(parent_key: tuple, table: pa.Table) -> pa.Table:
        low, high = (np.stack(table[corner].to_numpy()) for corner in ("low", "high"))
        return pa.table(
            {"node": [parent_key[0]], "low": [low.min(0)], "high": [high.max(0)]}
        )

    levels = []
    boxes_df = (
        ordered_df.select("block", "vector")
        .groupBy("block")
        .applyInArrow(compute_block_box, _BOUNDING_BOX_SCHEMA)
    )
    while not levels or _FAN_OUT ** len(levels) < num_blocks:
        levels.append(
            materialize(
                boxes_df.selectExpr(f"node DIV {_FAN_OUT} AS parent", "*"), "boxes"
            )
        )
        boxes_df = (
            levels[-1].groupBy("parent").applyInArrow(merge_boxes, _BOUNDING_BOX_SCHEMA)
        )

    gaps = F.zip_with(
        F.concat("low_a", "low_b"),
        F.concat("high_b", "high_a"),
        lambda low, high: F.greatest(low - high, F.lit(0.0)),
    )
    squared_distance = F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)
    pairs_df = ordered_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "id AS a", "id AS b"
    )
    for boxes_df in reversed(levels):
        with_box_a_df = pairs_df.join(
            boxes_df.toDF("a", "node_a", "low_a", "high_a"), "a"
        )
        materialized_df = materialize(with_box_a_df, "pairs")
        candidates_df = materialized_df.join(
            boxes_df.toDF("b", "node_b", "low_b", "high_b"), "b"
        ).filter(
            (F.col("node_a") <= F.col("node_b"))
            & (squared_distance <= grid.squared_epsilon)
        )
        pairs_df = materialize(
            candidates_df.selectExpr("node_a AS a", "node_b AS b"), "pairs"
        )
    return pairs_df


def _join_blocks(ordered_df: DataFrame, pairs_df: DataFrame, grid: _Grid) -> DataFrame:
    """Return the ``links`` count and local ``root`` of each linked ``node``, per block pair."""

    def join_block_pair(pair: tuple, table: pa.Table) -> pa.Table:
        table, results = table.sort_by("node"), []
        for row_indices, matrix in _group_by_dimension(
            table["vector"].combine_chunks()
        ):
            metadata = table.select(["node", "block", "copies"]).take(row_indices)
            nodes, blocks, copies = (values.to_numpy() for values in metadata.columns)
            points = grid.project(table["vector"].take(row_indices).combine_chunks())
            a, b = (
                range(*blocks.searchsorted([block.as_py(), block.as_py() + 1]))
                for block in pair
            )
            leaf_pairs = _find_candidate_leaf_pairs(points, a, b, grid.squared_epsilon)
            link_counts, roots = _link_leaf_pairs(
                matrix, copies, leaf_pairs, grid.threshold
            )
            node_links = pa.table(
                {"node": nodes, "links": link_counts, "root": nodes[roots]}
            )
            results.append(node_links.filter(link_counts > 0))
        return pa.concat_tables(results)

    pair_blocks_df = pairs_df.withColumn(
        "block", F.explode(F.array_distinct(F.array("a", "b")))
    )
    return (
        ordered_df.drop("own")
        .join(pair_blocks_df, "block")
        .groupBy("a", "b")
        .applyInArrow(join_block_pair, "node bigint, links bigint, root bigint")
    )


def _find_candidate_leaf_pairs(
    points: np.ndarray, a: range, b: range, squared_epsilon: float
) -> Iterator[tuple[range, range]]:
    """Bisect two intervals and yield the leaf pairs whose bounding boxes are within epsilon."""

    @cache
    def get_bounding_box(rows: range) -> tuple[np.ndarray, np.ndarray]:
        return points[rows.start : rows.stop].min(0), points[
            rows.start : rows.stop
        ].max(0)

    def split_interval(rows: range) -> list[range]:
        middle = len(rows) // 2
        return [rows[:middle], rows[middle:]] if len(rows) > _LEAF_ROWS else [rows]

    stack = [(a, b)] if a and b else []
    while stack:
        a, b = stack.pop()
        (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
        gaps = np.maximum(low_a - high_b, low_b - high_a).clip(0)
        if gaps @ gaps > squared_epsilon:
            continue
        if max(len(a), len(b)) <= _LEAF_ROWS:
            yield a, b
        else:
            stack += [
                (x, y)
                for x in split_interval(a)
                for y in split_interval(b)
                if x.start <= y.start
            ]


def _link_leaf_pairs(
    matrix: np.ndarray,
    copies: np.ndarray,
    leaf_pairs: Iterator[tuple[range, range]],
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Count links and merge components one leaf pair at a time, to avoid storing all links.

    A single-precision prefilter, with a margin for rounding error, discards rows with no links.
    """
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors_f32 = (matrix / norms[:, None]).astype(np.float32)
    prefilter_threshold = threshold - (matrix.shape[1] + 4) * np.finfo(np.float32).eps
    link_counts = np.zeros(len(matrix), np.int64)
    union_find = UnionFind(len(matrix))
    for a, b in leaf_pairs:
        similarities = (
            unit_vectors_f32[a.start : a.stop] @ unit_vectors_f32[b.start : b.stop].T
        )
        if similarities.max() < prefilter_threshold:
            continue
        is_candidate = similarities >= prefilter_threshold
        x = a.start + np.flatnonzero(is_candidate.any(1))
        y = b.start + np.flatnonzero(is_candidate.any(0))
        is_linked = _meets_cosine_threshold(
            matrix[x], matrix[y], np.outer(norms[x], norms[y]), threshold
        )
        is_linked &= x[:, None] < y
        link_counts[x] += is_linked @ copies[y]
        link_counts[y] += copies[x] @ is_linked
        x_indices, y_indices = np.nonzero(
            is_linked & (union_find.labels[x, None] != union_find.labels[y])
        )
        union_find.connect(x[x_indices], y[y_indices])
    return link_counts, union_find.roots()


def _meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, norm_products: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the row pairs whose cosine similarity is at least ``threshold``."""
    similarities = left @ right.T / norm_products
    # Recompute borderline values with a plain sum, as matrix product rounding varies with shape.
    x, y = np.nonzero(np.abs(similarities - threshold) <= _TOLERANCE)
    similarities[x, y] = (left[x] * right[y]).sum(1) / norm_products[x, y]
    return similarities >= threshold
