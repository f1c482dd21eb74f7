"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.scratch import materialize

EDGE_SCHEMA = "a bigint, b bigint"


def connected_components(
    edges_df: DataFrame, max_local_edges: int = 1_000_000
) -> DataFrame:
    """Compute and materialize a component ``label`` for each ``node`` in the edges ``(a, b)``.

    Nodes share a label if and only if they are connected, and the label is a node of the component.
    Each iteration draws a new random order and merges every node into the minimum of itself and its
    neighbours, which shrinks even a long chain by a constant factor (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions"). Once at most
    ``max_local_edges`` edges remain, the contracted graph is labelled in a single task.

    Both sides of every join are plain scans, so that Spark can split the skewed partition of a
    high-degree node.
    """
    mappings: list[DataFrame] = []
    edges_df = materialize(edges_df.select("a", "b"), "edges")
    while edges_df.count() > max_local_edges:
        mappings.append(
            materialize(_find_min_neighbours(edges_df, seed=len(mappings)), "merges")
        )
        edges_df = materialize(_contract_edges(edges_df, mappings[-1]), "edges")

    labels_df = edges_df.coalesce(1).mapInArrow(
        _compute_local_components, "node bigint, label bigint"
    )
    for mapping_df in reversed(mappings):
        final_labels_df = materialize(labels_df, "labels").toDF("label", "final")
        labels_df = mapping_df.join(final_labels_df, "label", "left").selectExpr(
            "node", "nvl(final, label) label"
        )
    return materialize(labels_df, "labels")


def add_component_min(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``first``, the minimum ``own`` value in the component of each distinct ``node``."""
    labelled_df = nodes_df.join(connected_components(edges_df), "node", "left")
    labelled_df = materialize(
        labelled_df.withColumn("label", F.nvl("label", "node")), "labelled"
    )
    minima_df = materialize(
        labelled_df.groupBy("label").agg(F.min("own").alias("first")), "firsts"
    )
    return labelled_df.join(minima_df, "label").drop("label")


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node from ``0`` to ``size - 1`` with the smallest node in its component."""
    labels = np.arange(size)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return labels


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each node to its component's smallest node, preserving connectivity."""
    nodes, indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    return (
        nodes,
        nodes[label_components(len(nodes), indices[: len(a)], indices[len(a) :])],
    )


class UnionFind:
    """Incrementally tracks the connected components of the nodes ``0`` to ``size - 1``.

    Edges are buffered until they outnumber the nodes, which bounds memory and the cost per edge.
    Between flushes, nodes with equal ``labels`` are connected, but nodes with different labels may
    be connected too.
    """

    def __init__(self, size: int):
        self.labels = np.arange(size)
        self._waiting: list[np.ndarray] = []
        self._room = size

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self._waiting.append(self.labels[np.stack([a, b])])
            self._room -= len(a)
        if self._room < 0:
            self.roots()

    def roots(self) -> np.ndarray:
        """Flush buffered edges and return the smallest node in each node's component."""
        if self._waiting:
            size = len(self.labels)
            self.labels = label_components(size, *np.hstack(self._waiting))[self.labels]
            self._waiting, self._room = [], size
        return self.labels


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node"))
            for endpoint in "ab"
        )
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("label"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(mapping_df.toDF("a", "new_a"), "a")
        .join(mapping_df.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, labels = to_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch({"node": nodes, "label": labels})
