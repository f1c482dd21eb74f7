from collections import Counter

import numpy as np
import pytest

from quayside.llm import embeddings
from quayside.llm.embeddings import cluster_embeddings, rows_per_block
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_clusters(matrix, threshold):
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return Counter(
        (n, adjacency[n].sum(), root, root == n) for n, root in components.items()
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_rows"),
    [(3, 0.998, 50), (10, 0.9, 4096), (64, 0.9, 700), (20, 0.9, None)],
)
def test_link_counts_and_clusters_match_brute_force(
    spark, dimensions, threshold, block_rows
):
    rng = np.random.default_rng(dimensions)
    matrix = rng.normal(size=(1500, dimensions))
    matrix[:300] = matrix[300:600] + 0.45 * rng.normal(size=(300, dimensions))
    matrix[600:900] = matrix[0] + 0.01 * rng.normal(size=(300, dimensions))
    matrix[900:1000] = matrix[1]
    vectors_df = create_df(
        spark, enumerate(matrix.tolist()), VECTOR_SCHEMA
    ).repartition(3)
    clusters_df = cluster_embeddings(vectors_df, threshold, block_rows=block_rows)
    assert collect_multiset(clusters_df) == brute_force_clusters(matrix, threshold)


def test_classifies_similarities_within_float32_error_of_threshold(spark):
    rng = np.random.default_rng(0)
    vectors = []
    for cosine in 0.9 + np.tile([-1e-11, 1e-11], 100):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        vectors += [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    clusters_df = cluster_embeddings(
        create_df(spark, enumerate(np.stack(vectors).tolist()), VECTOR_SCHEMA)
    )
    assert dict(collect_rows(clusters_df, "vec_id", "n_links")) == {
        n: n // 2 % 2 for n in range(400)
    }


def test_block_size_scales_with_row_count_up_to_memory_limit():
    assert rows_per_block(100, 96, tasks=8) >= 100
    assert rows_per_block(40_000, 96, tasks=8) == 10_000
    assert rows_per_block(10**9, 96, tasks=8) * 96 * 8 == 48 << 20


def test_prunes_distant_leaf_pairs():
    points = np.arange(4096.0)[:, None]
    leaf_pairs = list(
        embeddings._find_candidate_leaf_pairs(points, range(4096), range(4096), 1.0)
    )
    assert len(leaf_pairs) == 16 + 15


def test_isolates_invalid_vectors_and_clusters_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    rows += [(1, [1.0, 1.0, 0.0]), (None, [-1.0, 0.0])]
    # The cosine similarity of this pair is exactly 0.9.
    rows += [(7, [1.0, 0.0, 0.0, 0.0]), (8, [9.0, 3.0, 3.0, 1.0])]
    expected = [(100 + i, 0, 100 + i, True) for i in range(len(invalid_vectors))]
    expected += [
        (3, 3, 2, False),
        (3, 3, 2, False),
        (2, 3, 2, True),
        (None, 3, 2, False),
    ]
    expected += [
        (1, 0, 1, True),
        (None, 0, None, True),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
    assert collect_multiset(cluster_embeddings(vectors_df)) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert collect_rows(cluster_embeddings(create_df(spark, [], VECTOR_SCHEMA))) == []
