from random import Random

import pytest

from quayside.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.support import find_connected_components
from tests.support import create_df, collect_rows


@pytest.mark.parametrize("task_edges", [40, 1_000_000])
def test_chain_star_and_random_graphs_match_brute_force_regardless_of_task_size(
    spark, task_edges
):
    rng = Random(1)
    edges = [(node, node + 1) for node in range(-50, 200)]
    edges += [(1000, node) for node in range(1001, 1200)] + [(7000, 7000), (1000, 1001)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    labels = dict(
        collect_rows(
            connected_components(create_df(spark, edges, EDGE_SCHEMA), task_edges)
        )
    )

    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_empty_graph_returns_no_labels(spark):
    assert collect_rows(connected_components(create_df(spark, [], EDGE_SCHEMA))) == []
