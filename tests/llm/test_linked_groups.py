from itertools import pairwise
from random import Random

import pytest

from airstrata.llm.linked_groups import smallest_linked
from tests.llm.samples import create_dataframe

EDGES_SCHEMA = "a long, b long"


@pytest.mark.parametrize("task_links", [40, 1000])
def test_labels_connected_components_by_min_node_regardless_of_partitioning(
    spark, task_links
):
    nodes = Random(7).sample(range(-500, 500), 300)
    chain = nodes[:100]
    star = nodes[100:200]
    pairs = list(zip(nodes[200:250], nodes[250:]))
    edges = [*pairwise(chain), *((leaf, star[0]) for leaf in star[1:]), *pairs, *pairs]
    expected = [
        (node, min(component))
        for component in (chain, star, *pairs)
        for node in component
    ]
    actual = smallest_linked(create_dataframe(spark, EDGES_SCHEMA, edges), task_links)
    assert sorted(actual.collect()) == sorted(expected)


def test_empty_edge_list_returns_no_components(spark):
    assert smallest_linked(create_dataframe(spark, EDGES_SCHEMA, []), 10).isEmpty()
