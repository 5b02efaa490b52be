"""Test connected components against a pure Python reference implementation that merges sets."""

import random
from collections import defaultdict

import pytest

from paysieve.operators.linkage import connected_components
from paysieve.runtime import create_small_dataframe

RNG = random.Random(5)
GRAPHS = {
    "long chain in id order": [(n, n + 1) for n in range(1500)],
    "hub with the greatest id": [(n, 9999) for n in range(800)],
    "sparse with loops and repeats": [
        (RNG.randrange(500), RNG.randrange(500)) for _ in range(330)
    ]
    * 2
    + [(700, 700)],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_reference(spark, links):
    component_by_node = {}
    for a, b in links:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)

    actual_components = defaultdict(list)
    for row in connected_components(
        create_small_dataframe(spark, links, "a int, b int")
    ).collect():
        actual_components[row.leader].append(row.node)
    assert sorted(map(sorted, actual_components.values())) == sorted(
        map(sorted, set(component_by_node.values()))
    )
