import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docktide.llm.components import connected_components, find_component_roots
from tests.llm.corpus import compute_component_ids


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_find_component_roots_matches_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert find_component_roots(src, dst, 20).tolist() == compute_component_ids(
        range(20), edges
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_chain_star_and_random_components_are_independent_of_task_count(
    spark, links_per_task
):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(120)] + [
        (leaf, 200) for leaf in range(201, 400)
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(50)] + [
        (7, 7),
        (8, 7),
    ]
    edges_df = spark.createDataFrame(
        [(a.to_bytes(2), b.to_bytes(2)) for a, b in edges], "key binary, other binary"
    )
    actual = [
        tuple(map(int.from_bytes, row))
        for row in connected_components(edges_df, links_per_task).collect()
    ]
    assert sorted(node for node, _ in actual) == sorted(
        {node for edge in edges if edge[0] != edge[1] for node in edge}
    )
    expected = compute_component_ids(range(500), edges)
    assert compute_component_ids(range(500), actual) == expected
    assert len({component for _, component in actual}) == len(
        {expected[node] for node, _ in actual}
    )
