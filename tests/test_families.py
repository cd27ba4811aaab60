from __future__ import annotations

import random

import pytest

from quartercast.operators.families import company_families
from tests.building import create_df
from tests.comparing import assert_rows


def connected_components(edges: list[tuple[str, str]]) -> list[tuple]:
    component_by_domain: dict[str, set[str]] = {}
    for edge in edges:
        component = set(edge).union(
            *[component_by_domain.get(domain, ()) for domain in edge]
        )
        component_by_domain.update(dict.fromkeys(component, component))
    return [
        (domain, min(component), len(component))
        for domain, component in component_by_domain.items()
    ]


def make_mixed_graph_edges() -> list[tuple[str, str]]:
    """Build a long shuffled chain, a sorted chain, a star whose hub is not its minimum domain, and random edges."""
    rng = random.Random(3)
    shuffled_chain = [f"{i}.chain" for i in rng.sample(range(1000), 300)]
    sorted_chain = [f"{i:03}.sorted" for i in range(100)]
    random_graph_nodes = [
        f"{letter}{i}.test" for letter in "aé～\U0001f600" for i in range(50)
    ]
    pairs = [
        *zip(shuffled_chain, shuffled_chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *[("5.hub", f"{i}.spoke") for i in range(250)],
        *[rng.sample(random_graph_nodes, 2) for _ in range(110)],
    ]
    edges = sorted({(max(pair), min(pair)) for pair in pairs})
    return rng.sample(edges, len(edges))


@pytest.mark.parametrize(
    "batch_rows", [1, 10_000], ids=["star_steps_alone", "with_the_combiner"]
)
def test_families_match_connected_components(spark, no_broadcast, set_conf, batch_rows):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    edges = make_mixed_graph_edges()
    edges_df = create_df(spark, edges, "company string, family string").repartition(8)
    assert_rows(company_families(edges_df), connected_components(edges))
