from collections import defaultdict
from itertools import pairwise
from random import Random

from tests.support import reference_components, create_df, collect_rows
from tollgate.operators.components import connected_components


def collect_components(labels_df):
    members = defaultdict(set)
    for node, component in collect_rows(labels_df):
        members[component].add(node)
    return {frozenset(nodes) for nodes in members.values()}


def test_components_match_reference_for_chain_star_and_random_edges(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr("tollgate.operators.components.MIN_EDGES_PER_TASK", 100)
    rng = Random(3)
    chain_edges = list(pairwise(rng.sample(range(600), 600)))
    star_edges = [(1_000, leaf) for leaf in range(1_001, 1_400)]
    random_edges = [tuple(rng.sample(range(2_000, 2_400), 2)) for _ in range(180)]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges]
    labels_df = connected_components(create_df(spark, edges, "a long, b long"))
    assert collect_components(labels_df) == reference_components(edges)


def test_ignores_self_loops(spark):
    assert (
        collect_rows(
            connected_components(create_df(spark, [("a", "a")], "a string, b string"))
        )
        == []
    )
