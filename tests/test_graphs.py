"""Test connected components and ancestor tracing against naive graph traversals."""

import random
import string
from collections import defaultdict

import pytest

from moodwire.operators.graphs import connected_components, trace_ancestors
from moodwire.queries.activity import repost_clusters
from tests.support import assert_same_rows, read_records

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_connected_components(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            members += neighbours[member] & unvisited
            unvisited -= neighbours[member]
        components.add(frozenset(members))
    return components


@pytest.mark.parametrize("edges_per_chunk", [40, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_chunk):
    rng = random.Random(1)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(-(2**63), 2**63 - n) for n in range(1, 300)]
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    edges = rng.sample(chain_edges + star_edges + random_edges + [(5000, 5000)], 800)

    result = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint"), edges_per_chunk
    ).collect()

    members = defaultdict(set)
    for node, component in result:
        members[component].add(node)
    assert set(map(frozenset, members.values())) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in members.items())
    assert len(result) == sum(map(len, members.values()))


@pytest.mark.parametrize("edges_per_chunk", [1, 7, 10_000])
def test_trace_ancestors_handles_deep_chains_cycles_and_missing_parents(
    spark, edges_per_chunk
):
    chain = random.Random(2).sample(range(1000, 2**40), 200)
    parents = dict(zip(chain[1:], chain)) | {
        1: 2,
        2: 3,
        3: 1,
        4: 3,
        5: 5,
        6: None,
        7: 6,
        8: 999,
    }
    expected = {node: (chain[0], depth) for depth, node in enumerate(chain) if depth}
    expected |= dict.fromkeys(range(1, 8), (None, None)) | {8: (999, 1)}

    edges = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    result = trace_ancestors(edges, edges_per_chunk).collect()

    assert {row.id: (row.ancestor, row.depth) for row in result} == expected
    assert len(result) == len(expected)


def test_repost_clusters(spark, dataset):
    scores, edges = defaultdict(list), []
    for story in read_records(dataset, "classified_stories"):
        scores[story["id"]] += [] if story["score"] is None else [story["score"]]
        title = (story["title"] or "").strip(" ").translate(ASCII_LOWER)
        match_keys = [("id", str(story["id"])), ("url", story["url"]), ("title", title)]
        edges += [(story["id"], key) for key in match_keys if key[1]]
    clusters = [
        component & scores.keys() for component in find_connected_components(edges)
    ]
    expected = [
        {
            "id": member,
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
            "cluster_upvotes": sum(
                max(scores[story_id], default=0) for story_id in cluster
            ),
        }
        for cluster in clusters
        for member in cluster
    ]

    assert_same_rows(repost_clusters(spark, dataset), expected)
