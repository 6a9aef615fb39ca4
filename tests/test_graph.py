from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsloom.operators import gazetteer, graph, network
from newsloom.plans import entities
from newsloom.sources.scratch import materialize
from tests.support import parse_timestamp, data_dir, frame, collect_tuples


def make_edges_df(spark, edges):
    return materialize(
        graph.symmetrize_edges(
            frame(spark, "src bigint, dst bigint, weight bigint", edges)
        )
    )


def group_nodes_by_label(node_labels):
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values()}


def reference_connected_components(edges):
    components = {}
    for src, dst, _ in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def solve_pagerank(edges, damping=0.85):
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weights[
            node_index[dst], node_index[src]
        ] = weight
    coefficients = np.eye(len(node_index)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
            ),
        )
    )


def modularity(edges, labels):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[labels[src]] += weight
        volumes[labels[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def louvain_modularity(edges):
    """Return the modularity reached by Louvain, alternating local moves and aggregation until no communities merge."""
    total_volume = 2 * sum(weight for *_, weight in edges)
    labels = {node: node for edge in edges for node in edge[:2]}
    while True:
        adjacency = defaultdict(Counter)
        for src, dst, weight in edges:
            adjacency[labels[src]][labels[dst]] += weight
            adjacency[labels[dst]][labels[src]] += weight
        community, volume = {node: node for node in adjacency}, {
            node: adjacency[node].total() for node in adjacency
        }
        for node in list(adjacency) * 10:
            community_weights, weighted_degree = (
                Counter({community[node]: 1e-9}),
                adjacency[node].total(),
            )
            for neighbor in adjacency[node].keys() - {node}:
                community_weights[community[neighbor]] += adjacency[node][neighbor]
            volume[community[node]] -= weighted_degree
            community[node] = max(
                community_weights,
                key=lambda candidate: community_weights[candidate]
                - weighted_degree * volume[candidate] / total_volume,
            )
            volume[community[node]] += weighted_degree
        if len(set(community.values())) == len(community):
            return modularity(edges, labels)
        labels = {node: community[old_label] for node, old_label in labels.items()}


@pytest.fixture(scope="module")
def archive_edges(spark):
    pairs = collect_tuples(
        entities.person_place_pairs(spark, data_dir("sf0.01")),
        "person",
        "place",
        "n_sentences",
    )
    return [
        (("person", person), ("place", place), weight)
        for person, place, weight in pairs
    ]


def test_entity_influence_matches_exact_pagerank(spark, archive_edges):
    actual = collect_tuples(entities.entity_influence(spark, data_dir("sf0.01")))
    assert {row[:2]: row[2] for row in actual} == Counter(
        node for edge in archive_edges for node in edge[:2]
    )
    assert {row[:2]: row[3] for row in actual} == pytest.approx(
        solve_pagerank(archive_edges), rel=1e-6
    )


def test_pagerank_handles_hub_node_with_shuffle_joins(spark, without_broadcast):
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [(1, 2, 5), (40, 41, 1)]
    scores_df = graph.pagerank(make_edges_df(spark, edges), damping=0.3, tolerance=1e-5)
    assert dict(collect_tuples(scores_df, "node", "score")) == pytest.approx(
        solve_pagerank(edges, 0.3), rel=1e-4
    )


def test_entity_communities_are_connected_with_high_modularity(spark, archive_edges):
    actual = collect_tuples(entities.entity_communities(spark, data_dir("sf0.01")))
    labels = {row[:2]: row[2] for row in actual}
    internal_edges = [
        edge for edge in archive_edges if labels[edge[0]] == labels[edge[1]]
    ]
    assert group_nodes_by_label(labels.items()) == reference_connected_components(
        internal_edges + [(node, node, 0) for node in labels]
    )
    assert {row[2:] for row in actual} == set(Counter(labels.values()).items())
    assert modularity(archive_edges, labels) > max(
        0.7, louvain_modularity(archive_edges) - 0.03
    )


def test_community_modularity_is_close_to_planted_partition(spark):
    rng = random.Random(8)
    edges = [
        (src, dst, rng.randint(1, 4))
        for src in range(180)
        for dst in range(src)
        if rng.random() < (0.4 if src % 6 == dst % 6 or dst == 0 else 0.01)
    ]
    labels = dict(
        collect_tuples(graph.communities(make_edges_df(spark, edges)), "node", "label")
    )
    assert (
        modularity(edges, labels)
        > modularity(edges, {node: node % 6 for node in range(180)}) - 0.1
    )


def test_connected_components_match_reference_on_chain_star_and_random_edges(spark):
    rng = random.Random(9)
    edges = [(node, node + 1, 1) for node in range(200)] + [
        (-1, -leaf, 1) for leaf in range(2, 100)
    ]
    edges += [(*rng.sample(range(1000, 1200), 2), 1) for _ in range(90)]
    labels = collect_tuples(
        graph.connected_components(make_edges_df(spark, edges)), "node", "label"
    )
    assert group_nodes_by_label(labels) == reference_connected_components(edges)


def test_story_threads_link_shared_entity_pairs_and_split_on_gaps_over_three_days(
    spark,
):
    # The people and articles are fictional.
    entries = [
        ("person", "Орлов", "Орлов"),
        ("place", "мост", "мост"),
        ("place", "парк", "парк"),
    ]
    articles = [
        (5, "01 10:00", "Орлов на мосту"),
        (2, "04 10:00", "Орлов на мосту и в парке"),
        (3, "06 10:00", "Орлов в парке"),
        (4, "07 10:01", "Орлов на мосту"),
        (1, "04 10:00", "Орлов. На мосту"),
        (6, None, "Орлов на мосту"),
    ]
    rows = [
        {
            "news_id": news_id,
            "published_at": day_time and parse_timestamp(f"2024-01-{day_time}"),
            "text": text,
        }
        for news_id, day_time, text in articles
    ]
    index = gazetteer.build_index(frame(spark, "gazetteer", entries))
    threads_df = network.story_threads(frame(spark, "news", rows), index)
    assert collect_tuples(threads_df) == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 4, 1),
        (5, 2, 3),
        (6, 6, 1),
    ]
