"""Tests comparing edit-distance matching and graph algorithms with brute-force implementations."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from starloom.catalog import load_job_sql
from starloom.operators.graphs import resolve_chains, connected_components
from starloom.operators.similarity import one_edit_links, edit_distance_join
from starloom.plans.places.corrections import (
    place_correction_suggestions,
    place_spelling_clusters,
)
from starloom.sources.seeds import create_seed_table
from tests.support import to_multiset, query, collect_rows


def edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance, or `max_distance + 1` if the length difference exceeds `max_distance`."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def generate_random_texts(rng: Random, count: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices("abè🏠", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = Random(limit)
    values = generate_random_texts(rng, 400, 9)
    names = generate_random_texts(rng, 80, 9)
    matches_df = edit_distance_join(
        *[
            create_seed_table(spark, list(zip(texts)), "text string")
            for texts in (values, names)
        ],
        limit,
    )
    distances = [
        (value, name, edit_distance(value, name, limit))
        for value, name in product(values, names)
    ]
    assert to_multiset(matches_df) == to_multiset(
        row for row in distances if row[2] <= limit
    )


def test_one_edit_links_yield_same_components_as_pairwise_comparison(spark):
    long_text = "parola " * 300
    texts = [
        *generate_random_texts(Random(5), 350, 8),
        long_text + "a",
        long_text + "b",
        long_text + "cc",
    ]
    edges = collect_rows(
        one_edit_links(
            create_seed_table(spark, list(enumerate(texts)), "id bigint, text string")
        )
    )
    short_text_edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(texts[:-3]), 2)
        if edit_distance(x, y, 1) == 1
    ]
    nodes = range(len(texts))
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, [*short_text_edges, (nodes[-3], nodes[-2])]
    )


def test_link_count_is_linear_for_large_substitution_cluster(spark):
    texts = [(text_id, f"paese{chr(0x4E00 + text_id)}") for text_id in range(2000)]
    assert (
        one_edit_links(
            create_seed_table(spark, texts, "id bigint, text string")
        ).count()
        == 1999
    )


def test_connected_components_on_long_path_star_and_random_graph(spark):
    rng = Random(2)
    edges = [(node, node + 1) for node in range(400)] + [
        (500, node) for node in range(501, 900)
    ]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(220)]
    nodes_by_component: dict[int, set] = {}
    for node, component in collect_rows(
        connected_components(create_seed_table(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components({node for edge in edges for node in edge}, edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_resolve_chains_handles_long_chains_and_paths_into_cycles(spark):
    pointers = {node: node + 1 for node in range(70)} | {
        100: 101,
        101: 102,
        102: 103,
        103: 101,
        200: 200,
    }
    expected = [
        (node, 70, 70 - node) if node < 70 else (node, None, None) for node in pointers
    ]
    assert to_multiset(
        resolve_chains(
            create_seed_table(spark, list(pointers.items()), "node int, next int")
        )
    ) == to_multiset(expected)


def count_free_text_answers(source_dir: str, query_name: str) -> Counter:
    return Counter(
        answer
        for answer in query(source_dir, load_job_sql(query_name))["typed"].to_pylist()
        if answer
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_correction_suggestions_match_brute_force(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    provinces = query(source_dir, "FROM province_italiane")["provincia"].to_pylist()
    expected = []
    for answer, count in count_free_text_answers(
        source_dir, "unresolved_places"
    ).items():
        distances = sorted(
            (edit_distance(answer, name.lower(), 2), name) for name in provinces
        )
        min_distance, name = distances[0]
        n_tied = sum(distance == min_distance for distance, _ in distances)
        expected.append(
            (answer, count, name, min_distance, n_tied)
            if min_distance <= 2
            else (answer, count, None, None, 0)
        )
    assert to_multiset(place_correction_suggestions(spark, source_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_spelling_clusters_match_brute_force(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    answer_counts = count_free_text_answers(source_dir, "typed_places")
    eligible_answers = [answer for answer in answer_counts if len(answer) >= 5]
    edges = [
        pair
        for pair in combinations(eligible_answers, 2)
        if edit_distance(*pair, 1) == 1
    ]
    expected = [
        (
            answer,
            answer_counts[answer],
            min(cluster, key=lambda value: (-answer_counts[value], value)),
            len(cluster),
        )
        for cluster in find_connected_components(answer_counts, edges)
        for answer in cluster
    ]
    assert to_multiset(place_spelling_clusters(spark, source_dir)) == to_multiset(
        expected
    )
