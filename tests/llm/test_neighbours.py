import numpy as np
import pytest

from starloom.llm import jobs
from starloom.llm.neighbours import PartitionIndex
from starloom.llm.router import Router, balanced_partition, build_knn_graph
from tests.llm.corpus import table
from tests.support import to_multiset, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(rows, queries, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_id, query in queries:
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        order = np.lexsort((ids, -scores))
        for rank, row in enumerate(order[ids[order] != query_id][:k], 1):
            yield query_id, rank, ids[row], scores[row]


def recall(actual, expected) -> float:
    actual, expected = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(9)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + 0.4 * rng.normal(
        size=(4000, 16)
    )
    return (points * rng.uniform(0.8, 1.2, (4000, 1))).astype(np.float32)


def test_partitioning_is_balanced_with_low_edge_cut_and_learned_by_router(clustered):
    directions = 4 * clustered / np.linalg.norm(clustered, axis=1, keepdims=True)
    graph = build_knn_graph(directions, 10)
    assignments = balanced_partition(graph, directions, 10)
    predictions = Router.fit(directions, 10).rank(directions)[:, 0]
    assert (
        360 <= np.bincount(assignments).min() and np.bincount(assignments).max() <= 440
    )
    assert (assignments[graph] == assignments[:, None]).mean() > 0.8 and (
        predictions[graph] == predictions[:, None]
    ).mean() > 0.8


def test_few_probes_meet_target_recall_on_clustered_vectors(spark, clustered):
    rows = list(enumerate(clustered.tolist()))
    index = PartitionIndex.build(
        table(spark, rows, VECTORS_SCHEMA), n_partitions=32, sample_size=2000
    )
    probes = index.probes_for(0.96, 10)
    assert sum(index.sizes) == len(rows) and probes <= 8
    actual = collect_rows(
        index.search(table(spark, rows[::20], VECTORS_SCHEMA), 10, probes)
    )
    assert recall(actual, brute_force_knn(rows, rows[::20], 10)) >= 0.9


def test_exhaustive_search_with_small_tiles_is_exact_and_breaks_ties_by_lowest_id(
    spark, clustered
):
    rows = [(-i, clustered[i if i % 3 else 0].tolist()) for i in range(300)]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    actual = PartitionIndex.build(vectors, n_partitions=4, tile_size=50).search(
        vectors, 7, probes=4
    )
    assert to_multiset(actual) == to_multiset(brute_force_knn(rows, rows, 7))


def test_query_probes_enough_partitions_to_return_k_neighbours(spark, clustered):
    vectors = table(spark, enumerate(clustered[:320].tolist()), VECTORS_SCHEMA)
    assert (
        PartitionIndex.build(vectors).search(vectors, 100, probes=1).count()
        == 320 * 100
    )


@pytest.mark.parametrize(
    "usable",
    [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [-3.0, 0.0]), (2, [-3.0, 0.0])]],
)
def test_ignores_invalid_vectors(spark, usable):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    invalid_rows = [(None, [1.0, 1.0]), *[(9, [1.0, 1.0, 1.0])] * bool(usable)]
    vectors = table(
        spark,
        [*usable, *enumerate(invalid_embeddings, 10), *invalid_rows],
        VECTORS_SCHEMA,
    )
    index = PartitionIndex.build(vectors)
    assert to_multiset(
        index.search(vectors, 20, index.probes_for(0.96, 20))
    ) == to_multiset(brute_force_knn(usable, usable[:2], 20))


def test_empty_index_returns_no_rows(spark):
    assert (
        PartitionIndex.build(table(spark, [], VECTORS_SCHEMA))
        .search(table(spark, [(1, [1.0])], VECTORS_SCHEMA), 5, 1)
        .isEmpty()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, data_root, scale):
    rows = collect_rows(
        jobs.read_table(spark, str(data_root / scale), "embeddings").select(
            "vec_id", "embedding"
        )
    )
    expected = list(
        brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20)
    )
    actual = collect_rows(jobs.nearest_embeddings(spark, str(data_root / scale)))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
