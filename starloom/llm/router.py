"""Learn a partitioning of a vector space from a sample (Dong et al., Neural LSH, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut.
A small classifier then generalizes that partitioning to any vector and ranks the partitions for a query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from starloom.llm.learning import Adam, softmax

GRAPH_DEGREE = 10
MAX_IMBALANCE = 0.1
MAX_SWEEPS = 12
HIDDEN_UNITS = 128
STEPS = 400
BATCH_SIZE = 256
LEARNING_RATE = 0.01
ROWS_PER_MATMUL = 512


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that predicts a vector's partition from its direction."""

    layers: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_partitions: int) -> Router:
        """Train on soft labels: the partitions of each sampled vector and of its neighbours."""
        rng = np.random.default_rng(0)
        inputs = _normalize_vectors(sample)
        graph = build_knn_graph(sample, GRAPH_DEGREE)
        assignments = balanced_partition(graph, inputs, n_partitions)
        labels = np.column_stack([assignments, assignments[graph]])
        shapes = [(sample.shape[1], HIDDEN_UNITS), (HIDDEN_UNITS, n_partitions)]
        hidden_weights, output_weights = (
            rng.normal(size=shape) / math.sqrt(shape[0]) for shape in shapes
        )
        router = cls(
            [
                hidden_weights,
                np.zeros(HIDDEN_UNITS),
                output_weights,
                np.zeros(n_partitions),
            ]
        )
        optimizer = Adam(router.layers, LEARNING_RATE, STEPS)
        for batch in rng.integers(len(sample), size=(STEPS, BATCH_SIZE)):
            hidden, logits = router._forward(inputs[batch])
            error = softmax(logits)
            np.subtract.at(
                error,
                (np.arange(BATCH_SIZE)[:, None], labels[batch]),
                1 / labels.shape[1],
            )
            hidden_grad = (error @ output_weights.T) * (hidden > 0)
            optimizer.step(
                [
                    inputs[batch].T @ hidden_grad,
                    hidden_grad.sum(axis=0),
                    hidden.T @ error,
                    error.sum(axis=0),
                ]
            )
        return router

    @property
    def n_partitions(self) -> int:
        return len(self.layers[-1])

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self._forward(_normalize_vectors(vectors))[1], axis=1, kind="stable"
        ).astype(np.int32)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return each vector's `degree` nearest neighbours by inner product, or all other vectors if there are fewer."""
    degree = min(degree, len(vectors) - 1)
    neighbours = []
    vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
    for start in range(0, len(vectors), ROWS_PER_MATMUL):
        distances = -vectors[start : start + ROWS_PER_MATMUL] @ vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbours.append(np.argpartition(distances, degree, axis=1)[:, :degree].copy())
    return np.concatenate(neighbours)


def balanced_partition(
    graph: np.ndarray, positions: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign nodes to partitions with a small edge cut, keeping sizes within `MAX_IMBALANCE` of the mean.

    Nodes are recursively bisected along the principal axis of their neighbour-smoothed positions. Each node then
    moves to the non-full partition it has the most edges to, until convergence or for `MAX_SWEEPS` sweeps.
    """
    assignments = np.zeros(len(graph), np.int64)
    smoothed = positions + sum(positions[column] for column in graph.T)
    for partition, members in enumerate(
        _bisect(np.arange(len(graph)), smoothed, n_partitions)
    ):
        assignments[members] = partition
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    edge_sources = np.append(sources, graph)
    edge_targets = np.append(graph, sources)
    adjacency = np.split(
        edge_targets[np.argsort(edge_sources, kind="stable")],
        np.cumsum(np.bincount(edge_sources))[:-1],
    )
    sizes = np.bincount(assignments, minlength=n_partitions)
    mean_size = len(graph) / n_partitions
    for _ in range(MAX_SWEEPS):
        previous = assignments.copy()
        for node, neighbours in enumerate(adjacency):
            edge_counts = np.bincount(assignments[neighbours], minlength=n_partitions)
            current = assignments[node]
            eligible_counts = edge_counts * (
                sizes + 1 <= mean_size * (1 + MAX_IMBALANCE)
            )
            best = eligible_counts.argmax()
            if eligible_counts[best] > edge_counts[current] and sizes[
                current
            ] - 1 >= mean_size * (1 - MAX_IMBALANCE):
                assignments[node], sizes[current], sizes[best] = (
                    best,
                    sizes[current] - 1,
                    sizes[best] + 1,
                )
        if (assignments == previous).all():
            break
    return assignments


def _bisect(
    members: np.ndarray, positions: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    if n_partitions == 1:
        return [members]
    centred = positions[members] - positions[members].mean(axis=0)
    axis = np.linalg.svd(centred, full_matrices=False)[2][0]
    low, high = np.split(
        members[np.argsort(centred @ axis, kind="stable")],
        [len(members) * (n_partitions // 2) // n_partitions],
    )
    return _bisect(low, positions, n_partitions // 2) + _bisect(
        high, positions, n_partitions - n_partitions // 2
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit root mean square (RMS)."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).mean(axis=1, keepdims=True))
