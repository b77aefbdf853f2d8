"""Approximate maximum inner product search over learned partitions.

A router (see `router`) is fitted on a bounded sample and assigns every vector to one partition. A query
probes its most probable partitions, whose vectors are reranked exactly. The number of probes is tuned to
the minimum at which randomly sampled queries reach the target recall against brute-force search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import sizes_to_offsets, from_list_array, to_list_array
from starloom.llm.router import Router
from starloom.llm.tasks import map_batches, task_schema
from starloom.runtime.scratch import materialize

MIN_SAMPLE_PER_PARTITION = 32
TUNING_QUERIES = 256
QUERIES_PER_MATMUL = 256

_CANDIDATES_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>, partitions array<int>"


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index holding the vectors with their `partition`, the router, and the size of each partition.

    Vector tables have `vec_id` and `embedding` columns. A vector or query row is ignored if its id is null, or
    if its embedding is null, is all zeros, contains a null or non-finite value, or is not of the most common length.
    """

    vectors: DataFrame
    router: Router
    sizes: list[int]
    dimensions: int
    tile_size: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_partitions: int | None = None,
        sample_size: int = 8192,
        tile_size: int = 8192,
    ) -> PartitionIndex:
        """Fit the router on at most `sample_size` distinct vectors, sampled by hash, and index every row.

        By default the partition count grows slightly more slowly than the square root of the table size. It is
        capped at one for every 32 sampled vectors. A task compares about `tile_size` vectors with as
        many queries, even when duplicates skew a partition.
        """
        length_stats = _filter_valid_embeddings(embeddings).groupBy(
            F.size("embedding").alias("length")
        )
        length_stats = length_stats.agg(
            F.count("*").alias("n_rows"), F.approx_count_distinct(_sampling_hash())
        )
        dimensions, _, n_distinct = length_stats.orderBy(
            F.desc("n_rows"), "length"
        ).first() or (1, 0, 1)
        valid_embeddings = _filter_valid_embeddings(embeddings, dimensions)
        # Prefilter by hash so that deduplication shuffles only about twice the sample size.
        prefiltered = valid_embeddings.filter(
            _sampling_hash() / 2.0**64 + 0.5 <= 2 * sample_size / n_distinct
        )
        sample_table = (
            prefiltered.select("embedding")
            .distinct()
            .orderBy(_sampling_hash())
            .limit(sample_size)
            .toArrow()
        )
        sample = (
            _to_matrix(sample_table) if len(sample_table) else np.ones((1, dimensions))
        )
        n_partitions = min(
            n_partitions or round(n_distinct**0.4),
            len(sample) // MIN_SAMPLE_PER_PARTITION,
        )
        router = Router.fit(sample, max(n_partitions, 1))
        vectors = materialize(_route_to_partitions(valid_embeddings, router, 1))
        sizes = dict(vectors.groupBy("partition").count().collect())
        return cls(
            vectors,
            router,
            [sizes.get(part, 0) for part in range(router.n_partitions)],
            dimensions,
            tile_size,
        )

    def recall_by_probes(self, k: int) -> np.ndarray:
        """Return the recall@k for 1, 2, ... probes.

        The queries are `TUNING_QUERIES` rows sampled by id hash. The ground truth compares each against all rows.
        """
        queries = (
            self.vectors.orderBy(F.xxhash64("vec_id"), _sampling_hash())
            .limit(TUNING_QUERIES)
            .toArrow()
        )
        candidates = map_batches(
            self.vectors,
            lambda batch: _local_top_k(queries, batch, k),
            _CANDIDATES_SCHEMA,
        )
        ground_truth = (
            _merge_top_k(candidates, k).select("query_id", "partition").collect()
        )
        if not ground_truth:
            return np.ones(self.router.n_partitions)
        partition_ranks = dict(
            zip(
                queries["vec_id"].to_pylist(),
                np.argsort(self.router.rank(_to_matrix(queries)), axis=1),
            )
        )
        hit_ranks = [partition_ranks[query_id][part] for query_id, part in ground_truth]
        return np.cumsum(
            np.bincount(hit_ranks, minlength=self.router.n_partitions)
        ) / len(hit_ranks)

    def probes_for(self, recall: float, k: int) -> int:
        """Return the minimum number of partitions to probe to reach `recall`."""
        return min(
            int(np.searchsorted(self.recall_by_probes(k), recall)) + 1,
            self.router.n_partitions,
        )

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, one-based `rank`, `vec_id` and exact `score`.

        A query searches more than `probes` partitions if these hold too few vectors. Ties go to the smaller id,
        and a query never matches its own id. Duplicate rows are separate candidates, and queries that share an id
        share one result list. The result is empty if there are no vectors or no queries.
        """
        routed_queries = _route_to_partitions(
            _filter_valid_embeddings(queries, self.dimensions).distinct(),
            self.router,
            probes,
            self.sizes,
            k + 1,
        )
        query_counts = dict(routed_queries.groupBy("partition").count().collect())
        n_vector_shards = self._pieces(self.sizes)
        n_query_shards = self._pieces(
            [query_counts.get(part, 0) for part in range(self.router.n_partitions)]
        )
        sharded_queries = routed_queries.withColumn(
            "round", _shard_id(n_query_shards)
        ).withColumn("shard", _explode_shard_ids(n_vector_shards))
        sharded_vectors = self.vectors.withColumn(
            "round", _explode_shard_ids(n_query_shards)
        ).withColumn("shard", _shard_id(n_vector_shards))
        tile_keys = ["partition", "shard", "round"]
        schema = task_schema(queries.sparkSession, _CANDIDATES_SCHEMA)

        def rerank(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            if not (len(tile_queries) and len(tile_vectors)):
                return schema.empty_table()
            return pa.table(_local_top_k(tile_queries, tile_vectors, k), schema=schema)

        candidates = (
            sharded_queries.groupBy(*tile_keys)
            .cogroup(sharded_vectors.groupBy(*tile_keys))
            .applyInArrow(rerank, _CANDIDATES_SCHEMA)
        )
        return _merge_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")

    def _pieces(self, counts: list[int]) -> Column:
        """Return the shard count for each row's partition, with at most about `tile_size` rows per shard."""
        return F.lit([1 + count // self.tile_size for count in counts])[
            F.col("partition")
        ]


def _shard_id(n_shards: Column) -> Column:
    return F.pmod(F.hash("vec_id"), n_shards)


def _explode_shard_ids(n_shards: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_shards - 1))


def _sampling_hash() -> Column:
    return F.xxhash64("embedding")


def _filter_valid_embeddings(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    df = df.filter(F.forall("embedding", lambda value: F.abs(value) < float("inf")))
    df = df.filter(F.exists("embedding", lambda value: value != 0))
    return df if dimensions is None else df.filter(F.size("embedding") == dimensions)


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        from_list_array(table["embedding"])[0]
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _route_to_partitions(
    vectors: DataFrame,
    router: Router,
    probes: int,
    sizes: Sequence[int] = (),
    min_vectors: int = 0,
) -> DataFrame:
    """Replicate each row to its `probes` most probable partitions, or more if needed to cover `min_vectors`."""

    def route_batch(batch: pa.RecordBatch):
        ranked = router.rank(_to_matrix(batch))
        n_probes = np.full(len(batch), min(probes, router.n_partitions))
        if min_vectors:
            n_probes = np.maximum(
                n_probes,
                1
                + (np.cumsum(np.take(sizes, ranked[:, :-1]), axis=1) < min_vectors).sum(
                    axis=1
                ),
            )
        probed_partitions = ranked[np.arange(router.n_partitions) < n_probes[:, None]]
        return (
            batch["vec_id"],
            batch["embedding"],
            to_list_array(probed_partitions, sizes_to_offsets(n_probes)),
        )

    ddl = f"vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}, partition array<int>"
    return map_batches(vectors, route_batch, ddl).withColumn(
        "partition", F.explode("partition")
    )


def _local_top_k(queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int) -> list:
    """Return each query's top `k` among the given vectors, as list columns."""
    query_matrix = _to_matrix(queries)
    vector_matrix = _to_matrix(vectors)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    block_results = []
    for start in range(0, len(query_matrix), QUERIES_PER_MATMUL):
        block = slice(start, start + QUERIES_PER_MATMUL)
        rows, columns, scores = _select_candidates(
            query_matrix[block], vector_matrix, query_ids[block, None] != vec_ids, k
        )
        order = np.lexsort((vec_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        block_results.append((start + rows[top_k], columns[top_k], scores[top_k]))
    rows, columns, scores = map(np.concatenate, zip(*block_results))
    offsets = np.searchsorted(rows, np.arange(len(query_matrix) + 1))
    flat_values = vec_ids[columns], scores, vectors["partition"].to_numpy()[columns]
    return [query_ids, *[to_list_array(values, offsets) for values in flat_values]]


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, is_allowed: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query-vector pairs that may be in a query's top `k`, with their scores.

    Rounding in a matrix product varies from cell to cell, so equal vectors could get different scores.
    The product is used only to select candidates, with a tolerance, and scores are re-summed left to right.
    """
    approx_scores = np.where(is_allowed, queries @ vectors.T, -np.inf)
    kth = max(len(vectors) - k, 0)
    tolerance = 1e-10 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    rows, columns = np.nonzero(
        is_allowed
        & (
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
    )
    return (
        rows,
        columns,
        sum(
            query_dim[rows] * vector_dim[columns]
            for query_dim, vector_dim in zip(queries.T, vectors.T)
        ),
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge candidate lists. Spark keeps only each query's top `k` per task before the shuffle."""
    pairs = candidates.select(
        "query_id", F.inline(F.arrays_zip("vec_ids", "scores", "partitions"))
    )
    pairs = pairs.toDF("query_id", "vec_id", "score", "partition")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k)
