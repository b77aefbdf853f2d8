"""Iterative graph algorithms. Each iteration is materialized, so losing an executor costs at most one iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Assign each `node` in a two-column edge list to a `component`, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). In each iteration, every node
    picks the first of itself and its neighbours in a new pseudo-random order as its representative,
    and the representatives form a smaller graph. The expected number of iterations is logarithmic,
    even for a long path.
    """
    edges_df = _canonicalize_edges(raw_edges_df)
    contractions = []
    while not contractions or not edges_df.isEmpty():
        representatives_df = materialize(
            _find_representatives(edges_df, order=len(contractions))
        )
        contractions.append(representatives_df)
        contracted_df = join_lookup(
            edges_df, representatives_df.toDF("a", "leader_a"), ["a"]
        )
        contracted_df = join_lookup(
            contracted_df, representatives_df.toDF("b", "leader_b"), ["b"]
        )
        edges_df = _canonicalize_edges(contracted_df.select("leader_a", "leader_b"))
    components_df = contractions.pop().toDF("node", "component")
    for representatives_df in reversed(contractions):
        joined_df = representatives_df.join(
            components_df.toDF("leader", "component"), "leader", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components_df


def _canonicalize_edges(raw_edges_df: DataFrame) -> DataFrame:
    edges_df = raw_edges_df.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return materialize(
        edges_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_representatives(edges_df: DataFrame, order: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest hash, seeded by `order`.

    The mapping is applied twice to contract the graph faster.
    """
    endpoints = F.array("a", "b")
    candidates_df = edges_df.withColumn("node", F.explode(endpoints)).select(
        "node", F.explode(endpoints).alias("option")
    )
    min_neighbour_df = candidates_df.groupBy("node").agg(
        F.min_by("option", F.xxhash64(F.lit(order), "option")).alias("first")
    )
    return join_lookup(
        min_neighbour_df, min_neighbour_df.toDF("first", "leader"), ["first"]
    ).drop("first")


def resolve_chains(pointers_df: DataFrame) -> DataFrame:
    """Resolve (node, next node) pairs, one row per node, to their terminal nodes by pointer jumping.

    Returns each `node`, its terminal node `end` and the distance in `hops`; the last two are null if the
    chain reaches a cycle. Each iteration doubles the distance covered. If one resolves no new chain, only
    cycles remain, because any longer chain would contain a shorter one resolved in that iteration.
    """
    paths_df = pointers_df.toDF("node", "end").withColumns(
        {"hops": F.lit(1).cast("bigint"), "done": F.lit(False)}
    )
    n_resolved = 0
    while True:
        next_paths_df = paths_df.toDF("end", "next_end", "next_hops", "next_done")
        paths_df = materialize(
            join_lookup(paths_df, next_paths_df, ["end"], "left").select(
                "node",
                F.coalesce("next_end", "end").alias("end"),
                (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
                F.coalesce("next_done", F.lit(True)).alias("done"),
            )
        )
        prev_n_resolved, (n_resolved, n_total) = (
            n_resolved,
            paths_df.agg(F.count_if("done"), F.count("*")).first(),
        )
        if n_resolved in (prev_n_resolved, n_total):
            return paths_df.select(
                "node",
                *[
                    F.when(F.col("done"), F.col(column)).alias(column)
                    for column in ("end", "hops")
                ]
            )
