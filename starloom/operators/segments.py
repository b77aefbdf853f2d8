"""K-means clustering of one-hot encoded categorical answers.

Spark's k-means can't start from given assignments, holds dense centroids on the driver, and gives a result
that depends on how rows are partitioned. Here the centroids are a table of integer counts, joined to the
patterns by answer. This supports any number of distinct answers and makes the segments deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup
from starloom.operators.numbering import number_rows
from starloom.operators.stacking import unpivot_columns
from starloom.runtime.scratch import materialize

EXTRA_STARTS = 3
TRIAL_STEPS = 4
MAX_STEPS = 500
# A run has converged once at most this fraction of the weight is closer to another segment's centroid.
TOLERANCE = 0.005

_PATTERN_COLUMNS = ["run", "_pattern", "weight", "codes"]


@dataclass(frozen=True)
class _RunMetrics:
    """A run's within-cluster sum of squares, fraction of weight to be reassigned, and empty segments."""

    cost: float
    moving: float
    empty: list[int]


def segment_patterns(
    patterns: DataFrame, columns: Sequence[str], weight_col: str, k: int, baseline: str
) -> DataFrame:
    """Cluster distinct answer patterns, adding a `segment` from 1 to `k` and the squared `distance` to its centroid.

    Several runs of Lloyd's algorithm share the first passes over the patterns, then the lowest-cost run continues.
    One is initialised from the most frequent values of the `baseline` column, so the result costs no more than that.
    """
    numbered = number_rows(
        patterns, "_pattern", order_by=[F.desc(weight_col), *columns], aggregated=True
    )
    assignments = _starts(numbered, columns, weight_col, k, baseline)
    for iteration in range(MAX_STEPS):
        scored, run_metrics = _evaluate_assignments(assignments, len(columns), k)
        best_run = min(
            sorted(run_metrics), key=lambda run: run_metrics[run].cost, default=0
        )
        segment = F.col("nearest")
        if iteration >= TRIAL_STEPS or all(
            metrics.moving <= TOLERANCE for metrics in run_metrics.values()
        ):
            scored, metrics = scored.filter(F.col("run") == best_run), run_metrics.get(
                best_run, _RunMetrics(0, 0, [])
            )
            if metrics.moving <= TOLERANCE:
                if metrics.cost == 0 or not metrics.empty:
                    final_assignments = scored.select("_pattern", "segment", "distance")
                    return numbered.join(final_assignments, "_pattern").drop("_pattern")
                farthest_id = scored.orderBy(F.desc("distance"), "_pattern").first()[
                    "_pattern"
                ]
                segment = F.when(
                    F.col("_pattern") == farthest_id, metrics.empty[0]
                ).otherwise(F.col("segment"))
        assignments = scored.select(*_PATTERN_COLUMNS, segment.alias("segment"))
    raise RuntimeError(f"the segments did not settle in {MAX_STEPS} steps")


def _starts(
    numbered: DataFrame, columns: Sequence[str], weight_col: str, k: int, baseline: str
) -> DataFrame:
    """Return each pattern's answer `codes` and initial `segment` for every run.

    Run 0 segments by the baseline column, whose answers get the lowest codes, most frequent first. Every other
    run seeds each segment with one of the highest-weight patterns and leaves the rest unassigned.
    """
    answers = unpivot_columns(
        numbered, columns, "column", "value", keep=["_pattern", weight_col]
    )
    answers = answers.withColumnRenamed(weight_col, "weight")
    totals = answers.groupBy("column", "value").agg(F.sum("weight").alias("n"))
    sort_keys = [F.col("column") != baseline, "column", F.desc("n"), "value"]
    encoded = join_lookup(
        answers,
        number_rows(totals, "code", sort_keys, aggregated=True).drop("n"),
        ["column", "value"],
    )
    encoded = encoded.groupBy("_pattern", "weight").agg(
        F.sort_array(F.collect_list("code")).alias("codes")
    )
    run = F.col("run")
    seed_index = F.col("_pattern") - 1
    is_seed = (seed_index < EXTRA_STARTS * k) & (seed_index % EXTRA_STARTS == run - 1)
    segment = F.when(run == 0, F.least(F.get("codes", 0), F.lit(k))).when(
        is_seed, seed_index / EXTRA_STARTS + 1
    )
    runs = materialize(encoded).withColumn(
        "run", F.explode(F.lit([*range(EXTRA_STARTS + 1)]))
    )
    return runs.withColumn("segment", segment.cast("int"))


def _evaluate_assignments(
    assignments: DataFrame, n_columns: int, k: int
) -> tuple[DataFrame, dict[int, _RunMetrics]]:
    """Add the `distance` to the assigned centroid and the `nearest` segment, and compute each run's metrics.

    Only per-run and per-segment aggregates are collected to the driver.
    """
    segments = range(1, k + 1)
    answers = assignments.withColumn("code", F.explode("codes"))
    count_exprs = [
        F.expr(f"sum(if(segment = {i}, weight, 0)) AS n{i}") for i in segments
    ]
    centroids = materialize(answers.groupBy("run", "code").agg(*count_exprs))
    moment_exprs = [
        f"array(sum(n{i}) div {n_columns}, sum(cast(n{i} AS decimal(19, 0)) * n{i}))"
        for i in segments
    ]
    run_moments = {
        run: [(int(size), int(sum_sq)) for size, sum_sq in moments]
        for run, *moments in centroids.groupBy("run")
        .agg(*map(F.expr, moment_exprs))
        .collect()
    }

    def squared_distance(segment: int, size: int, sum_sq: int) -> Column:
        """Compute the squared distance to a centroid. One-hot patterns need only its norm and the matching counts."""
        return (
            n_columns + sum_sq / size**2 - 2 * F.col(f"n{segment}") / size
            if size
            else F.lit(float("inf"))
        )

    distances = F.lit(None).cast("array<double>")
    for run, moments in run_moments.items():
        run_distances = F.array(
            *[
                squared_distance(segment, *stats)
                for segment, stats in zip(segments, moments)
            ]
        )
        distances = F.when(F.col("run") == run, run_distances).otherwise(distances)
    overlaps = join_lookup(answers, centroids, ["run", "code"]).groupBy(
        *_PATTERN_COLUMNS, "segment"
    )
    overlaps = overlaps.agg(
        *[F.sum(f"n{i}").alias(f"n{i}") for i in segments]
    ).withColumn("distances", distances)
    nearest_expr = "int(array_position(distances, array_min(distances)))"
    scored = materialize(
        overlaps.withColumn(
            "distance", F.element_at("distances", F.col("segment"))
        ).selectExpr(
            *_PATTERN_COLUMNS,
            "segment",
            "greatest(distance, 0) AS distance",
            f"if(distance = array_min(distances), segment, {nearest_expr}) AS nearest",
        )
    )
    is_reassigned = (~F.equal_null("segment", "nearest")).cast("int")
    reassigned_share = dict(
        scored.groupBy("run")
        .agg(F.sum(is_reassigned * F.col("weight")) / F.sum("weight"))
        .collect()
    )
    return scored, {
        run: _RunMetrics(
            sum(
                (n_columns * size**2 - sum_sq) / size
                for size, sum_sq in moments
                if size
            ),
            reassigned_share[run],
            [segment for segment, (size, _) in zip(segments, moments) if not size],
        )
        for run, moments in run_moments.items()
    }
