"""Raking (iterative proportional fitting): weighting a sample to match known marginal totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.runtime.scratch import materialize

SWEEPS_PER_PLAN = 4


def rake(
    cells: DataFrame, count_col: str, targets: Mapping[str, str], n_iterations: int
) -> DataFrame:
    """Add a per-unit `weight` to each cell of a contingency table with unit counts in `count_col`.

    `targets` maps each margin, in fitting order, to the column that holds its category's positive
    target. Targets are rescaled over the categories present to sum to the total number of units.
    """
    cells = materialize(cells)
    total_units = cells.agg(F.sum(count_col)).scalar()
    scaled_targets = {}
    for margin_col, target_col in targets.items():
        target_total = (
            cells.select(margin_col, target_col)
            .distinct()
            .agg(F.sum(target_col))
            .scalar()
        )
        scaled_targets[target_col] = F.col(target_col) / target_total * total_units
    weighted = cells.withColumns({**scaled_targets, "weight": F.lit(1.0)})
    weight = F.col("weight")
    weight_updates = [
        weight
        * F.col(target_col)
        / F.sum(weight * F.col(count_col)).over(Window.partitionBy(margin_col))
        for margin_col, target_col in targets.items()
    ]
    for iteration in range(n_iterations):
        if iteration % SWEEPS_PER_PLAN == 0:
            weighted = materialize(weighted)
        for update in weight_updates:
            weighted = weighted.withColumn("weight", update)
    return weighted.drop(*targets.values())
