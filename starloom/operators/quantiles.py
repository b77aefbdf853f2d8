"""Quantiles of columns with repeated values, such as counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 64


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Compute `n_values`, `min_value`, a quantile for each named probability, and `max_value` per group.

    Each quantile is a value from its group with a relative rank error below 1 / `accuracy`.
    Unlike `percentile_approx`, this works on value counts, which is several times faster, and
    doesn't cast 64-bit integers to double. A group's distinct values are hashed into shards and each
    shard is compressed to at most `accuracy` bins, which bounds the size of the group's final window.
    """
    counts = df.filter(F.isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    sharded = _with_cumulative_share(
        counts.withColumn("_shard", F.pmod(F.xxhash64(value_col), F.lit(SHARDS))),
        [*group_cols, "_shard"],
        value_col,
    )
    bins = sharded.groupBy(
        *group_cols, "_shard", F.ceil(F.col("_share") * accuracy)
    ).agg(
        F.min(value_col).alias(value_col),
        F.max(value_col).alias("_largest"),
        F.sum("count").alias("count"),
    )
    quantiles = [
        F.min(F.when(F.col("_share") >= p, F.col(value_col))).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        _with_cumulative_share(bins, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("n_values"),
            F.min(value_col).alias("min_value"),
            *quantiles,
            F.max("_largest").alias("max_value"),
        )
    )


def _with_cumulative_share(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative fraction of the group at or below each value."""
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumn(
        "_share",
        F.sum("count").over(running_window) / F.sum("count").over(group_window),
    )
