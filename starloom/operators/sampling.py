"""Exact stratified sampling that doesn't require a stratum to fit in one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup

BUCKET_BITS = 20


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in_n: int, seed: int = 0
) -> DataFrame:
    """Sample 1 / `one_in_n` of each stratum's rows, rounding up, and add `stratum_rows` and `weight`.

    Rows with the smallest hash of their unique ID are selected, so the sample is uniform and reproducible
    regardless of input order. A histogram of the hashes identifies each stratum's cutoff bucket.
    Earlier buckets are included in full, and rows are ranked only within a bucket.
    """
    id_hash = F.xxhash64(F.lit(seed), id_col)
    # Only small strata can need hashes beyond twice the sampling rate, so those share one overflow bucket.
    overflow_bucket = 2 * 2**BUCKET_BITS // one_in_n
    bucketed = df.withColumn(
        "_bucket",
        F.least(
            F.shiftrightunsigned(id_hash, 64 - BUCKET_BITS), F.lit(overflow_bucket)
        ),
    )

    window = Window.partitionBy(*strata).orderBy("_bucket")
    stratum_size = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_rows = F.sum("count").over(window) - F.col("count")
    sample_size = F.call_function("div", stratum_size + one_in_n - 1, F.lit(one_in_n))
    cutoffs = (
        bucketed.groupBy(*strata, "_bucket")
        .count()
        .withColumns(
            {
                "_quota": sample_size - preceding_rows,
                "stratum_rows": stratum_size,
                "weight": stratum_size / sample_size,
            }
        )
        .filter(F.col("_quota").between(1, F.col("count")))
        .withColumnRenamed("_bucket", "_last")
        .drop("count")
    )

    eligible = join_lookup(bucketed, cutoffs, strata, null_safe=strata).filter(
        F.col("_bucket") <= F.col("_last")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_bucket", *strata).orderBy(id_hash < 0, id_hash, id_col)
    )
    is_sampled = (F.col("_bucket") < F.col("_last")) | (
        F.col("_place") <= F.col("_quota")
    )
    return (
        eligible.withColumn("_place", rank_in_bucket)
        .filter(is_sampled)
        .drop("_bucket", "_last", "_place", "_quota")
    )
