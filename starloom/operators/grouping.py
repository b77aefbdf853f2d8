"""High-cardinality aggregations (nearly as many groups as rows) with bounded task sizes.

A plain `groupBy` partially aggregates each scan task in memory. Rows take only a few bytes on disk, so a
task can hold millions of groups, and with few duplicates this barely reduces the shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.hashing import row_hash
from starloom.operators.bloom import BloomFilter
from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import needs_shuffle

MIN_TASK_ROWS = 10_000
TASK_ROWS = 250_000
MAX_TASK_ROWS = 2_000_000
BUCKETS = 1024


def merge_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition by `group_cols`, choosing the partition count from the row count, and apply `aggregate`.

    `aggregate` must group by at least those columns, preserve column names, and give the same result on
    partially aggregated input. Later aggregations and windows whose keys include `group_cols` need no shuffle.
    """
    return aggregate(shuffle_groups(rows, group_cols, aggregate))


def shuffle_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run only the shuffle step of `merge_groups`, for callers that filter rows before aggregating.

    Rows are first counted per hash bucket to detect skew. An oversized bucket indicates many duplicates,
    so its rows are pre-aggregated before the shuffle to avoid sending them all to one task.
    """
    if needs_shuffle(rows):
        rows = materialize(rows)
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_counts.values())
    if skewed_buckets := [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > 2 * n_rows / BUCKETS + TASK_ROWS
    ]:
        rows = rows.filter(~bucket.isin(skewed_buckets)).unionByName(
            aggregate(rows.filter(bucket.isin(skewed_buckets)))
        )
    return rows.repartition(_choose_num_partitions(rows, n_rows), *group_cols)


def find_new_rows(rows: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return the distinct rows missing from `existing_df`, using null-safe comparison on all columns.

    `existing_df` must have the same columns. It is scanned in full, but a Bloom filter limits its
    contribution to the shuffle to possible matches for `rows`.
    """
    columns = rows.columns
    flagged_df = rows.withColumn("_is_new", F.lit(True))
    if existing_df is not None:
        if (bloom_filter := BloomFilter.of(rows, row_hash(*columns))) is not None:
            existing_df = materialize(
                bloom_filter.split(existing_df, row_hash(*columns))[0]
            )
        flagged_df = flagged_df.unionByName(
            existing_df.withColumn("_is_new", F.lit(False))
        )
    is_new = F.bool_and("_is_new").alias("_is_new")
    deduplicated_df = merge_groups(
        flagged_df, columns, lambda df: df.groupBy(*columns).agg(is_new)
    )
    return deduplicated_df.filter("_is_new").select(*columns)


def _choose_num_partitions(rows: DataFrame, n_rows: int) -> int:
    """Target `TASK_ROWS` rows per partition, or fewer if needed to use all cores.

    Above the bypass merge threshold, Spark buffers, sorts and spills each scan task's shuffle output,
    so partitions may grow to `MAX_TASK_ROWS` before their count is allowed to exceed it.
    """
    sc = rows.sparkSession.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    min_parallelism = min(sc.defaultParallelism, n_rows // MIN_TASK_ROWS)
    return max(
        2,
        min_parallelism,
        min(math.ceil(n_rows / TASK_ROWS), bypass_threshold),
        math.ceil(n_rows / MAX_TASK_ROWS),
    )
