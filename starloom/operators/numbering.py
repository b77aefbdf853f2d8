"""Consecutive row numbering and ranking for tables of any size, without a global window."""

from collections.abc import Sequence
from functools import partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName
from starloom.operators.joins import join_lookup
from starloom.runtime.files import row_groups
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import choose_num_partitions

FEW_TASKS = 1000

_ORIGIN = "_origin"
_BLOCK = "_block"
_POSITION = "_position"
_SHIFT = "_shift"
_ALL = "_all"


def sort_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], aggregated: bool = False
) -> DataFrame:
    """Sort like `orderBy`, but split skewed keys across partitions. Column names sort ascending, nulls last.

    Spark may coalesce partitions by byte size only if the rows are `aggregated`. Raw duplicates compress
    so well that it would merge them back into one partition.
    """
    sort_keys = [
        F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by
    ]
    partition_args = [] if aggregated else [choose_num_partitions(rows)]
    # The source partition ID lets a range boundary fall between equal keys, and is stable across retries.
    partitioned = rows.withColumn(_ORIGIN, F.spark_partition_id()).repartitionByRange(
        *partition_args, *sort_keys, _ORIGIN
    )
    return partitioned.drop(_ORIGIN).sortWithinPartitions(*sort_keys)


def number_rows(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName] = (),
    within: Sequence[str] = (),
    aggregated: bool = False,
) -> DataFrame:
    """Prepend a row number column that runs from 1 to N in each `within` group.

    Rows are numbered per partition and materialized, which keeps their order stable across later
    failures. Each partition's numbers are then offset by the count of preceding rows. See `sort_rows`
    for `order_by` and `aggregated`. Without `order_by`, the rows are not shuffled.

    Supports any number of groups, of any size. Offsets come from a window over one row per partition
    and group. Ungrouped tables with up to `FEW_TASKS` partitions use file footers, avoiding a scan and join.
    """
    columns = rows.columns
    if order_by:
        rows = sort_rows(rows, [*within, *order_by], aggregated)
    elif within:
        rows = rows.sortWithinPartitions(*within)
    if not within:
        rows, within = rows.withColumn(_ALL, F.lit(0)), [_ALL]
    materialized = materialize(
        rows.withColumns(
            {_BLOCK: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
    if within == [_ALL] and (offsets := _offsets_from_footers(materialized)):
        with_offsets = materialized.withColumn(_SHIFT, F.get(F.lit(offsets), _BLOCK))
    else:
        nullable_keys = [column for column in within if rows.schema[column].nullable]
        with_offsets = join_lookup(
            materialized,
            _partition_offsets(materialized, within),
            [_BLOCK, *within],
            null_safe=nullable_keys,
        )
    return with_offsets.select(
        (F.col(_POSITION) + F.col(_SHIFT)).alias(output_col),
        *[f"`{column}`" for column in columns],
    )


def _partition_offsets(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute the offset per partition and group that converts positions to consecutive row numbers."""
    stats = df.groupBy(_BLOCK, *within).agg(
        F.min(_POSITION).alias("_first"), F.count("*").alias("_size")
    )
    preceding_rows = F.sum("_size").over(
        Window.partitionBy(*within).orderBy(_BLOCK)
    ) - F.col("_size")
    return stats.select(
        _BLOCK, *within, (preceding_rows + 1 - F.col("_first")).alias(_SHIFT)
    )


def _offsets_from_footers(df: DataFrame) -> list[int] | None:
    """The shifts of an ungrouped table, listed by task, unless there are too many tasks or no statistics."""
    spark, files = df.sparkSession, df.inputFiles()
    if len(files) > FEW_TASKS:
        return None
    readers = [
        partial(row_groups, spark, unquote(file), _BLOCK, _POSITION) for file in files
    ]
    stats = [
        (partition_id, start, size)
        for size, partition_id, start in chain(*run_in_parallel(spark, *readers))
    ]
    if any(
        None in (partition_id, start) or partition_id >= FEW_TASKS
        for partition_id, start, _ in stats
    ):
        return None
    offsets, next_row_number = {}, 1
    for partition_id, start, size in sorted(stats):
        offsets[partition_id] = next_row_number - start
        next_row_number += size
    return [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]


def rank_descending(totals: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a rank by descending `value_col`, nulls first, and sort by it. Ties share a rank, as in SQL `RANK`."""
    numbered = number_rows(
        totals, "_place", order_by=[F.desc_nulls_first(value_col)], aggregated=True
    )
    ranks = numbered.groupBy(value_col).agg(F.min("_place").alias(output_col))
    ranked = join_lookup(numbered, ranks, [value_col], null_safe=[value_col])
    return ranked.orderBy(output_col, "_place").drop("_place")
