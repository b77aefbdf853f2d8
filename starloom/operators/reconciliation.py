"""Reconciliation of loaded data against expected data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.hashing import row_hash
from starloom.runtime.sizes import get_shuffle_partitions

COPIES_PER_CHUNK = 100_000


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after its key."""
    spark = next(iter(tables.values())).sparkSession
    counts = [row_count(df).alias(name) for name, df in tables.items()]
    return spark.range(1, numPartitions=1).select(*counts)


def reconcile_counts(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row with `source_rows`, `fact_rows`, `balanced` (counts match) and `has_rows` (fact is non-empty)."""
    fact_rows = F.col("fact_rows")
    counts = row_counts({"source_rows": source, "fact_rows": fact})
    return counts.withColumns(
        {"balanced": F.col("source_rows") == fact_rows, "has_rows": fact_rows > 0}
    )


def checksum(df: DataFrame) -> tuple:
    """Compute an order-independent checksum (row count, sum of row hashes) without shuffling the rows."""
    return tuple(
        df.agg(F.count("*"), F.sum(row_hash(*df.columns).cast("decimal(28,0)"))).first()
    )


def find_missing_rows(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct `expected` rows with no match in `actual` on `columns`, and their counts (`n_rows`).

    The comparison is null-safe, and one actual row matches any number of expected duplicates. Both sides
    are counted in one aggregation instead of being joined, so duplicates are combined before the shuffle.
    """
    combined = expected.select(*columns, F.lit(False).alias("_stored")).unionByName(
        actual.select(*columns, F.lit(True).alias("_stored"))
    )
    counts = combined.groupBy(*columns).agg(
        F.count("*").alias("n_rows"), F.max("_stored").alias("_stored")
    )
    return counts.filter(~F.col("_stored")).drop("_stored")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, which must be at least 1. Large counts are split across partitions."""
    columns = [name for name in df.columns if name != count_col]
    count = F.col(count_col)
    chunks = df.withColumn(
        "_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_CHUNK)))
    )
    chunk_size = F.least(count - F.col("_done"), F.lit(COPIES_PER_CHUNK)).cast("int")
    # Set the partition count explicitly because the chunks are tiny until they are exploded.
    partitioned = chunks.repartition(get_shuffle_partitions(df), *columns, "_done")
    return partitioned.select(
        *columns, F.explode(F.array_repeat(F.lit(True), chunk_size)).alias("_copy")
    ).drop("_copy")
