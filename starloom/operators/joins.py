"""Join a large table to a lookup table, choosing the join strategy from the lookup's size."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column
from starloom.operators.bloom import BloomFilter
from starloom.operators.stacking import union_all
from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import (
    get_broadcast_limit,
    estimate_size_bytes,
    fits_broadcast,
    is_plain_scan,
    needs_shuffle,
    get_shuffle_partitions,
)
from starloom.sources.seeds import create_seed_table

MIN_HOT_ROWS = 10_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, ColumnOrName] | Sequence[str],
    how: str = "inner",
    null_safe: Collection[str] = (),
    screen: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup`, adding the lookup's non-key columns.

    `on` maps each lookup join key to a column or expression of `rows`, or lists join keys common to
    both sides. Lookup columns in `null_safe` use null-safe equality. `how` is inner, left, left_semi
    or left_anti.

    The lookup is broadcast if it is known to fit. Otherwise both sides are shuffled, with hot keys
    salted across several tasks. With `screen`, a Bloom filter excludes rows that cannot match from
    the shuffle. This may require a second scan, so it is best for wide rows with a low match rate.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in on}
    key_aliases = {name: f"_match_{index}" for index, name in enumerate(on)}
    join_keys = {
        key_aliases[name]: as_column(key_expr) for name, key_expr in on.items()
    }
    conditions = [
        (
            join_keys[alias].eqNullSafe(F.col(alias))
            if name in null_safe
            else join_keys[alias] == F.col(alias)
        )
        for name, alias in key_aliases.items()
    ]
    lookup, can_broadcast = _check_broadcast_size(
        lookup.withColumnsRenamed(key_aliases)
    )
    if can_broadcast:
        return rows.join(F.broadcast(lookup), conditions, how).drop(*join_keys)
    if not rows.isStreaming and needs_shuffle(rows):
        rows = materialize(rows)
    bloom_filter = BloomFilter.of(lookup, F.xxhash64(*join_keys)) if screen else None
    if bloom_filter is None:
        return _salted_join(rows, lookup, join_keys, conditions, how)
    candidates_df, unmatched_df = bloom_filter.split(rows, _key_hash(lookup, join_keys))
    joined_df = _salted_join(candidates_df, lookup, join_keys, conditions, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def semi_join(
    rows: DataFrame, join_key: ColumnOrName, lookup: DataFrame, lookup_col: str
) -> DataFrame:
    """Return rows whose `join_key` appears at least once in the lookup's `lookup_col`."""
    return join_lookup(
        rows, lookup.select(lookup_col).distinct(), {lookup_col: join_key}, "left_semi"
    )


def coalesce_lookups(*lookups: DataFrame) -> DataFrame:
    """Merge lookups in priority order, so that the large table is joined once without row fan-out.

    Each lookup has two columns (key, value). The result has one row per key (`spelling`), with the
    0-based index of the first lookup that maps it (`choice`) and its smallest value there (`meaning`).
    """
    candidates_df = union_all(
        lookup.toDF("spelling", "meaning").withColumn("choice", F.lit(priority))
        for priority, lookup in enumerate(lookups)
    )
    best_match_df = (
        candidates_df.dropna()
        .groupBy("spelling")
        .agg(F.min(F.struct("choice", "meaning")).alias("best"))
    )
    return best_match_df.select("spelling", "best.choice", "best.meaning")


def translate(
    rows: DataFrame,
    join_key: ColumnOrName,
    lookup: DataFrame,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Look up `join_key` in a `coalesce_lookups` table and add the mapped value as `output_col`."""
    mapping_df = lookup.select("spelling", F.col("meaning").alias(output_col))
    return join_lookup(rows, mapping_df, {"spelling": join_key}, how)


def _check_broadcast_size(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lookup and whether it can be broadcast. Anything but a plain scan is materialized to measure it."""
    materialized_df = lookup if is_plain_scan(lookup) else materialize(lookup)
    return materialized_df, fits_broadcast(materialized_df)


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Mapping[str, Column],
    conditions: list[Column],
    how: str,
) -> DataFrame:
    """Run a shuffle join, salting hot keys and replicating their lookup rows for each salt.

    Adaptive query execution alone is not enough: it detects skew by partition size in bytes, and
    duplicate rows compress to almost nothing.
    """
    left_key_hash = _key_hash(lookup, join_keys)
    hot_keys = [] if rows.isStreaming else _find_hot_keys(rows, left_key_hash)
    if hot_keys:
        salt_counts_df = F.broadcast(
            create_seed_table(rows.sparkSession, hot_keys, "_hash bigint, _salts int")
        )
        n_salts = F.coalesce("_salts", F.lit(1))

        def add_salt(
            df: DataFrame, key_hash: Column, salt_col: str, salt: Column
        ) -> DataFrame:
            return (
                df.join(salt_counts_df, key_hash == F.col("_hash"), "left")
                .withColumn(salt_col, salt)
                .drop(*salt_counts_df.columns)
            )

        # There is no upstream shuffle, so a retried task assigns the same salts to its rows.
        rows = add_salt(
            rows, left_key_hash, "_our_salt", F.monotonically_increasing_id() % n_salts
        )
        lookup = add_salt(
            lookup,
            F.xxhash64(*join_keys),
            "_salt",
            F.explode(F.sequence(F.lit(0), n_salts - 1)),
        )
        conditions = [*conditions, F.col("_our_salt") == F.col("_salt")]
    if estimate_size_bytes(lookup) <= get_broadcast_limit(lookup):
        # Force a sort-merge join: Spark estimates from file size and would broadcast a large, well-compressed table.
        lookup = lookup.hint("merge")
    return rows.join(lookup, conditions, how).drop("_our_salt", "_salt", *join_keys)


def _key_hash(lookup: DataFrame, join_keys: Mapping[str, Column]) -> Column:
    """Hash the join keys after casting them to the lookup's types, so that matching keys hash equally."""
    return F.xxhash64(
        *[
            key_expr.try_cast(lookup.schema[name].dataType)
            for name, key_expr in join_keys.items()
        ]
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> list[Row]:
    """Collect (hash, tasks needed) for each key too large for one task. There are fewer such keys than tasks."""
    counts_df = rows.groupBy(key_hash.alias("hash")).count()
    rows_per_task = counts_df.agg(
        F.greatest(F.sum("count") / get_shuffle_partitions(rows), F.lit(MIN_HOT_ROWS))
    ).scalar()
    return (
        counts_df.select("hash", F.ceil(F.col("count") / rows_per_task).alias("tasks"))
        .filter("tasks > 1")
        .collect()
    )
