"""Queries that find unique key and foreign key violations.

Both checks count values instead of joining rows, so partial aggregation reduces even a heavily
skewed key to one row per task before the shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.operators.dimensions import Members
from starloom.operators.facts import DimensionRole
from starloom.operators.joins import join_lookup
from starloom.operators.stacking import unpivot_columns, stack_tables, union_all
from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import fits_broadcast

EXAMPLES_IN_ERROR = 5


class IntegrityError(Exception):
    """Raised when a load violates a table constraint and is not published."""


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A constraint that every non-null `column` value in `child` exists as a `key` in `parent`."""

    name: str
    child: DataFrame
    column: str
    parent: DataFrame
    key: str


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count, `n_rows`. Keys containing a null are ignored."""
    counts_df = (
        df.filter(all_not_null(*key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts_df.filter(F.col("n_rows") > 1)


def profile_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the result of `find_duplicate_keys` plus `n_values`, the distinct count of `value_col`.

    Null counts as a value, and `n_values` is 1 when all duplicates have the same value.

    Most keys are unique, so their hashes are counted first, which shuffles 8 bytes per row. If the duplicate
    hashes fit in a broadcast, only the matching rows are shuffled in full.
    """
    key_hash = F.xxhash64(*key_cols)
    candidates_df = df.filter(all_not_null(*key_cols))
    duplicate_hashes_df = materialize(
        find_duplicate_keys(
            candidates_df.select(key_hash.alias("hash")), ["hash"]
        ).select("hash")
    )
    if fits_broadcast(duplicate_hashes_df):
        candidates_df = join_lookup(
            candidates_df, duplicate_hashes_df, {"hash": key_hash}, "left_semi"
        )
    value_counts_df = candidates_df.groupBy(*key_cols, value_col).count()
    key_counts_df = value_counts_df.groupBy(*key_cols).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_values")
    )
    return key_counts_df.filter(F.col("n_rows") > 1)


def find_duplicate_member_keys(members: Members) -> DataFrame:
    """Return surrogate keys that occur more than once within a dimension."""
    keys_by_table = {
        dimension.table: df.select(dimension.key).toDF("key")
        for dimension, df in members.items()
    }
    return find_duplicate_keys(
        stack_tables(keys_by_table, "dimension"), ["dimension", "key"]
    )


def find_orphans(*foreign_keys: ForeignKey) -> DataFrame:
    """Return each child value with no parent (`orphan`) and its row count (`n_rows`), per `relation`."""
    orphans_df = key_usage(*foreign_keys).filter(F.col("parent_rows") == 0)
    return orphans_df.select("relation", "value", "child_rows").toDF(
        "relation", "orphan", "n_rows"
    )


def find_key_violations(*foreign_keys: ForeignKey) -> DataFrame:
    """Return values with zero or multiple parent rows, checking foreign and unique keys in one pass."""
    return key_usage(*foreign_keys).filter(F.col("parent_rows") != 1)


def star_foreign_keys(
    fact_df: DataFrame, roles: Sequence[DimensionRole], members: Members
) -> list[ForeignKey]:
    """Derive a fact table's foreign keys from its roles, so that none is missed."""
    return [
        ForeignKey(
            dim_role.key,
            fact_df,
            dim_role.key,
            members[dim_role.dimension],
            dim_role.dimension.key,
        )
        for dim_role in roles
    ]


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `IntegrityError` with a few examples if there are any violations."""
    # Sorting fetches the examples in one job; a plain limit would scan the partitions over several jobs.
    examples = violations_df.orderBy(violations_df.columns[0]).take(EXAMPLES_IN_ERROR)
    if examples:
        raise IntegrityError(
            f"{message}, for example: {[example.asDict() for example in examples]}"
        )


def key_usage(*foreign_keys: ForeignKey) -> DataFrame:
    """Count `child_rows` and `parent_rows` per `relation` and non-null `value`, cast to string if key types differ."""
    children = [(fk.child, fk.name, fk.column) for fk in foreign_keys]
    parents = [(fk.parent, fk.name, fk.key) for fk in foreign_keys]
    key_types = {
        df.schema[column].dataType.simpleString()
        for df, _, column in children + parents
    }
    common_type = key_types.pop() if len(key_types) == 1 else "string"
    # Count child values before the union to keep each scan and its count in one whole-stage codegen stage.
    child_count_dfs = [
        values_df.groupBy("relation", "value").count()
        for values_df in _values(children, common_type)
    ]
    return (
        union_all([*child_count_dfs, union_all(_values(parents, common_type))])
        .filter(F.isnotnull("value"))
        .groupBy("relation", "value")
        .agg(
            F.zeroifnull(F.sum("count")).alias("child_rows"),
            F.count_if(F.isnull("count")).alias("parent_rows"),
        )
    )


def _values(
    column_refs: Iterable[tuple[DataFrame, str, str]], data_type: str
) -> list[DataFrame]:
    """Unpivot the referenced columns into (relation, value) pairs, scanning each table once."""
    columns_by_df: dict[DataFrame, dict] = {}
    for df, relation, column in column_refs:
        columns_by_df.setdefault(df, {})[relation] = F.col(column).cast(data_type)
    return [
        unpivot_columns(df, columns, "relation", "value")
        for df, columns in columns_by_df.items()
    ]
