"""Build dimension tables by assigning surrogate keys to the distinct labels of source columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from starloom.functions.answers import split_items
from starloom.functions.text import blank_to_default
from starloom.operators.joins import join_lookup
from starloom.operators.numbering import number_rows
from starloom.operators.stacking import stack_tables, union_all
from starloom.runtime.scratch import materialize
from starloom.sources.seeds import create_seed_table

UNKNOWN_KEY = -1

MemberRule = Callable[[Column], Column]
"""Maps a source value, cast to string, to the array of labels it adds to a dimension."""


def only(*labels: str) -> MemberRule:
    """Return a rule that keeps only the given labels, such as those of one geographic level."""
    return lambda value: F.when(value.isin(*labels), F.array(value))


def without(*labels: str) -> MemberRule:
    """Return a rule that excludes nulls and the given labels, such as a total."""
    return lambda value: F.when(
        value.isNotNull() & ~value.isin(*labels), F.array(value)
    )


def trimmed_or(default: str) -> MemberRule:
    """Return a rule that trims labels and maps blanks and nulls to `default`."""
    return lambda value: F.array(blank_to_default(value, default))


def items_or(default: str, delimiter: str = ",") -> MemberRule:
    """Return a rule that splits a multi-select answer into items, using `default` if there is no answer."""
    return lambda value: split_items(value, default, delimiter)


NOT_NULL = without()


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table: its name, columns and member rule.

    Without a `members` rule, every distinct source value becomes a member, including null.
    `placeholder` is the label of the unknown member (key -1), and `source_system` enables audit columns.
    `merges_into` is the dimension whose keys existing facts may later be remapped to.
    """

    table: str
    key: str
    label: str
    source_column: str | None = None
    members: MemberRule | None = None
    placeholder: str | None = None
    source_system: str | None = None
    merges_into: Dimension | None = None

    @property
    def column(self) -> str:
        return self.source_column or self.label


DimensionSource = tuple[DataFrame, Collection[Dimension]]
Members = Mapping[Dimension, DataFrame]


def build_dimensions(*sources: DimensionSource) -> dict[Dimension, DataFrame]:
    """Build dimensions from their source tables, assigning keys 1..N in label order with nulls last.

    A dimension listed under several sources is conformed across them. Regardless of the number
    of dimensions, each source is scanned once and only distinct labels are shuffled.
    """
    pool = _LabelPool(sources)
    return {
        dimension: (
            with_unknown_member(members_df, dimension)
            if dimension.placeholder
            else members_df
        )
        for dimension, members_df in pool.keyed(pool.labels()).items()
    }


def build_dimension(dimension: Dimension, *source_dfs: DataFrame) -> DataFrame:
    """Build a single dimension from one or more source tables."""
    return build_dimensions(*[(df, [dimension]) for df in source_dfs])[dimension]


def find_new_members(
    existing_members: Members, *sources: DimensionSource
) -> dict[Dimension, DataFrame]:
    """Return source members missing from `existing_members`, with keys continuing from each dimension's maximum."""
    pool = _LabelPool(sources)
    labels_df = pool.labels()
    if existing_members:
        existing_labels_df = union_all(
            members_df.select(
                F.lit(pool.slots[dimension]), F.col(dimension.label).cast("string")
            ).toDF(*labels_df.columns)
            for dimension, members_df in existing_members.items()
        )
        labels_df = join_lookup(
            labels_df,
            existing_labels_df,
            labels_df.columns,
            "left_anti",
            null_safe=["label"],
        )
    return {
        dimension: (
            offset_surrogate_keys(
                members_df, dimension.key, existing_members[dimension]
            )
            if dimension in existing_members
            else members_df
        )
        for dimension, members_df in pool.keyed(labels_df).items()
    }


def offset_surrogate_keys(
    df: DataFrame, key_col: str, existing_df: DataFrame
) -> DataFrame:
    """Offset 1-based keys so that they continue from the maximum key in `existing_df`."""
    max_key = existing_df.agg(F.greatest(F.max(key_col), F.lit(0))).scalar()
    return df.withColumn(key_col, F.col(key_col) + max_key)


def with_unknown_member(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension with exactly one unknown member, which unmatched fact rows reference."""
    schema = members_df.select(dimension.key, dimension.label).schema.toNullable()
    unknown_df = create_seed_table(
        members_df.sparkSession, [(UNKNOWN_KEY, dimension.placeholder)], schema
    )
    return union_all([without_unknown_member(members_df, dimension), unknown_df])


def without_unknown_member(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension without its unknown member."""
    return (
        members_df.filter(F.col(dimension.key) != UNKNOWN_KEY)
        if dimension.placeholder
        else members_df
    )


def track_members(
    existing_df: DataFrame | None,
    source_df: DataFrame,
    dimension: Dimension,
    timestamp_col: str,
) -> DataFrame:
    """Upsert non-null labels into a dimension that tracks their `first_seen` and `last_seen` times.

    Existing members keep their keys. New members get the next keys, ordered by `first_seen` and then label.
    """
    key_col = dimension.key
    label_col = dimension.label
    incoming_df = source_df.filter(F.isnotnull(dimension.column)).select(
        F.lit(None).cast("bigint").alias(key_col),
        F.col(dimension.column).alias(label_col),
        F.col(timestamp_col).alias("first_seen"),
        F.col(timestamp_col).alias("last_seen"),
    )
    members_df = materialize(
        union_all([incoming_df] if existing_df is None else [incoming_df, existing_df])
        .groupBy(label_col)
        .agg(
            F.max(key_col).alias(key_col),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    keyed_df = members_df.filter(F.isnotnull(key_col))
    new_df = number_rows(
        members_df.filter(F.isnull(key_col)).drop(key_col),
        key_col,
        order_by=["first_seen", label_col],
        aggregated=True,
    )
    return offset_surrogate_keys(new_df, key_col, keyed_df).unionByName(keyed_df)


def list_members(dimensions: Mapping[str, Dimension], members: Members) -> DataFrame:
    """Union dimensions into one table with `dimension`, `member_key`, a string `label` and any other columns."""
    dfs_by_name = {
        name: members[dimension]
        .withColumnsRenamed({dimension.key: "member_key", dimension.label: "label"})
        .withColumn("label", F.col("label").cast("string"))
        for name, dimension in dimensions.items()
    }
    return stack_tables(dfs_by_name, "dimension")


class _LabelPool:
    """Combines the labels of several dimensions as strings in one table, with `slot` as the dimension index."""

    def __init__(self, sources: Sequence[DimensionSource]):
        self.feeds = sources
        self.types: dict[Dimension, DataType] = {
            dimension: df.schema[dimension.column].dataType
            for df, dimensions in sources
            for dimension in dimensions
        }
        self.slots = {dimension: index for index, dimension in enumerate(self.types)}

    def labels(self) -> DataFrame:
        values_df = union_all(
            self._values(df, dimensions).distinct() for df, dimensions in self.feeds
        )
        dimensions_with_rules = [
            dimension for dimension in self.slots if dimension.members
        ]
        if not dimensions_with_rules:
            return values_df.distinct()
        slot, value = F.col("slot"), F.col("label")
        labels = F.array(value)
        for dimension in dimensions_with_rules:
            labels = F.when(
                slot == self.slots[dimension], dimension.members(value)
            ).otherwise(labels)
        return values_df.select(slot, F.explode(labels).alias("label")).distinct()

    def keyed(self, labels_df: DataFrame) -> dict[Dimension, DataFrame]:
        """Assign surrogate keys by numbering all labels once in slot order, then offsetting each dimension to start at 1."""
        slot, label = F.col("slot"), F.col("label")
        # Sort non-string labels, such as years, by their original data type.
        typed_sort_keys = [
            F.when(
                slot == self.slots[dimension], label.try_cast(data_type)
            ).asc_nulls_last()
            for dimension, data_type in self.types.items()
            if data_type != StringType()
        ]
        numbered_df = number_rows(
            labels_df,
            "number",
            order_by=["slot", *typed_sort_keys, "label"],
            aggregated=True,
        )
        start_by_slot = (
            dict(numbered_df.groupBy(slot).min("number").collect())
            if len(self.slots) > 1
            else {}
        )
        return {
            dimension: numbered_df.filter(slot == self.slots[dimension])
            .select(
                F.col("number") - start_by_slot.get(self.slots[dimension], 1) + 1,
                label.try_cast(data_type),
            )
            .toDF(dimension.key, dimension.label)
            for dimension, data_type in self.types.items()
        }

    def _values(self, df: DataFrame, dimensions: Collection[Dimension]) -> DataFrame:
        values = F.array(
            *[F.col(dimension.column).cast("string") for dimension in dimensions]
        )
        slots = F.lit([self.slots[dimension] for dimension in dimensions])
        exploded_df = df.select(F.posexplode(values).alias("position", "label"))
        return exploded_df.select(
            F.zeroifnull(F.get(slots, "position")).alias("slot"), "label"
        )
