"""Build fact tables by replacing source labels with dimension keys, and resolve keys back to labels."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.dimensions import (
    UNKNOWN_KEY,
    Dimension,
    Members,
    without_unknown_member,
)
from starloom.operators.joins import join_lookup, translate
from starloom.operators.numbering import number_rows
from starloom.runtime.sizes import estimate_size_bytes


@dataclass(frozen=True)
class DimensionRole:
    """A role that a dimension plays in a fact table.

    The source `column` is matched to a member after applying `clean`. The fact stores the member's
    key in `key`, and `label` names the output column when the label is joined back.
    """

    dimension: Dimension
    column: str
    key: str
    label: str
    clean: Callable[[Column], Column] | None = None

    @property
    def value(self) -> Column:
        return self.clean(F.col(self.column)) if self.clean else F.col(self.column)


def role(
    dimension: Dimension,
    column: str | None = None,
    key: str | None = None,
    clean: Callable[[Column], Column] | None = None,
) -> DimensionRole:
    """Create a role, defaulting to the dimension's column names. Role-playing dimensions need a column and key per role."""
    return DimensionRole(
        dimension,
        column or dimension.column,
        key or dimension.key,
        column or dimension.label,
        clean,
    )


@dataclass(frozen=True, eq=False)
class StarSchema:
    """Definition of a fact table: a row ID, one foreign key per role, and pass-through source columns.

    `carried` maps the pass-through columns to their output names. With `split_by`, each value of that
    column gets its own fact table and row IDs, and `table` is the table name prefix. `source_system`
    enables audit columns.
    """

    table: str
    roles: Sequence[DimensionRole]
    carried: Mapping[str, str]
    row_id: str = "ids"
    split_by: str | None = None
    source_system: str | None = None

    @property
    def dimensions(self) -> list[Dimension]:
        return list(dict.fromkeys(dim_role.dimension for dim_role in self.roles))

    @property
    def keys(self) -> list[str]:
        return [dim_role.key for dim_role in self.roles]

    @property
    def content(self) -> list[str]:
        """The fact table's columns, excluding the row ID and audit columns."""
        return [*self.keys, *self.carried.values()]


def attach_keys(
    rows: DataFrame,
    roles: Sequence[DimensionRole],
    members: Members,
    how: str = "inner",
    spellings: Members | None = None,
) -> DataFrame:
    """Add each role's surrogate key. An inner join drops unmatched rows; a left join leaves their key null.

    Values must equal a member's label, and nulls never match. Dimensions in `spellings` instead use
    a `coalesce_lookups` table that maps values to keys.

    Small dimensions are joined first, so that fewer and narrower rows are shuffled for the large ones.
    """
    spellings = spellings or {}
    keyed_df = rows
    for dim_role in _sort_roles_by_size(roles, {**members, **spellings}):
        if dim_role.dimension in spellings:
            keyed_df = translate(
                keyed_df,
                dim_role.value,
                spellings[dim_role.dimension],
                dim_role.key,
                how,
            )
        else:
            keyed_df = join_lookup(
                keyed_df,
                _role_lookup(dim_role, members),
                {dim_role.label: dim_role.value},
                how,
            )
    return keyed_df.select(*rows.columns, *[dim_role.key for dim_role in roles])


def attach_keys_or_unknown(
    rows: DataFrame,
    roles: Sequence[DimensionRole],
    members: Members,
    spellings: Members | None = None,
) -> DataFrame:
    """Add each role's surrogate key, keeping unmatched rows and assigning them `UNKNOWN_KEY`."""
    keyed_df = attach_keys(rows, roles, members, "left", spellings)
    return keyed_df.fillna(UNKNOWN_KEY, [dim_role.key for dim_role in roles])


def strict_fact(
    rows: DataFrame,
    star: StarSchema,
    members: Members,
    spellings: Members | None = None,
) -> DataFrame:
    """Build a fact table from the rows that match a member in every dimension."""
    return build_fact_with_row_ids(
        attach_keys(rows, star.roles, members, "inner", spellings), star
    )


def build_fact_with_unknowns(
    rows: DataFrame,
    star: StarSchema,
    members: Members,
    spellings: Members | None = None,
) -> DataFrame:
    """Build a fact table from all rows, using `UNKNOWN_KEY` where no member matches."""
    return build_fact_with_row_ids(
        attach_keys_or_unknown(rows, star.roles, members, spellings), star
    )


def build_bridge_table(
    rows: DataFrame,
    row_id_col: str,
    items: Column,
    dimension: Dimension,
    members: Members,
) -> DataFrame:
    """Return one (row ID, key) pair for each distinct label in a row's `items` array that matches a member."""
    item_role = role(dimension, "_item")
    exploded_df = rows.select(
        row_id_col, F.explode(F.array_distinct(items)).alias(item_role.column)
    )
    return attach_keys(exploded_df, [item_role], members).select(
        row_id_col, item_role.key
    )


def with_labels(
    fact: DataFrame, roles: Sequence[DimensionRole], members: Members
) -> DataFrame:
    """Add the label for each role's key, or null for the unknown member.

    Large dimensions are joined first, so that rows are shuffled before labels make them wider.
    """
    labelled_df = fact
    for dim_role in reversed(_sort_roles_by_size(roles, members)):
        labelled_df = join_lookup(
            labelled_df, _role_lookup(dim_role, members), [dim_role.key], "left"
        )
    return labelled_df.select(*fact.columns, *[dim_role.label for dim_role in roles])


def select_fact_columns(keyed_df: DataFrame, star: StarSchema) -> DataFrame:
    """Select the key and pass-through columns, renamed to match `star.content`."""
    return keyed_df.select(*star.keys, *star.carried).toDF(*star.content)


def build_fact_with_row_ids(keyed_df: DataFrame, star: StarSchema) -> DataFrame:
    """Select the fact columns and prepend a gap-free row ID."""
    return number_rows(
        select_fact_columns(keyed_df, star),
        star.row_id,
        within=[star.split_by] if star.split_by else [],
    )


def _sort_roles_by_size(
    roles: Sequence[DimensionRole], members: Members
) -> list[DimensionRole]:
    return sorted(
        roles, key=lambda dim_role: estimate_size_bytes(members[dim_role.dimension])
    )


def _role_lookup(dim_role: DimensionRole, members: Members) -> DataFrame:
    dimension = dim_role.dimension
    lookup_df = without_unknown_member(members[dimension], dimension).select(
        dimension.key, dimension.label
    )
    return lookup_df.toDF(dim_role.key, dim_role.label)
