"""Helpers shared by all marts for writing and reading star schemas in the warehouse."""

import logging
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.times import audit_columns
from starloom.operators.dimensions import (
    Dimension,
    DimensionSource,
    Members,
    build_dimensions,
)
from starloom.operators.facts import StarSchema, strict_fact, with_labels
from starloom.operators.integrity import (
    find_key_violations,
    require_no_violations,
    star_foreign_keys,
)
from starloom.operators.reconciliation import find_missing_rows
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.layout import SEX, YEAR
from starloom.sources.warehouse import LoadTransaction, TableReader

log = logging.getLogger(__name__)

MERGED_YEARS = Dimension("transformation/shared/dim_anno", "ids_anno", YEAR)
MERGED_SEXES = Dimension("transformation/shared/dim_sesso", "ids_sesso", SEX)


def store_dimensions(
    load: LoadTransaction, members: Members
) -> dict[Dimension, DataFrame]:
    """Overwrite the dimension tables in parallel and return the stored DataFrames."""
    writes = [
        partial(_store_dimension, load, dimension, df)
        for dimension, df in members.items()
    ]
    return dict(zip(members, run_in_parallel(load.spark, *writes)))


def replace_dimensions(
    load: LoadTransaction, *sources: DimensionSource
) -> dict[Dimension, DataFrame]:
    """Build and store dimensions from their source tables. Sources with no dimensions are not read."""
    active_sources = [(df, dimensions) for df, dimensions in sources if dimensions]
    return (
        store_dimensions(load, build_dimensions(*active_sources))
        if active_sources
        else {}
    )


def absent(tables: TableReader, dimensions: Iterable[Dimension]) -> list[Dimension]:
    return [dimension for dimension in dimensions if not tables.has(dimension.table)]


def read_dimension_members(
    tables: TableReader, dimensions: Iterable[Dimension]
) -> dict[Dimension, DataFrame]:
    return {dimension: tables.read(dimension.table) for dimension in dimensions}


def resolve_fact_dimension(
    tables: TableReader, fact: str, dimension: Dimension
) -> Dimension:
    """Return the dimension that a stored fact table references: either `dimension` or its merge target."""
    merge_target = dimension.merges_into
    return (
        merge_target
        if merge_target and fact in tables.built_on(merge_target.table)
        else dimension
    )


def resolve_fact_members(
    tables: TableReader, fact: str, dimensions: Iterable[Dimension]
) -> dict[Dimension, DataFrame]:
    """Read the members that a stored fact table references, keyed by original dimension and using its label column."""
    resolved = {
        original: resolve_fact_dimension(tables, fact, original)
        for original in dimensions
    }
    return {
        original: tables.read(target.table).withColumnRenamed(
            target.label, original.label
        )
        for original, target in resolved.items()
    }


def store_fact(
    load: LoadTransaction, star: StarSchema, fact: DataFrame, members: Members
) -> DataFrame:
    """Overwrite a fact table. The load fails unless every foreign key matches exactly one dimension member."""
    dependencies = [dimension.table for dimension in star.dimensions]
    stored = load.replace(
        star.table, add_audit_columns(load, fact, star.source_system), dependencies
    )
    require_referential_integrity(stored, star, members)
    return stored


def load_strict_star(
    load: LoadTransaction, star: StarSchema, rows: DataFrame, *sources: DimensionSource
) -> DataFrame:
    """Overwrite the dimensions in `sources`, then the fact table, dropping rows that fail any dimension lookup."""
    load.drop(star.table)
    replace_dimensions(load, *sources)
    members = read_dimension_members(load, star.dimensions)
    return store_fact(load, star, strict_fact(rows, star, members), members)


def require_referential_integrity(
    fact: DataFrame, star: StarSchema, members: Members
) -> None:
    violations = find_key_violations(*star_foreign_keys(fact, star.roles, members))
    require_no_violations(violations, f"keys of {star.table} have no member or several")


def read_star(
    tables: TableReader, star: StarSchema, only: Collection[str] | None = None
) -> DataFrame:
    """Read a fact table joined to its dimension labels. Pass `only` to select labels and skip the other joins."""
    roles = [role for role in star.roles if only is None or role.label in only]
    members = resolve_fact_members(
        tables, star.table, {role.dimension for role in roles}
    )
    return with_labels(tables.read(star.table), roles, members)


def get_totals_metadata_path(star: StarSchema) -> str:
    """Return the path where a load may record control totals: source row count, fact row count and measure sum."""
    return f"{star.table}/totals"


def get_key_and_label_columns(star: StarSchema) -> list[str]:
    return [column for role in star.roles for column in (role.key, role.label)]


def add_audit_columns(
    load: LoadTransaction, rows: DataFrame, source_system: str | None
) -> DataFrame:
    return (
        rows.withColumns(audit_columns(source_system, load.loaded_at))
        if source_system
        else rows
    )


def _store_dimension(
    load: LoadTransaction, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Overwrite a dimension, dropping its dependent fact tables if an existing key-to-label mapping changes."""
    dependent_facts = load.built_on(dimension.table)
    previous = load.read(dimension.table) if dependent_facts else None
    stored = load.replace(
        dimension.table, add_audit_columns(load, members, dimension.source_system)
    )
    if (
        dependent_facts
        and not find_missing_rows(
            previous, stored, [dimension.key, dimension.label]
        ).isEmpty()
    ):
        log.warning(
            "the keys of %s changed, so %s must be loaded again",
            dimension.table,
            ", ".join(dependent_facts),
        )
        load.drop(*dependent_facts)
    return stored
