"""Merge the statistical marts' separate year and sex dimensions so their fact tables can join on shared keys."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import fold_upper
from starloom.operators.dimensions import Dimension, Members, build_dimensions
from starloom.operators.facts import StarSchema, role, with_labels
from starloom.operators.joins import join_lookup
from starloom.operators.stacking import stack_tables
from starloom.plans.convictions.marts import ALL_TERRITORIES
from starloom.plans.overview.refresh import MARTS, load_missing_marts
from starloom.plans.stars import (
    MERGED_SEXES,
    MERGED_YEARS,
    resolve_fact_dimension,
    resolve_fact_members,
    require_referential_integrity,
    read_dimension_members,
)
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize_all
from starloom.sources.landing import Landing
from starloom.sources.layout import SEX, YEAR
from starloom.sources.warehouse import LoadTransaction, Warehouse

MERGED_DIMENSIONS = (MERGED_YEARS, MERGED_SEXES)
MERGED_MARTS = [
    mart
    for mart in MARTS
    if any(dimension.merges_into for dimension in mart.star.dimensions)
]

# No dimension uses this key, so unmatched rows fail the integrity check instead of being silently dropped.
_NO_KEY = 0


def merge_dimensions(load: LoadTransaction) -> None:
    """Write the merged dimensions, remap the stored facts to their keys and drop the superseded dimensions.

    Reads only stored tables and does not shuffle facts. Sex labels are trimmed and upper-cased before merging.
    A reloaded mart reverts to its own dimensions until the next merge.
    """
    stars = [
        star
        for star in (*[mart.star for mart in MERGED_MARTS], ALL_TERRITORIES)
        if load.has(star.table)
    ]
    old_members = read_dimension_members(
        load, {dim for star in stars for dim in _get_mergeable_dimensions(load, star)}
    )
    if not (
        superseded_tables := [
            dim.table for dim in old_members if dim not in MERGED_DIMENSIONS
        ]
    ):
        return
    normalized_members = {
        dim: df.select(F.col(dim.key).alias("old_key"), _merged_label(dim))
        for dim, df in old_members.items()
    }
    merged_members = build_dimensions(
        *[(df, [_target(dim)]) for dim, df in normalized_members.items()]
    )
    load.replace_all(
        {merged_dim.table: df for merged_dim, df in merged_members.items()}
    )

    def build_key_mapping(members: DataFrame, merged_dim: Dimension) -> DataFrame:
        matched_df = join_lookup(
            members,
            load.read(merged_dim.table),
            [merged_dim.label],
            null_safe=[merged_dim.label],
        )
        return matched_df.select("old_key", F.col(merged_dim.key).alias("new_key"))

    key_mappings = materialize_all(
        {
            dim: build_key_mapping(df, _target(dim))
            for dim, df in normalized_members.items()
        }
    )
    run_in_parallel(
        load.spark,
        *[partial(_remap_fact_keys, load, star, key_mappings) for star in stars],
    )
    load.drop(*superseded_tables)


def shared_dimension_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the year and sex dimensions of four marts, and aggregate each fact table by its new keys.

    Missing marts are loaded first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_missing_marts(
        warehouse, Landing(spark, source_dir), [mart.star for mart in MERGED_MARTS]
    )
    with warehouse.load() as load:
        merge_dimensions(load)
    totals = {
        mart.name: warehouse.read(mart.star.table)
        .groupBy(MERGED_YEARS.key, MERGED_SEXES.key)
        .agg(F.count("*").alias("fact_rows"), F.sum(mart.measure).alias("fact_total"))
        for mart in MERGED_MARTS
    }
    labelled_totals = with_labels(
        stack_tables(totals, "mart"),
        [*map(role, MERGED_DIMENSIONS)],
        read_dimension_members(warehouse, MERGED_DIMENSIONS),
    )
    return labelled_totals.select(
        "mart", MERGED_YEARS.key, YEAR, MERGED_SEXES.key, SEX, "fact_rows", "fact_total"
    )


def _target(dimension: Dimension) -> Dimension:
    return dimension.merges_into or dimension


def _get_mergeable_dimensions(
    load: LoadTransaction, star: StarSchema
) -> list[Dimension]:
    """Return the year and sex dimensions that the stored fact table currently references."""
    return [
        resolve_fact_dimension(load, star.table, dim)
        for dim in star.dimensions
        if dim.merges_into
    ]


def _merged_label(dimension: Dimension) -> Column:
    label = (
        fold_upper(dimension.label)
        if _target(dimension) == MERGED_SEXES
        else F.col(dimension.label)
    )
    return label.alias(_target(dimension).label)


def _remap_fact_keys(load: LoadTransaction, star: StarSchema, moves: Members) -> None:
    """Rewrite a fact table using the old-to-new key mappings in `moves`, then validate all its foreign keys."""
    fact_df = remapped_df = load.read(star.table)
    for dimension in _get_mergeable_dimensions(load, star):
        remapped_df = join_lookup(
            remapped_df, moves[dimension], {"old_key": dimension.key}, "left"
        )
        remapped_df = remapped_df.withColumn(
            dimension.key, F.coalesce("new_key", F.lit(_NO_KEY))
        ).select(fact_df.columns)
    stored_df = load.replace(
        star.table,
        remapped_df,
        [_target(dimension).table for dimension in star.dimensions],
    )
    require_referential_integrity(
        stored_df, star, resolve_fact_members(load, star.table, star.dimensions)
    )
