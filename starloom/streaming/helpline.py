"""Incremental loads for the helpline star schemas."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dimensions import (
    NOT_NULL,
    Dimension,
    DimensionSource,
    list_members,
    find_new_members,
)
from starloom.operators.facts import StarSchema, role, strict_fact
from starloom.operators.stacking import unpivot_columns
from starloom.plans.helpline import marts
from starloom.plans.helpline.marts import CALL_COUNT
from starloom.plans.stars import add_audit_columns, read_star, read_dimension_members
from starloom.runtime.parallel import run_in_parallel
from starloom.sources import layout
from starloom.sources.landing import Landing
from starloom.sources.layout import REASON, REGION, SEX, TERRITORY, YEAR
from starloom.sources.warehouse import LoadTransaction, Warehouse
from starloom.streaming.runner import DEFAULT_BATCH_BYTES, load_stream


def _make_streaming_star(star: StarSchema, layer: str) -> StarSchema:
    """Copy a batch star schema definition into `layer`.

    Its surrogate keys must stay stable, so it can't share the dimensions that batch loads rebuild.
    """

    def with_layer(table: str) -> str:
        return f"{layer}/{table.rpartition('/')[2]}"

    dimensions = [
        replace(dimension, table=with_layer(dimension.table), members=NOT_NULL)
        for dimension in star.dimensions
    ]
    return replace(
        star,
        table=with_layer(star.table),
        roles=[role(dimension) for dimension in dimensions],
    )


LIVE_VICTIMS = _make_streaming_star(marts.VICTIMS_STAR, "live/victims")
LIVE_CALLS = _make_streaming_star(marts.CALLS_STAR, "live/calls")


def append_dimension_members(load: LoadTransaction, *sources: DimensionSource) -> None:
    """Append new members from the sources to their dimensions, assigning the next surrogate keys."""
    dimensions: list[Dimension] = [
        dimension for _, target_dimensions in sources for dimension in target_dimensions
    ]
    existing_members = read_dimension_members(
        load, [dimension for dimension in dimensions if load.has(dimension.table)]
    )
    new_members = find_new_members(existing_members, *sources)
    run_in_parallel(
        load.spark,
        *[
            partial(load.append, dimension.table, df)
            for dimension, df in new_members.items()
        ],
    )


def append_facts(load: LoadTransaction, star: StarSchema, df: DataFrame) -> None:
    """Append the rows that match every dimension. Ids continue from a saved row count to avoid a fact table scan."""
    row_count_key = f"{star.table}/rows"
    previous_count = load.note(row_count_key, 0)
    fact_df = strict_fact(df, star, read_dimension_members(load, star.dimensions))
    renumbered_df = fact_df.withColumn(star.row_id, F.col(star.row_id) + previous_count)
    load.notes[row_count_key] = (
        previous_count
        + load.append(
            star.table, add_audit_columns(load, renumbered_df, star.source_system)
        ).count()
    )


def stream_calls_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Append new helpline records to the regional calls fact table, exactly once and with sequential ids."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    region_dimension, *shared_dimensions = LIVE_CALLS.dimensions
    regions_df = landing.territories.select(F.col(REGION).alias(TERRITORY))
    with warehouse.load() as load:
        append_dimension_members(
            load, (regions_df, [region_dimension]), (landing.victims, shared_dimensions)
        )
    calls_df = landing.stream(layout.CALLS, batch_bytes)
    load_stream(
        warehouse,
        "calls_fact",
        calls_df,
        lambda load, batch_df: append_facts(load, LIVE_CALLS, batch_df),
    )
    return read_star(warehouse, LIVE_CALLS).select(
        "ids", REGION, SEX, REASON, YEAR, CALL_COUNT, "source_system"
    )


def stream_victims_star(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Incrementally load the victims star schema with stable keys, and return fact row and call counts per member."""
    warehouse = Warehouse(spark, warehouse_dir)

    def write_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        append_dimension_members(load, (batch_df, LIVE_VICTIMS.dimensions))
        append_facts(load, LIVE_VICTIMS, batch_df)

    load_stream(
        warehouse,
        "victims_star",
        Landing(spark, source_dir).stream(layout.VICTIMS, batch_bytes),
        write_batch,
    )
    dimensions = {dimension.label: dimension for dimension in LIVE_VICTIMS.dimensions}
    key_columns = {name: dimension.key for name, dimension in dimensions.items()}
    usage_df = (
        unpivot_columns(
            warehouse.read(LIVE_VICTIMS.table),
            key_columns,
            "dimension",
            "member_key",
            keep=[CALL_COUNT],
        )
        .groupBy("dimension", "member_key")
        .agg(F.count("*").alias("fact_rows"), F.sum(CALL_COUNT).alias(CALL_COUNT))
    )
    members_df = list_members(
        dimensions, read_dimension_members(warehouse, dimensions.values())
    )
    return members_df.join(usage_df, ["dimension", "member_key"], "left").select(
        "dimension",
        "label",
        "member_key",
        F.zeroifnull("fact_rows").alias("fact_rows"),
        CALL_COUNT,
    )
