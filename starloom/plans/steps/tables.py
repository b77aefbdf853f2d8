"""Steps for individual table writes: overwrite, create if absent, append, seed and reset a layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dimensions import build_dimension, list_members
from starloom.plans.convictions.marts import (
    CONVICTION_COUNT,
    COUNTRIES,
    country_members,
)
from starloom.plans.helpline.marts import REASONS, REGIONS, build_region_feed
from starloom.plans.opinions import marts as opinions
from starloom.plans.stars import replace_dimensions
from starloom.sources.landing import Landing
from starloom.sources.layout import TERRITORY, VALUE
from starloom.sources.warehouse import Warehouse

CUMULATIVE_CONVICTIONS_TABLE = "history/convictions/condanne_cumulative"


def replace_regions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the shared region dimension with the regions in the current calls extract."""
    landing = Landing(spark, source_dir)
    with Warehouse(spark, warehouse_dir).load() as load:
        return replace_dimensions(load, build_region_feed(landing))[REGIONS]


def create_call_reasons(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the shared call reason dimension if it is absent; an existing table keeps its members and keys."""
    with Warehouse(spark, warehouse_dir).load() as load:
        return load.create_if_absent(
            REASONS.table, build_dimension(REASONS, Landing(spark, source_dir).victims)
        )


def append_convictions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append both conviction extracts to one table by column name; age is null for the extract that lacks it."""
    landing = Landing(spark, source_dir)
    with Warehouse(spark, warehouse_dir).load() as load:
        load.append(CUMULATIVE_CONVICTIONS_TABLE, landing.convictions_by_age)
        load.append(
            CUMULATIVE_CONVICTIONS_TABLE,
            landing.convictions.withColumnRenamed(VALUE, CONVICTION_COUNT),
        )
        return load.read(CUMULATIVE_CONVICTIONS_TABLE)


def seed_countries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed the country dimension with fixed keys and count the conviction rows for each member."""
    with Warehouse(spark, warehouse_dir).load() as load:
        countries = load.create_if_absent(COUNTRIES.table, country_members(spark))
    counts = (
        Landing(spark, source_dir)
        .convictions.groupBy(F.col(TERRITORY).alias(COUNTRIES.label))
        .count()
    )
    countries_with_counts = countries.join(counts, COUNTRIES.label, "left")
    return countries_with_counts.select(
        *countries.columns, F.zeroifnull("count").alias("n_rows")
    )


def reset_opinion_layer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clear the opinion layer, rebuild only its four dimensions and return their members."""
    anchor_extract = opinions.filter_anchor_extract(Landing(spark, source_dir).opinions)
    with Warehouse(spark, warehouse_dir).load() as load:
        load.empty(opinions.LAYER)
        members = replace_dimensions(
            load, (anchor_extract, opinions.OPINIONS_STAR.dimensions)
        )
    return list_members({dimension.label: dimension for dimension in members}, members)
