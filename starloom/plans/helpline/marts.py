"""Star schemas for victim calls and all calls. Other marts share their region, sex and year dimensions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dimensions import Dimension, DimensionSource
from starloom.operators.facts import StarSchema, attach_keys, role
from starloom.operators.integrity import (
    find_key_violations,
    require_no_violations,
    star_foreign_keys,
)
from starloom.operators.joins import semi_join
from starloom.plans.stars import (
    MERGED_SEXES,
    MERGED_YEARS,
    absent,
    get_key_and_label_columns,
    load_strict_star,
    read_star,
    replace_dimensions,
    read_dimension_members,
)
from starloom.sources.landing import Landing
from starloom.sources.layout import AREA, REASON, REGION, SEX, TERRITORY, VALUE, YEAR
from starloom.sources.warehouse import LoadTransaction, Warehouse

log = logging.getLogger(__name__)

CALL_COUNT = "numero_chiamate"

_LAYER = "transformation/helpline"
TERRITORIES = Dimension(f"{_LAYER}/dim_territorio", "ids_territorio", TERRITORY)
SEXES = Dimension(f"{_LAYER}/dim_sesso", "ids_sesso", SEX, merges_into=MERGED_SEXES)
REASONS = Dimension(f"{_LAYER}/dim_motivi_chiamata", "ids_motivi_chiamata", REASON)
YEARS = Dimension(f"{_LAYER}/dim_anno", "ids_anno", YEAR, merges_into=MERGED_YEARS)
REGIONS = Dimension(f"{_LAYER}/dim_regioni", "ids_regione", REGION, TERRITORY)
PROVINCE_REGIONS_TABLE = f"{_LAYER}/dim_provincia_regione"
UNMATCHED_PROVINCES_TABLE = f"{_LAYER}/et_provincia_regione"

VICTIMS_STAR = StarSchema(
    "warehouse/helpline/fact_vittime",
    [role(TERRITORIES), role(SEXES), role(REASONS), role(YEARS)],
    {VALUE: CALL_COUNT},
)
CALLS_STAR = StarSchema(
    "warehouse/helpline/fact_chiamate",
    [role(REGIONS), role(SEXES), role(REASONS), role(YEARS)],
    {VALUE: CALL_COUNT},
    source_system="landing",
)


def build_region_feed(landing: Landing) -> DimensionSource:
    """Build the region dimension source from calls whose territory exactly matches a known region."""
    return semi_join(landing.calls, TERRITORY, landing.territories, REGION), [REGIONS]


def load_victims(load: LoadTransaction, landing: Landing) -> DataFrame:
    """Load the victims star schema, including totals and all territory levels, and return the fact table."""
    return load_strict_star(
        load, VICTIMS_STAR, landing.victims, (landing.victims, VICTIMS_STAR.dimensions)
    )


def load_calls(load: LoadTransaction, landing: Landing) -> DataFrame:
    """Load the regional calls fact table, reusing the victims dimensions and building any that are missing."""
    shared_feed = (landing.victims, absent(load, [SEXES, REASONS, YEARS]))
    return load_strict_star(
        load, CALLS_STAR, landing.calls, build_region_feed(landing), shared_feed
    )


def load_province_regions(load: LoadTransaction, landing: Landing) -> DataFrame:
    """Write the provinces with foreign keys to the existing region dimension.

    The join is on region name, because region keys shift when a region has no calls. Unmatched
    provinces keep a null key and are also written to an error table.
    """
    roles = [role(REGIONS, REGION)]
    members = read_dimension_members(load, [REGIONS])
    keyed = attach_keys(landing.territories.drop(AREA), roles, members, "left")
    timestamped = keyed.withColumn(
        "load_timestamp", F.lit(load.loaded_at).cast("timestamp_ntz")
    )
    provinces = load.replace(
        PROVINCE_REGIONS_TABLE, timestamped, built_on=[REGIONS.table]
    )
    require_no_violations(
        find_key_violations(*star_foreign_keys(provinces, roles, members)),
        "a region key is broken",
    )
    if not load.replace(
        UNMATCHED_PROVINCES_TABLE, provinces.filter(F.isnull(REGIONS.key))
    ).isEmpty():
        log.warning(
            "some provinces have no region in the calls; see %s",
            UNMATCHED_PROVINCES_TABLE,
        )
    return provinces


def mart_victims(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema for victim calls by territory, sex, reason and year."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load_victims(load, Landing(spark, source_dir))
    return read_star(warehouse, VICTIMS_STAR).select(
        "ids", *get_key_and_label_columns(VICTIMS_STAR), CALL_COUNT
    )


def mart_calls(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the helpline calls fact table by region, sex, reason and year, with audit columns."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load_calls(load, landing)
    return read_star(warehouse, CALLS_STAR).select(
        "ids",
        *get_key_and_label_columns(CALLS_STAR),
        CALL_COUNT,
        "load_timestamp",
        "source_system",
    )


def territory_seed_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the region dimension and load the provinces with their fixed keys and region foreign keys."""
    landing = Landing(spark, source_dir)
    with Warehouse(spark, warehouse_dir).load() as load:
        load.drop(PROVINCE_REGIONS_TABLE)
        replace_dimensions(load, build_region_feed(landing))
        return load_province_regions(load, landing)
