"""Clean free-text places to build the province dimension and an error table of uncorrected values."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.cleaning import (
    build_correction_lookup,
    apply_value_corrections,
    build_error_table,
    validate_values,
)
from starloom.operators.dimensions import (
    Dimension,
    Members,
    build_dimensions,
    without_unknown_member,
)
from starloom.operators.facts import attach_keys, role
from starloom.operators.integrity import find_duplicate_keys
from starloom.operators.joins import coalesce_lookups, join_lookup, translate
from starloom.plans.helpline.marts import REGIONS, build_region_feed
from starloom.plans.stars import (
    replace_dimensions,
    store_dimensions,
    read_dimension_members,
)
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import CORRECTIONS, PLACE_COLUMNS, PROVINCE, REGION
from starloom.sources.warehouse import LoadTransaction, TableReader, Warehouse

log = logging.getLogger(__name__)

# Consumers of the error table and the dimension expect this wording.
ERROR_MESSAGE = 'Valore provincia "%s" non valido'
UNKNOWN_PROVINCE = "Provincia sconosciuta"

_LAYER = "transformation/questionnaire"
PROVINCES = Dimension(
    f"{_LAYER}/dim_provincia", "ids_provincia", PROVINCE, placeholder=UNKNOWN_PROVINCE
)
VALIDATED_PLACES_TABLE = f"{_LAYER}/tt_provincia_validata"
ERRORS_TABLE = f"{_LAYER}/et_dim_provincia"
REGION_LINK_TABLE = f"{_LAYER}/dim_provincia_regione"
DUPLICATE_CORRECTIONS_TABLE = f"{_LAYER}/et_correzioni_ripetute"
UNAPPLIED_CORRECTIONS_TABLE = f"{_LAYER}/et_correzioni_non_applicate"
MANUAL_CORRECTIONS_TABLE = f"manual/questionnaire/{CORRECTIONS.name}"


def get_active_corrections(reader: TableReader, landing: Landing) -> DataFrame:
    """Return the manual corrections table if it exists, falling back to the landing corrections."""
    return (
        reader.read(MANUAL_CORRECTIONS_TABLE)
        if reader.has(MANUAL_CORRECTIONS_TABLE)
        else landing.corrections
    )


def add_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Append corrections that are not already in the manual corrections table."""
    with warehouse.load() as load:
        new_corrections = (
            corrections.exceptAll(load.read(MANUAL_CORRECTIONS_TABLE))
            if load.has(MANUAL_CORRECTIONS_TABLE)
            else corrections
        )
        load.append(MANUAL_CORRECTIONS_TABLE, new_corrections)


def report_unapplied_corrections(load: LoadTransaction, landing: Landing) -> None:
    """If the manual corrections table exists, record and warn about landing corrections missing from it."""
    if load.has(MANUAL_CORRECTIONS_TABLE):
        unapplied_df = load.replace(
            UNAPPLIED_CORRECTIONS_TABLE,
            landing.corrections.subtract(load.read(MANUAL_CORRECTIONS_TABLE)),
        )
        if count := unapplied_df.count():
            log.warning(
                "%d landed corrections are not in force; see %s",
                count,
                UNAPPLIED_CORRECTIONS_TABLE,
            )


def validate_places(responses: DataFrame, provinces: DataFrame) -> DataFrame:
    return validate_values(responses, PLACE_COLUMNS, provinces).toDF(PROVINCE, "err")


def get_province_labels(validated_df: DataFrame, corrections: DataFrame) -> DataFrame:
    return apply_value_corrections(validated_df, corrections).toDF(PROVINCE)


def build_province_members(
    validated_df: DataFrame, corrections: DataFrame
) -> dict[Dimension, DataFrame]:
    return build_dimensions(
        (get_province_labels(validated_df, corrections), [PROVINCES])
    )


def place_errors(validated_df: DataFrame, corrections: DataFrame) -> DataFrame:
    return build_error_table(validated_df, corrections, ERROR_MESSAGE).toDF(
        PROVINCE, "messaggio"
    )


def build_place_lookup(members: Members, corrections: DataFrame) -> Members:
    """Map lower-cased places to province keys, materializing the lookup once for the home and workplace roles."""
    provinces = without_unknown_member(members[PROVINCES], PROVINCES).select(
        PROVINCES.key, PROVINCE
    )
    return {PROVINCES: materialize(build_correction_lookup(provinces, corrections))}


def map_provinces_to_regions(landing: Landing) -> DataFrame:
    """Map each official province to its region, joining on code because names can differ between the tables."""
    joined_df = join_lookup(
        landing.provinces, landing.territories, {"sigla_territorio": "sigla"}
    )
    return coalesce_lookups(joined_df.select(PROVINCE, REGION))


def load_places(load: LoadTransaction, landing: Landing) -> Members:
    """Write the validated places, province dimension and error tables, and return the dimension members."""
    corrections = get_active_corrections(load, landing)
    validated_df = load.replace(
        VALIDATED_PLACES_TABLE, validate_places(landing.responses, landing.provinces)
    )
    members, *_ = run_in_parallel(
        load.spark,
        lambda: store_dimensions(
            load, build_province_members(validated_df, corrections)
        ),
        lambda: load.replace(ERRORS_TABLE, place_errors(validated_df, corrections)),
        lambda: _report_duplicate_corrections(load, corrections),
        lambda: report_unapplied_corrections(load, landing),
    )
    return members


def link_regions(load: LoadTransaction, landing: Landing) -> DataFrame:
    """Write the link table mapping each stored province member to its region name and key."""
    members = read_dimension_members(load, [PROVINCES, REGIONS])
    province_regions = translate(
        members[PROVINCES], PROVINCE, map_provinces_to_regions(landing), REGION
    )
    link_df = attach_keys(province_regions, [role(REGIONS, REGION)], members, "left")
    return load.replace(
        REGION_LINK_TABLE, link_df, built_on=[PROVINCES.table, REGIONS.table]
    )


def run_place_validation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match free-text places to official provinces by name, then by code, and flag unmatched values."""
    landing = Landing(spark, source_dir)
    with Warehouse(spark, warehouse_dir).load() as load:
        return load.replace(
            VALIDATED_PLACES_TABLE,
            validate_places(landing.responses, landing.provinces),
        )


def place_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the province dimension from valid free-text places and the corrections for invalid ones."""
    landing = Landing(spark, source_dir)
    validated_df = validate_places(landing.responses, landing.provinces)
    with Warehouse(spark, warehouse_dir).load() as load:
        return store_dimensions(
            load,
            build_province_members(validated_df, get_active_corrections(load, landing)),
        )[PROVINCES]


def place_error_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write invalid places with a missing or unresolved correction to the error table for manual review."""
    landing = Landing(spark, source_dir)
    validated_df = validate_places(landing.responses, landing.provinces)
    with Warehouse(spark, warehouse_dir).load() as load:
        return load.replace(
            ERRORS_TABLE,
            place_errors(validated_df, get_active_corrections(load, landing)),
        )


def place_region_link(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Link provinces to the shared region dimension so questionnaire facts can be joined to the statistics.

    Members that are not official provinces have a null region, and regions without calls have a null key.
    """
    landing = Landing(spark, source_dir)
    validated_df = validate_places(landing.responses, landing.provinces)
    with Warehouse(spark, warehouse_dir).load() as load:
        labels = get_province_labels(
            validated_df, get_active_corrections(load, landing)
        )
        replace_dimensions(load, (labels, [PROVINCES]), build_region_feed(landing))
        return link_regions(load, landing)


def _report_duplicate_corrections(
    load: LoadTransaction, corrections: DataFrame
) -> None:
    """Report duplicate corrections as possible errors. They cannot fan out facts, as the minimum target is used."""
    original_values = corrections.select(F.lower("originale").alias("originale"))
    if not load.replace(
        DUPLICATE_CORRECTIONS_TABLE, find_duplicate_keys(original_values, ["originale"])
    ).isEmpty():
        log.warning(
            "some places are corrected more than once; see %s",
            DUPLICATE_CORRECTIONS_TABLE,
        )
