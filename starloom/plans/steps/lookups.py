"""Steps that show which rows each type of lookup keeps or drops, and preview the resulting fact tables."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import fold_upper
from starloom.functions.times import audit_columns
from starloom.operators.cleaning import expand_codes
from starloom.operators.dimensions import build_dimensions
from starloom.operators.facts import (
    attach_keys,
    attach_keys_or_unknown,
    build_fact_with_unknowns,
    role,
    strict_fact,
)
from starloom.operators.hierarchy import build_level_lookup, resolve_hierarchy
from starloom.operators.joins import join_lookup, translate
from starloom.plans.crime.geography import build_region_lookups
from starloom.plans.helpline.marts import CALLS_STAR, REASONS, VICTIMS_STAR
from starloom.plans.places.cleaning import (
    build_place_lookup,
    build_province_members,
    validate_places,
)
from starloom.plans.questionnaire.star import ROLES
from starloom.runtime.scratch import materialize_all
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    HOME,
    PLACE_COLUMNS,
    REASON,
    REGION,
    RESPONSE_ID,
    TENURE,
    TERRITORY,
    VALUE,
)


def look_up_call_reason_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up call reason keys in the dimension built from the victims extract, dropping unmatched calls."""
    landing = Landing(spark, source_dir)
    return attach_keys(
        landing.calls, [role(REASONS)], build_dimensions((landing.victims, [REASONS]))
    )


def find_calls_with_unknown_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find calls whose reason is null or missing from the victims extract."""
    landing = Landing(spark, source_dir)
    return join_lookup(
        landing.calls, landing.victims.select(REASON).distinct(), [REASON], "left_anti"
    )


def find_calls_matching_victims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find call rows that match a victims row on every column, using null-safe equality for the count."""
    landing = Landing(spark, source_dir)
    victims = landing.victims.distinct()
    return join_lookup(
        landing.calls, victims, victims.columns, "left_semi", null_safe=[VALUE]
    )


def look_up_tenure_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each response's tenure key by raw value; blank and whitespace-padded answers get the placeholder key."""
    responses = Landing(spark, source_dir).responses
    tenure_role = ROLES[TENURE]
    members = build_dimensions((responses, [tenure_role.dimension]))
    return attach_keys_or_unknown(
        responses.select(RESPONSE_ID, TENURE), [tenure_role], members
    )


def look_up_home_province_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the home values and look up their province keys, directly or through a correction."""
    return _look_up_province_keys(Landing(spark, source_dir), (HOME,))


def look_up_home_and_workplace_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the home and workplace values and look up both keys in the shared province dimension."""
    return _look_up_province_keys(Landing(spark, source_dir), PLACE_COLUMNS)


def join_reports_to_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join crime reports to provinces to add the province key, ignoring case and surrounding spaces."""
    landing = Landing(spark, source_dir)
    province_lookup = build_level_lookup(
        landing.territories.select(TERRITORY, "ids_provincia")
    )
    return translate(
        landing.crime_reports,
        fold_upper(TERRITORY),
        province_lookup,
        "ids_provincia",
        "inner",
    )


def join_reports_to_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return province- and region-level crime reports with their region and matched hierarchy level."""
    landing = Landing(spark, source_dir)
    region_lookups = build_region_lookups(landing.territories)
    return resolve_hierarchy(
        landing.crime_reports, TERRITORY, region_lookups, "geo_level", REGION
    )


def sum_reports_by_region_and_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum crime reports by region and hierarchy level to show the double counting in a sum across both levels."""
    reports = join_reports_to_regions(spark, source_dir)
    return reports.groupBy(REGION, "geo_level").agg(
        F.count("*").alias("n_rows"), F.sum(VALUE).alias("total")
    )


def victim_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the victims fact table, which drops rows with any null dimension label."""
    victims = Landing(spark, source_dir).victims
    return strict_fact(
        victims,
        VICTIMS_STAR,
        materialize_all(build_dimensions((victims, VICTIMS_STAR.dimensions))),
    )


def lenient_call_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a fact table of all calls against the victims dimensions, using key -1 for unmatched labels."""
    landing = Landing(spark, source_dir)
    star = replace(CALLS_STAR, roles=VICTIMS_STAR.roles)
    return build_fact_with_unknowns(
        landing.calls,
        star,
        materialize_all(build_dimensions((landing.victims, star.dimensions))),
    )


def add_call_audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add audit columns to the calls, using the current time as the load timestamp."""
    return Landing(spark, source_dir).calls.withColumns(
        audit_columns(CALLS_STAR.source_system, datetime.now(UTC))
    )


def _look_up_province_keys(
    landing: Landing, place_columns: tuple[str, ...]
) -> DataFrame:
    members = build_province_members(
        validate_places(landing.responses, landing.provinces), landing.corrections
    )
    place_lookup = build_place_lookup(members, landing.corrections)
    staged = expand_codes(
        landing.responses.select(RESPONSE_ID, *place_columns),
        place_columns,
        landing.provinces,
    )
    return attach_keys_or_unknown(
        staged, [ROLES[column] for column in place_columns], members, place_lookup
    )
