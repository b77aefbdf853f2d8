"""Conviction star schemas: by country, across all territories, and by region and offender age."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.operators.dimensions import (
    NOT_NULL,
    Dimension,
    DimensionSource,
    list_members,
    only,
    without,
)
from starloom.operators.facts import StarSchema, role
from starloom.operators.integrity import require_no_violations
from starloom.operators.joins import semi_join
from starloom.operators.reconciliation import reconcile_counts
from starloom.plans.stars import (
    MERGED_SEXES,
    MERGED_YEARS,
    load_strict_star,
    replace_dimensions,
)
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    ABROAD,
    AREA,
    AREAS,
    CONVICTED_OFFENCE,
    ITALY,
    OFFENDER_AGE,
    REGION,
    SEX,
    TERRITORY,
    TOTAL,
    VALUE,
    YEAR,
)
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import LoadTransaction, Warehouse

CONVICTION_COUNT = "numero_condanne"

# Fixed surrogate keys for the country dimension.
COUNTRY_SEED = [(1, ITALY), (2, ABROAD)]

_LAYER = "transformation/convictions"
COUNTRIES = Dimension(f"{_LAYER}/dim_nazione", "ids_nazione", "nazione", TERRITORY)
OFFENCES = Dimension(
    f"{_LAYER}/dim_tipo_reato", "ids_reato", CONVICTED_OFFENCE, source_system="Landing"
)
YEARS = Dimension(
    f"{_LAYER}/dim_anno",
    "ids_anno",
    "anno",
    YEAR,
    source_system="Landing",
    merges_into=MERGED_YEARS,
)
SEXES = Dimension(
    f"{_LAYER}/dim_sesso",
    "ids_sesso",
    SEX,
    members=without(TOTAL),
    source_system="ETL",
    merges_into=MERGED_SEXES,
)
MACRO_AREAS = Dimension(
    f"{_LAYER}/dim_area",
    "ids_area",
    AREA,
    TERRITORY,
    only(*AREAS),
    source_system="Landing",
)
OFFENDER_AGES = Dimension(
    f"{_LAYER}/dim_eta_condannato",
    "ids_eta_c",
    OFFENDER_AGE,
    members=without(TOTAL),
    source_system="ETL",
)

BY_COUNTRY = StarSchema(
    "warehouse/convictions/fact_condanne_reati_violenti",
    [role(COUNTRIES), role(OFFENCES), role(SEXES), role(YEARS)],
    {VALUE: CONVICTION_COUNT},
)
ALL_TERRITORIES = StarSchema(
    "warehouse/convictions/fact_condanne_reati",
    [role(OFFENCES), role(SEXES), role(YEARS)],
    {VALUE: CONVICTION_COUNT},
)

# Convictions by age come from a separate extract with different offences, so their star schema has its own keys.
_AGE_LAYER = "transformation/convictions_by_age"
_AGE_REGIONS = Dimension(f"{_AGE_LAYER}/dim_regioni", "ids_regione", REGION, TERRITORY)
_AGE_LABELS = [
    Dimension(
        f"{_AGE_LAYER}/dim_tipo_reato", "ids_reato", CONVICTED_OFFENCE, members=NOT_NULL
    ),
    OFFENDER_AGES,
    Dimension(f"{_AGE_LAYER}/dim_sesso", "ids_sesso", SEX, members=without(TOTAL)),
    Dimension(f"{_AGE_LAYER}/dim_anno", "ids_anno", "anno", YEAR, NOT_NULL),
]
BY_AGE_AND_REGION = StarSchema(
    "warehouse/convictions_by_age/fact_condanne",
    [role(dimension) for dimension in (_AGE_REGIONS, *_AGE_LABELS)],
    {CONVICTION_COUNT: CONVICTION_COUNT},
)


def dimension_sources(landing: Landing) -> list[DimensionSource]:
    """List the dimension sources. Helpline call years are included so both subjects can share a time dimension."""
    return [
        (landing.convictions, [OFFENCES, SEXES, YEARS]),
        (landing.calls, [YEARS, MACRO_AREAS]),
    ]


def country_members(spark: SparkSession) -> DataFrame:
    return create_seed_table(
        spark, COUNTRY_SEED, f"{COUNTRIES.key} int, {COUNTRIES.label} string"
    )


def is_detail() -> Column:
    """Match conviction rows with a non-null offence, year and sex, excluding totals across sexes."""
    return all_not_null(CONVICTED_OFFENCE, YEAR) & (F.col(SEX) != TOTAL)


def is_country() -> Column:
    return F.col(TERRITORY).isin(ITALY, ABROAD)


def load_convictions(load: LoadTransaction, landing: Landing) -> DataFrame:
    """Load the country-level star schema, reconcile its row count with the source and return the fact table."""
    load.create_if_absent(COUNTRIES.table, country_members(load.spark))
    detail_rows = landing.convictions.filter(is_country() & is_detail())
    fact = load_strict_star(load, BY_COUNTRY, detail_rows, *dimension_sources(landing))
    _require_all_loaded(load, BY_COUNTRY, detail_rows, fact)
    return fact


def mart_convictions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema of convictions by country, offence, sex and year."""
    with Warehouse(spark, warehouse_dir).load() as load:
        return load_convictions(load, Landing(spark, source_dir))


def mart_convictions_all_territories(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the conviction fact table that has no territory key and so includes every territorial level."""
    landing = Landing(spark, source_dir)
    detail_rows = landing.convictions.filter(is_detail())
    sources = [
        (landing.convictions, [OFFENCES, SEXES, YEARS]),
        (landing.calls, [YEARS]),
    ]
    with Warehouse(spark, warehouse_dir).load() as load:
        fact = load_strict_star(load, ALL_TERRITORIES, detail_rows, *sources)
        _require_all_loaded(load, ALL_TERRITORIES, detail_rows, fact)
        return fact


def mart_convictions_by_age_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema of convictions by region, offence, offender age, sex and year, excluding totals."""
    landing = Landing(spark, source_dir)
    convictions = landing.convictions_by_age
    regional = semi_join(convictions, TERRITORY, landing.territories, REGION)
    sources = [(regional, [_AGE_REGIONS]), (convictions, _AGE_LABELS)]
    with Warehouse(spark, warehouse_dir).load() as load:
        return load_strict_star(load, BY_AGE_AND_REGION, convictions, *sources)


def conviction_dimensions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the five conviction dimensions that have audit columns and list their members."""
    landing = Landing(spark, source_dir)
    dimensions = {
        "tipo_reato": OFFENCES,
        "anno": YEARS,
        "area": MACRO_AREAS,
        "sesso": SEXES,
        "eta_condannato": OFFENDER_AGES,
    }
    sources = [
        *dimension_sources(landing),
        (landing.convictions_by_age, [OFFENDER_AGES]),
    ]
    with Warehouse(spark, warehouse_dir).load() as load:
        members = list_members(dimensions, replace_dimensions(load, *sources))
    return members.select(
        "dimension", "member_key", "label", "source_system", "load_timestamp"
    )


def _require_all_loaded(
    load: LoadTransaction, star: StarSchema, expected: DataFrame, fact: DataFrame
) -> None:
    counts = load.replace(f"{star.table}_conteggi", reconcile_counts(expected, fact))
    require_no_violations(
        counts.filter(~F.col("balanced")), f"{star.table} lost or gained rows"
    )
