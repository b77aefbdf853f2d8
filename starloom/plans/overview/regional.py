"""Compare per capita helpline calls with public opinion and reported violence by region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.answers import parse_yes_no
from starloom.functions.statistics import zero_if_tiny
from starloom.operators.facts import role, with_labels
from starloom.operators.joins import join_lookup, semi_join
from starloom.plans.helpline.marts import (
    CALL_COUNT,
    CALLS_STAR,
    REASONS,
    REGIONS,
    SEXES,
    YEARS,
)
from starloom.plans.helpline.reports import get_current_calls
from starloom.plans.opinions.reports import OPINION_KEY, filter_published_shares
from starloom.plans.overview.refresh import load_missing_marts
from starloom.plans.places.cleaning import PROVINCES, REGION_LINK_TABLE, link_regions
from starloom.plans.questionnaire.star import RESPONSES_STAR, ROLES
from starloom.plans.stars import resolve_fact_dimension, resolve_fact_members, read_star
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    AGE,
    GENDER,
    HOME,
    REGION,
    SAW_VIOLENCE,
    SEX,
    TERRITORY,
    TOTAL,
    VALUE,
    WOMEN,
    YEAR,
)
from starloom.sources.warehouse import TableReader, Warehouse

PER_RESIDENTS = 100_000


def correlate_opinions_with_calls(
    spark: SparkSession, source_dir: str, min_regions: int = 3
) -> DataFrame:
    """Correlate regional opinion shares with per capita helpline calls for each opinion and survey wave.

    Uses the Pearson correlation coefficient, which is null if either variable is constant.
    """
    landing = Landing(spark, source_dir)
    regional_calls = semi_join(
        landing.calls.filter(F.col(SEX) == TOTAL),
        TERRITORY,
        landing.territories,
        REGION,
    )
    call_totals = (
        get_current_calls(regional_calls)
        .groupBy(TERRITORY, YEAR)
        .agg(F.sum(CALL_COUNT).alias("calls"))
    )
    call_rates = call_totals.join(
        _get_population(landing, TOTAL), [TERRITORY, YEAR]
    ).withColumn("rate", _rate("calls"))
    both_sexes_df = filter_published_shares(landing.opinions).filter(
        F.col(SEX) == TOTAL
    )
    shares = (
        join_lookup(both_sexes_df, call_rates.dropna(), [TERRITORY, YEAR])
        .groupBy(*OPINION_KEY, YEAR, TERRITORY, "rate")
        .agg(F.max(VALUE).cast("double").alias("share"))
    )
    both_vary = (F.min("share") < F.max("share")) & (F.min("rate") < F.max("rate"))
    pearson = F.try_divide(
        F.covar_pop("share", "rate"), F.stddev_pop("share") * F.stddev_pop("rate")
    )
    correlations = shares.groupBy(*OPINION_KEY, YEAR).agg(
        F.count("*").cast("int").alias("n_regions"),
        F.when(both_vary, zero_if_tiny(pearson)).alias("correlation"),
    )
    return correlations.filter(F.col("n_regions") >= min_regions)


def compare_violence_and_calls_by_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare workplace violence reported by women with women's latest per capita helpline calls, by region.

    Both come from stored fact tables, which are loaded if missing and joined through the shared region dimension.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_missing_marts(warehouse, landing, [RESPONSES_STAR, CALLS_STAR])
    with warehouse.load() as load:
        link_regions(load, landing)
    years = warehouse.read(CALLS_STAR.table).select(YEARS.key).distinct()
    years = with_labels(
        years, [role(YEARS)], resolve_fact_members(warehouse, CALLS_STAR.table, [YEARS])
    )
    latest_year = F.lit(years.agg(F.max(YEAR)).first()[0]).cast("int")
    residents = (
        _get_population(landing, WOMEN)
        .filter(F.col(YEAR) == latest_year)
        .withColumnRenamed(TERRITORY, REGION)
    )
    return (
        warehouse.read(REGIONS.table)
        .join(_aggregate_reported_violence(warehouse), REGIONS.key, "left")
        .join(_aggregate_calls_by_women(warehouse, latest_year), REGIONS.key, "left")
        .join(residents, REGION, "left")
        .withColumns(
            {
                "n_answered": F.zeroifnull("n_answered"),
                YEAR: latest_year,
                "calls_per_100k": _rate("chiamate"),
            }
        )
        .select(
            REGIONS.key,
            REGION,
            "n_answered",
            "violence_share",
            YEAR,
            "chiamate",
            "residents",
            "calls_per_100k",
        )
    )


def _get_population(landing: Landing, sex: str) -> DataFrame:
    all_ages_df = landing.population.filter((F.col(SEX) == sex) & (F.col(AGE) == TOTAL))
    return all_ages_df.groupBy(TERRITORY, YEAR).agg(F.max(VALUE).alias("residents"))


def _rate(calls_col: str) -> Column:
    return F.when(
        F.col("residents") > 0,
        F.col(calls_col).cast("double") * PER_RESIDENTS / F.col("residents"),
    )


def _aggregate_reported_violence(reader: TableReader) -> DataFrame:
    """Aggregate women's answers by home region, pre-aggregating by province before joining the link table."""
    female_responses = read_star(
        reader, RESPONSES_STAR, only=[GENDER, SAW_VIOLENCE]
    ).filter(F.col(GENDER) == "Donna")
    saw_violence = parse_yes_no(SAW_VIOLENCE)
    by_province = female_responses.groupBy(F.col(ROLES[HOME].key).alias(PROVINCES.key))
    by_province = by_province.agg(
        F.count(saw_violence).alias("n_answered"),
        F.count_if(saw_violence).alias("n_yes"),
    )
    by_region = by_province.join(reader.read(REGION_LINK_TABLE), PROVINCES.key).groupBy(
        REGIONS.key
    )
    n_answered = F.sum("n_answered")
    return by_region.agg(
        n_answered.alias("n_answered"),
        F.try_divide(F.sum("n_yes"), n_answered).alias("violence_share"),
    )


def _aggregate_calls_by_women(reader: TableReader, year: Column) -> DataFrame:
    """Sum women's calls in `year` by region, taking the maximum per reason so duplicates and revisions count once."""
    # Labels are upper-cased in the merged sex dimension.
    women_label = (
        WOMEN
        if resolve_fact_dimension(reader, CALLS_STAR.table, SEXES) == SEXES
        else WOMEN.upper()
    )
    calls = read_star(reader, CALLS_STAR, only=[SEX, YEAR]).filter(
        (F.col(SEX) == women_label) & (F.col(YEAR) == year)
    )
    calls_by_reason = calls.groupBy(REGIONS.key, REASONS.key).agg(
        F.max(CALL_COUNT).alias(CALL_COUNT)
    )
    return calls_by_reason.groupBy(REGIONS.key).agg(F.sum(CALL_COUNT).alias("chiamate"))
