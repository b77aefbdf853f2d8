"""Steps for inspecting landing tables with selects, filters, unions and sorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.functions.text import is_total
from starloom.operators.numbering import sort_rows
from starloom.operators.stacking import stack_tables, union_all
from starloom.plans.crime import CELL_KEY
from starloom.plans.helpline.marts import CALL_COUNT
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    AREAS,
    CALLS,
    CONVICTED_OFFENCE,
    ITALY,
    REASON,
    SEX,
    TERRITORY,
    TOTAL,
    VALUE,
    VICTIMS,
    YEAR,
)


def read_landed_convictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the convictions landing table unchanged."""
    return Landing(spark, source_dir).convictions


def select_victim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the victim call counts using the warehouse column names."""
    victims = Landing(spark, source_dir).victims
    return victims.select(
        TERRITORY,
        SEX,
        REASON,
        F.col(YEAR).alias("anno"),
        F.col(VALUE).alias(CALL_COUNT),
    )


def filter_national_convictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter convictions to national-level rows."""
    return Landing(spark, source_dir).convictions.filter(F.col(TERRITORY) == ITALY)


def drop_conviction_sex_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop conviction rows whose sex is null or exactly `TOTAL`; other spellings of the total label are kept."""
    return Landing(spark, source_dir).convictions.filter(F.col(SEX) != TOTAL)


def filter_area_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter calls to the rows for the five macro-areas."""
    return Landing(spark, source_dir).calls.filter(F.col(TERRITORY).isin(*AREAS))


def filter_sex_specific_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop crime reports whose sex is blank, null or any spelling of the total label."""
    return Landing(spark, source_dir).crime_reports.filter(~is_total(SEX))


def find_reports_without_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find crime reports with non-null key columns but a null count."""
    return Landing(spark, source_dir).crime_reports.filter(
        all_not_null(*CELL_KEY) & F.isnull(VALUE)
    )


def list_convicted_offences(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct (offence, year) pairs in the convictions, including nulls."""
    return (
        Landing(spark, source_dir)
        .convictions.select(CONVICTED_OFFENCE, YEAR)
        .distinct()
    )


def list_call_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct call reasons across both helpline extracts."""
    landing = Landing(spark, source_dir)
    return union_all(
        [landing.calls.select(REASON), landing.victims.select(REASON)]
    ).distinct()


def union_helpline_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union both helpline extracts without deduplicating."""
    landing = Landing(spark, source_dir)
    return stack_tables(
        {table.name: landing.read(table) for table in (CALLS, VICTIMS)}, "table_name"
    )


def sort_convictions_by_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort convictions by count (descending, nulls first), then by the remaining columns."""
    convictions = Landing(spark, source_dir).convictions
    return sort_rows(
        convictions, [F.desc_nulls_first(VALUE), *convictions.drop(VALUE).columns]
    )


def largest_reports(spark: SparkSession, source_dir: str, top: int = 200) -> DataFrame:
    """Return the `top` crime report rows by count, where data entry errors are easiest to spot."""
    reports = Landing(spark, source_dir).crime_reports
    return reports.orderBy(
        F.desc(VALUE), *map(F.asc_nulls_last, reports.drop(VALUE).columns)
    ).limit(top)
