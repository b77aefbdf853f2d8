"""Row counts, control totals and key checks to run manually before or after a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.integrity import ForeignKey, find_orphans, find_duplicate_keys
from starloom.operators.joins import semi_join
from starloom.operators.reconciliation import (
    find_missing_rows,
    reconcile_counts,
    row_counts,
)
from starloom.plans.helpline.marts import (
    CALL_COUNT,
    CALLS_STAR,
    load_calls,
    load_victims,
)
from starloom.plans.stars import read_star
from starloom.plans.steps.rows import filter_national_convictions
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    CONVICTED_OFFENCE,
    REASON,
    REGION,
    SEX,
    TERRITORY,
    VALUE,
    YEAR,
)
from starloom.sources.warehouse import Warehouse


def count_crime_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in the crime reports landing table."""
    return Landing(spark, source_dir).crime_reports.agg(F.count("*").alias("n_rows"))


def crime_reports_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row if the crime reports landing table has data, otherwise an empty DataFrame."""
    return (
        Landing(spark, source_dir)
        .crime_reports.select(F.lit(1).alias("present"))
        .limit(1)
    )


def count_mart_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row counts of the four mart source tables as a single row."""
    landing = Landing(spark, source_dir)
    return row_counts(
        {
            "chiamate": landing.calls,
            "vittime": landing.victims,
            "denunce": landing.crime_reports,
            "condanne": landing.convictions,
        }
    )


def sum_national_convictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum national-level convictions as a control total to compare across imports."""
    return filter_national_convictions(spark, source_dir).agg(
        F.sum(VALUE).alias("total")
    )


def sum_violent_convictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the landed convictions for violent offences by offence and year, in descending order of total."""
    totals = (
        Landing(spark, source_dir)
        .convictions.groupBy(CONVICTED_OFFENCE, YEAR)
        .agg(F.sum(VALUE).alias("total"))
    )
    return totals.orderBy(F.desc_nulls_first("total"), CONVICTED_OFFENCE, YEAR)


def find_duplicate_victim_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate (territory, sex, reason, year) keys in the victims extract."""
    return find_duplicate_keys(
        Landing(spark, source_dir).victims, [TERRITORY, SEX, REASON, YEAR]
    )


def find_offences_without_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find violent offences that are missing from the convictions-by-age extract."""
    landing = Landing(spark, source_dir)
    convictions_by_age = landing.convictions_by_age
    return find_orphans(
        ForeignKey(
            "offence",
            landing.convictions,
            CONVICTED_OFFENCE,
            convictions_by_age,
            CONVICTED_OFFENCE,
        )
    )


def reconcile_victim_row_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the victims star schema and compare the source and fact table row counts."""
    landing = Landing(spark, source_dir)
    with Warehouse(spark, warehouse_dir).load() as load:
        return reconcile_counts(landing.victims, load_victims(load, landing))


def find_missing_regional_calls(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the calls fact table and return the regional source rows missing from it, with their occurrence counts."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load_calls(load, landing)
    regional_calls = semi_join(landing.calls, TERRITORY, landing.territories, REGION)
    expected = regional_calls.withColumnsRenamed({TERRITORY: REGION, VALUE: CALL_COUNT})
    return find_missing_rows(
        expected,
        read_star(warehouse, CALLS_STAR),
        [REGION, SEX, REASON, YEAR, CALL_COUNT],
    )
