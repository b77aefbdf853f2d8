"""Reports and data quality checks on convictions."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.functions.text import fold_upper
from starloom.operators.cells import pivot_max, partition_window
from starloom.operators.facts import role, with_labels
from starloom.operators.numbering import rank_descending
from starloom.plans.convictions.marts import (
    BY_COUNTRY,
    CONVICTION_COUNT,
    OFFENCES,
    YEARS,
    is_country,
    is_detail,
    load_convictions,
)
from starloom.plans.stars import resolve_fact_members
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    AGE,
    CONVICTED_OFFENCE,
    ITALY,
    MEN,
    OFFENDER_AGE,
    SEX,
    TERRITORY,
    TOTAL,
    VALUE,
    WOMEN,
    YEAR,
)
from starloom.sources.warehouse import TableReader, Warehouse


def rank_totals_by_offence_and_year(warehouse: TableReader) -> DataFrame:
    """Rank the loaded conviction totals by offence and year, aggregating by key before joining the labels."""
    roles = [role(OFFENCES), role(YEARS)]
    totals = (
        warehouse.read(BY_COUNTRY.table)
        .groupBy(OFFENCES.key, YEARS.key)
        .agg(F.sum(CONVICTION_COUNT).alias("totale_condanne"))
    )
    labelled = with_labels(
        totals,
        roles,
        resolve_fact_members(warehouse, BY_COUNTRY.table, [OFFENCES, YEARS]),
    )
    report = labelled.select(OFFENCES.label, YEARS.label, "totale_condanne")
    return rank_descending(report, "totale_condanne", "rank_no")


def conviction_star_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the conviction star schema and report its totals by offence and year, largest first."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load_convictions(load, landing)
    return rank_totals_by_offence_and_year(warehouse)


def sum_convictions_by_offence_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the unfiltered landing-layer convictions by offence and year, largest first."""
    convictions = Landing(spark, source_dir).convictions_by_age
    totals = convictions.groupBy(CONVICTED_OFFENCE, YEAR).agg(
        F.sum(CONVICTION_COUNT).alias("totale_condanne")
    )
    return rank_descending(totals, "totale_condanne", "rank_no")


def reconcile_conviction_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the conviction star schema and compare control totals between the source and the fact table."""
    landing = Landing(spark, source_dir)
    with Warehouse(spark, warehouse_dir).load() as load:
        fact = load_convictions(load, landing)
    fact_totals = fact.agg(
        F.struct(
            F.count("*").alias("fact_rows"), F.sum(CONVICTION_COUNT).alias("fact_total")
        )
    )
    source_totals = landing.convictions.agg(
        F.count("*").alias("source_rows"),
        F.sum(F.when(F.col(TERRITORY) == ITALY, F.col(VALUE))).alias("national_total"),
        F.count_if(F.col(SEX) != TOTAL).alias("rows_without_total"),
        F.count_if(is_country() & is_detail()).alias("expected_rows"),
    )
    return source_totals.withColumn("stored", fact_totals.scalar()).select(
        *source_totals.columns,
        "stored.*",
        (F.col("stored.fact_rows") == F.col("expected_rows")).alias("balanced")
    )


def build_convictions_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of yearly national totals over offence, sex and age, using only detail cells."""
    cube_cols = [CONVICTED_OFFENCE, SEX, AGE]
    detail_rows = (
        Landing(spark, source_dir)
        .convictions_by_age.withColumnRenamed(OFFENDER_AGE, AGE)
        .filter(
            (F.col(TERRITORY) == ITALY)
            & F.col(SEX).isin(MEN, WOMEN)
            & (fold_upper(AGE) != TOTAL.upper())
        )
        .filter(all_not_null(CONVICTED_OFFENCE, YEAR, CONVICTION_COUNT))
    )
    cells = detail_rows.groupBy(YEAR, *cube_cols).agg(
        F.max(CONVICTION_COUNT).alias(CONVICTION_COUNT)
    )
    grouping_sets = [
        [YEAR, *subset]
        for size in range(len(cube_cols) + 1)
        for subset in combinations(cube_cols, size)
    ]
    return cells.groupingSets(grouping_sets, YEAR, *cube_cols).agg(
        F.count("*").alias("n_cells"), F.sum(CONVICTION_COUNT).alias(CONVICTION_COUNT)
    )


def offence_female_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the female share of national convictions per offence, yearly and over a rolling three-year window."""
    national = Landing(spark, source_dir).convictions.filter(
        (F.col(TERRITORY) == ITALY) & all_not_null(CONVICTED_OFFENCE, YEAR)
    )
    yearly = pivot_max(
        national,
        [CONVICTED_OFFENCE, YEAR],
        SEX,
        {MEN: "maschi", WOMEN: "femmine"},
        VALUE,
    )
    window_3y = (
        partition_window(CONVICTED_OFFENCE)
        .orderBy(F.col(YEAR).cast("bigint"))
        .rangeBetween(-2, 0)
    )
    total = F.col("maschi") + F.col("femmine")
    return yearly.filter(all_not_null("maschi", "femmine")).withColumns(
        {
            "female_share": F.try_divide("femmine", total),
            "female_share_3y": F.try_divide(
                F.sum("femmine").over(window_3y), F.sum(total).over(window_3y)
            ),
        }
    )


def check_sex_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the conviction cells whose published total differs from the sum of the male and female counts."""
    key_cols = [TERRITORY, CONVICTED_OFFENCE, AGE, YEAR]
    convictions = Landing(spark, source_dir).convictions_by_age.withColumnRenamed(
        OFFENDER_AGE, AGE
    )
    pivot_cols = {MEN: "maschi", WOMEN: "femmine", TOTAL: "totale"}
    cells = pivot_max(
        convictions.filter(all_not_null(*key_cols)),
        key_cols,
        SEX,
        pivot_cols,
        CONVICTION_COUNT,
    )
    compared = cells.withColumn(
        "difference", F.col("totale") - F.col("maschi") - F.col("femmine")
    )
    return compared.filter(F.col("difference") != 0)
