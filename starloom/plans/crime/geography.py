"""Crime reports by geography. The territory column mixes provinces, regions, areas and countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.functions.text import fold_upper
from starloom.operators.cells import current_cells
from starloom.operators.hierarchy import resolve_hierarchy
from starloom.operators.joins import join_lookup, semi_join
from starloom.operators.numbering import number_rows
from starloom.plans.crime import CELL_KEY, REPORT_COUNT
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    ABROAD,
    AGE,
    AREA,
    IMPORTED_AT,
    INDICATOR,
    ITALY,
    MEN,
    PROVINCE,
    REGION,
    REPORTED_OFFENCE,
    SEX,
    TERRITORY,
    TOTAL,
    VALUE,
    WOMEN,
    YEAR,
)
from starloom.sources.seeds import create_seed_table

TOTAL_CELL_KEY = (TERRITORY, INDICATOR, REPORTED_OFFENCE, YEAR)


def build_region_lookups(territories: DataFrame) -> dict[str, DataFrame]:
    """Return name-to-region lookups for the province and region levels."""
    return {
        PROVINCE: territories.select(TERRITORY, REGION),
        REGION: territories.select(REGION, REGION),
    }


def filter_sex_and_age_totals(df: DataFrame) -> DataFrame:
    """Keep only the total rows across all sexes and ages."""
    return df.filter((F.col(SEX) == TOTAL) & (F.col(AGE) == TOTAL))


def resolve_territory_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the geographic level and region of each territory label in the crime reports."""
    landing = Landing(spark, source_dir)
    level_lookups = {
        **build_region_lookups(landing.territories),
        "area": landing.territories.select(AREA, F.lit(None).cast("string")),
        "nazione": create_seed_table(
            spark, [(ITALY, None), (ABROAD, None)], "name string, region string"
        ),
    }
    territory_counts = landing.crime_reports.groupBy(TERRITORY).agg(
        F.count("*").alias("n_rows")
    )
    resolved = resolve_hierarchy(
        territory_counts, TERRITORY, level_lookups, "geo_level", REGION, "left"
    )
    return resolved.fillna({"geo_level": "sconosciuto"}).select(
        TERRITORY, "geo_level", REGION, "n_rows"
    )


def aggregate_crime_reports_by_region(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return current counts by region, summing the provinces when no regional value is published."""
    landing = Landing(spark, source_dir)
    group_cols = [INDICATOR, REPORTED_OFFENCE, SEX, YEAR]
    reports = landing.crime_reports.filter(
        (F.col(AGE) == TOTAL) & F.col(SEX).isin(MEN, WOMEN) & all_not_null(*group_cols)
    )
    resolved = resolve_hierarchy(
        reports, TERRITORY, build_region_lookups(landing.territories), "level", REGION
    )
    normalized = resolved.withColumn(TERRITORY, fold_upper(TERRITORY))
    cells = current_cells(
        normalized, [TERRITORY, "level", REGION, *group_cols], VALUE, IMPORTED_AT
    )
    region_value = F.max(F.when(F.col("level") == REGION, F.col(VALUE)))
    return (
        cells.filter(F.isnotnull(VALUE))
        .groupBy(REGION, *group_cols)
        .agg(
            F.coalesce(region_value, F.sum(VALUE)).alias(REPORT_COUNT),
            F.when(region_value.isNull(), "province").otherwise(REGION).alias("basis"),
            F.count_if(F.col("level") == PROVINCE).cast("int").alias("n_provinces"),
        )
    )


def crime_reports_geo_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up current province counts to region, area and country level, by indicator and year."""
    landing = Landing(spark, source_dir)
    reports = filter_sex_and_age_totals(landing.crime_reports).filter(
        all_not_null(*TOTAL_CELL_KEY)
    )
    province_reports = semi_join(reports, TERRITORY, landing.territories, TERRITORY)
    province_totals = (
        current_cells(province_reports, TOTAL_CELL_KEY, VALUE, IMPORTED_AT)
        .filter(F.isnotnull(VALUE))
        .groupBy(INDICATOR, YEAR, F.col(TERRITORY).alias(PROVINCE))
        .agg(F.count("*").alias("n_cells"), F.sum(VALUE).alias(REPORT_COUNT))
    )
    enriched = join_lookup(
        province_totals,
        landing.territories.select(TERRITORY, REGION, AREA),
        {TERRITORY: PROVINCE},
    )
    geo_cols = [AREA, REGION, PROVINCE]
    level = (
        F.when(F.grouping(AREA) == 1, "nazione")
        .when(F.grouping(REGION) == 1, "area")
        .when(F.grouping(PROVINCE) == 1, REGION)
        .otherwise(PROVINCE)
    )
    grouping_sets = [
        [INDICATOR, YEAR, *geo_cols[:depth]] for depth in range(len(geo_cols) + 1)
    ]
    return (
        enriched.groupingSets(grouping_sets, INDICATOR, YEAR, *geo_cols)
        .agg(
            level.alias("geo_level"),
            F.sum("n_cells").alias("n_cells"),
            F.sum(REPORT_COUNT).alias(REPORT_COUNT),
        )
        .select(INDICATOR, YEAR, "geo_level", *geo_cols, "n_cells", REPORT_COUNT)
    )


def region_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cells where every province has a published value but their sum differs from the regional value.

    Region and province rows are co-partitioned, with integer IDs replacing their names, so deduplication
    and comparison share a single shuffle.
    """
    landing = Landing(spark, source_dir)
    province_counts = landing.territories.groupBy(REGION).agg(
        F.count("*").cast("int").alias("n_provinces")
    )
    regions = materialize(number_rows(province_counts, "region_no"))
    # Within a region, place_no 0 is the region itself and provinces are numbered from 1.
    place_no = (
        F.row_number()
        .over(Window.partitionBy("region_no").orderBy(TERRITORY))
        .alias("place_no")
    )
    provinces = join_lookup(landing.territories, regions, [REGION]).select(
        TERRITORY, "region_no", place_no
    )
    territory_ids = materialize(
        provinces.union(regions.select(REGION, "region_no", F.lit(0)))
    )
    reports = semi_join(
        landing.crime_reports.filter(all_not_null(*CELL_KEY)),
        TERRITORY,
        territory_ids,
        TERRITORY,
    )
    # Shuffle data compresses better with the short label columns before the long ones.
    group_cols = [YEAR, SEX, AGE, INDICATOR, REPORTED_OFFENCE, "region_no"]
    reports_with_ids = join_lookup(reports, territory_ids, [TERRITORY])
    cells = current_cells(
        reports_with_ids,
        [*group_cols, "place_no"],
        VALUE,
        IMPORTED_AT,
        series=group_cols,
    )
    province_value = F.when(F.col("place_no") > 0, F.col(VALUE))
    totals = cells.groupBy(*group_cols).agg(
        F.max(F.when(F.col("place_no") == 0, F.col(VALUE))).alias("region_value"),
        F.sum(province_value).alias("province_sum"),
        F.count(province_value).alias("n_published"),
    )
    mismatches = join_lookup(
        totals.filter(F.col("region_value") != F.col("province_sum")),
        regions,
        ["region_no"],
    )
    difference = (F.col("region_value") - F.col("province_sum")).alias("difference")
    return mismatches.filter(F.col("n_published") >= F.col("n_provinces")).select(
        REGION,
        INDICATOR,
        REPORTED_OFFENCE,
        SEX,
        AGE,
        YEAR,
        "n_provinces",
        "region_value",
        "province_sum",
        difference,
    )


def compute_report_rates_per_100k(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert current report counts to rates per 100,000 residents, to compare territories of different sizes."""
    landing = Landing(spark, source_dir)
    population = (
        filter_sex_and_age_totals(landing.population)
        .groupBy(fold_upper(TERRITORY).alias(TERRITORY), YEAR)
        .agg(F.max(VALUE).alias("residents"))
    )
    reports = filter_sex_and_age_totals(landing.crime_reports).filter(
        all_not_null(*TOTAL_CELL_KEY)
    )
    cells = current_cells(
        reports.withColumn(TERRITORY, fold_upper(TERRITORY)),
        TOTAL_CELL_KEY,
        VALUE,
        IMPORTED_AT,
    )
    rate = F.when(F.col("residents") > 0, 100_000.0 * F.col(VALUE) / F.col("residents"))
    return join_lookup(cells, population, [TERRITORY, YEAR], "left").select(
        *TOTAL_CELL_KEY,
        F.col(VALUE).alias(REPORT_COUNT),
        "residents",
        rate.alias("rate"),
    )
