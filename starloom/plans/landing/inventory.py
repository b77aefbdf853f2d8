"""Row counts, coverage and referential integrity checks for the landing tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.integrity import ForeignKey, find_orphans
from starloom.operators.numbering import number_rows
from starloom.operators.reconciliation import row_counts
from starloom.operators.stacking import stack_tables
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    POPULATION,
    PROVINCE,
    REASON,
    REGION,
    RESPONSES,
    SEX,
    STATISTICS_TABLES,
    TERRITORY,
    VICTIMS,
    YEAR,
)


def count_statistical_labels(landing: Landing, *label_cols: str) -> DataFrame:
    """Count rows (`n_rows`) by `table_name` and the given label columns across all statistical tables."""
    n_rows = F.count("*").alias("n_rows")
    counts_by_table = {
        table.name: landing.read(table).groupBy(*label_cols).agg(n_rows)
        for table in STATISTICS_TABLES
    }
    return stack_tables(counts_by_table, "table_name")


def count_landing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single row with each landing table's row count and a flag for whether all are non-empty."""
    landing = Landing(spark, source_dir)
    tables = (RESPONSES, *STATISTICS_TABLES, POPULATION)
    counts = row_counts(
        {table.name.replace("lt_", "n_", 1): landing.read(table) for table in tables}
    )
    return counts.withColumn("all_have_rows", F.least(*counts.columns) > 0)


def check_landing_year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each statistical table's years to show where joining the shared year dimension would drop rows."""
    year_counts = (
        count_statistical_labels(Landing(spark, source_dir), YEAR, TERRITORY)
        .groupBy("table_name", YEAR)
        .agg(F.sum("n_rows").alias("n_rows"), F.count(TERRITORY).alias("n_territories"))
    )
    is_dimension_source = (F.col("table_name") == VICTIMS.name) & F.isnotnull(YEAR)
    return year_counts.withColumn(
        "in_shared_years", F.bool_or(is_dimension_source).over(Window.partitionBy(YEAR))
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List labels with no match in their target dimension or lookup table, as a pre-load check."""
    landing = Landing(spark, source_dir)
    calls = landing.calls
    reports = landing.crime_reports
    victims = landing.victims
    return find_orphans(
        ForeignKey("calls_reason", calls, REASON, victims, REASON),
        ForeignKey("calls_year", calls, YEAR, victims, YEAR),
        ForeignKey("reports_sex", reports, SEX, victims, SEX),
        ForeignKey("reports_year", reports, YEAR, victims, YEAR),
        ForeignKey("province_region", landing.territories, REGION, calls, TERRITORY),
        ForeignKey(
            "correction_target",
            landing.corrections,
            "corretto",
            landing.provinces,
            PROVINCE,
        ),
    )


def dense_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign deterministic, consecutive IDs to the crime reports, ordered by all columns."""
    reports = Landing(spark, source_dir).crime_reports
    return number_rows(reports, "ids", order_by=reports.columns)
