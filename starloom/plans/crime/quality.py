"""Data quality checks and sizing estimates for crime reports in the landing layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.hashing import row_hash
from starloom.functions.predicates import all_not_null
from starloom.functions.text import fold_upper
from starloom.operators.cells import current_cells
from starloom.operators.integrity import profile_duplicate_keys
from starloom.operators.profiling import spelling_variants
from starloom.operators.quantiles import approximate_quantiles
from starloom.operators.series import find_outliers
from starloom.plans.crime import CELL_KEY, SERIES_KEY
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    IMPORTED_AT,
    REPORTED_OFFENCE,
    TERRITORY,
    VALUE,
    YEAR,
)

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def check_unique_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate cell keys and whether their values agree."""
    return profile_duplicate_keys(
        Landing(spark, source_dir).crime_reports, CELL_KEY, VALUE
    )


def find_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find labels that differ only in case or surrounding spaces and would create duplicate dimension members."""
    return spelling_variants(Landing(spark, source_dir).crime_reports, SERIES_KEY)


def report_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag current values that are outliers in their series. These may be data entry errors or real spikes."""
    reports = Landing(spark, source_dir).crime_reports.filter(all_not_null(*CELL_KEY))
    cells = current_cells(reports, CELL_KEY, VALUE, IMPORTED_AT, SERIES_KEY)
    return find_outliers(
        cells, SERIES_KEY, YEAR, VALUE, min_periods=5, min_deviation=10, mad_factor=6
    )


def approx_distinct_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate series and offence cardinality per year and overall, to size dimension and fact tables.

    Each row is added only to its year's HyperLogLog sketches, which are merged for the overall estimates.
    """
    offence_hash = F.when(F.isnotnull(REPORTED_OFFENCE), F.xxhash64(REPORTED_OFFENCE))
    yearly = (
        Landing(spark, source_dir)
        .crime_reports.select(
            YEAR, row_hash(*SERIES_KEY).alias("series"), offence_hash.alias("offences")
        )
        .groupBy(YEAR)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("series", SKETCH_BITS).alias("series"),
            F.hll_sketch_agg("offences", SKETCH_BITS).alias("offences"),
        )
    )
    overall = yearly.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("series", True).alias("series"),
        F.hll_union_agg("offences", True).alias("offences"),
    )
    sketches = yearly.withColumn("all_years", F.lit(False)).unionByName(
        overall.withColumn("all_years", F.lit(True)), allowMissingColumns=True
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(f"n_{name}")
        for name in ("series", "offences")
    ]
    return sketches.select("all_years", YEAR, "n_rows", *estimates)


def approx_report_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of report counts per territory, as thresholds for new imports."""
    reports = Landing(spark, source_dir).crime_reports.withColumn(
        TERRITORY, fold_upper(TERRITORY)
    )
    return approximate_quantiles(
        reports,
        [TERRITORY],
        VALUE,
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        QUANTILE_ACCURACY,
    )
