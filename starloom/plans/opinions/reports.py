"""Opinion reports and data quality checks. Duplicate shares are resolved by taking the maximum."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.operators.cells import pivot_max, partition_window
from starloom.operators.grouping import merge_groups
from starloom.operators.joins import join_lookup
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    DEGREE,
    EXTRACT,
    FREQUENCY,
    INDICATOR,
    ITALY,
    MEN,
    REGION,
    SEX,
    STATEMENT,
    TERRITORY,
    TOTAL,
    VALUE,
    WOMEN,
    YEAR,
)

OPINION_KEY = (EXTRACT, INDICATOR, STATEMENT, DEGREE)
SHARE_TOLERANCE = Decimal("0.5")


def filter_published_shares(opinions: DataFrame) -> DataFrame:
    """Keep rows with a non-null indicator, statement, territory, sex, year and share. The degree may be null."""
    return opinions.filter(
        all_not_null(INDICATOR, STATEMENT, TERRITORY, SEX, YEAR, VALUE)
    )


def compute_opinion_gender_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare men's and women's shares for every opinion, territory and survey wave."""
    shares = filter_published_shares(Landing(spark, source_dir).opinions)
    shares_by_sex = pivot_max(
        shares,
        [*OPINION_KEY, TERRITORY, YEAR],
        SEX,
        {MEN: "maschi", WOMEN: "femmine"},
        VALUE,
    )
    return shares_by_sex.filter(all_not_null("maschi", "femmine")).withColumn(
        "gap", F.col("maschi") - F.col("femmine")
    )


def rank_regions_by_opinion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank regions by share for each opinion and survey wave, including the difference from the national share."""
    landing = Landing(spark, source_dir)
    regions = landing.territories.select(
        F.col(REGION).alias(TERRITORY), REGION
    ).distinct()
    both_sexes_df = filter_published_shares(landing.opinions).filter(
        F.col(SEX) == TOTAL
    )
    is_national = F.col(TERRITORY) == ITALY
    is_regional = F.isnotnull(REGION)
    shares = (
        join_lookup(both_sexes_df, regions, [TERRITORY], "left")
        .filter(is_national | is_regional)
        .groupBy(*OPINION_KEY, YEAR, TERRITORY, REGION)
        .agg(F.max(VALUE).alias("share"))
    )
    # Keep the national row in each window partition, sorted last, to avoid a join.
    rank_window = partition_window(*OPINION_KEY, YEAR).orderBy(
        is_regional.desc(), F.desc("share")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = shares.withColumns(
        {
            "national_share": F.max(F.when(is_national, F.col("share"))).over(
                unbounded_window
            ),
            "rank_no": F.rank().over(rank_window),
        }
    )
    difference = (F.col("share") - F.col("national_share")).alias("difference")
    return ranked_df.filter(is_regional).select(
        *OPINION_KEY, YEAR, REGION, "share", "national_share", difference, "rank_no"
    )


def opinion_wave_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the change in each opinion's share between its first and latest survey waves."""
    series_cols = [*OPINION_KEY, TERRITORY, SEX]
    shares = filter_published_shares(Landing(spark, source_dir).opinions).select(
        *series_cols, YEAR, F.col(VALUE).alias("share")
    )
    wave_shares = merge_groups(
        shares,
        series_cols,
        lambda df: df.groupBy(*series_cols, YEAR).agg(F.max("share").alias("share")),
    )
    series_stats = wave_shares.groupBy(*series_cols).agg(
        F.count("*").cast("int").alias("n_waves"),
        F.min(YEAR).alias("first_year"),
        F.max(YEAR).alias("last_year"),
        F.min_by("share", YEAR).alias("first_share"),
        F.max_by("share", YEAR).alias("last_share"),
    )
    return series_stats.filter(F.col("n_waves") > 1).withColumn(
        "delta", F.col("last_share") - F.col("first_share")
    )


def check_opinion_share_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rating-scale questions whose shares do not sum to 100 within half a percentage point."""
    question_cols = [EXTRACT, FREQUENCY, TERRITORY, INDICATOR, SEX, STATEMENT, YEAR]
    ratings = Landing(spark, source_dir).opinions.filter(all_not_null(DEGREE, VALUE))
    shares_by_degree = ratings.groupBy(*question_cols, DEGREE).agg(
        F.max(VALUE).alias("share")
    )
    totals = shares_by_degree.groupBy(*question_cols).agg(
        F.count("*").cast("int").alias("n_grades"), F.sum("share").alias("share_sum")
    )
    return totals.filter(F.abs(F.col("share_sum") - 100) > SHARE_TOLERANCE)
