"""Reports and data quality checks for helpline calls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.functions.statistics import zero_if_tiny
from starloom.operators.cells import current_cells, pivot_max
from starloom.operators.joins import semi_join
from starloom.operators.series import (
    fit_linear_trends,
    find_missing_periods,
    with_previous_period,
)
from starloom.plans.helpline.marts import CALL_COUNT
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    IMPORTED_AT,
    MEN,
    REASON,
    REGION,
    SEX,
    TERRITORY,
    TOTAL,
    VALUE,
    WOMEN,
    YEAR,
)

SERIES_KEY = (TERRITORY, SEX, REASON)
MIN_YEARS_FOR_TREND = 4


def get_current_calls(calls: DataFrame) -> DataFrame:
    """Return the current call count for each cell with no null key columns."""
    cells = current_cells(
        calls.filter(all_not_null(*SERIES_KEY, YEAR)),
        [*SERIES_KEY, YEAR],
        VALUE,
        IMPORTED_AT,
    )
    return cells.select(*SERIES_KEY, YEAR, F.col(VALUE).alias(CALL_COUNT))


def compare_calls_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the year-over-year change and growth rate of each current call count."""
    cells = with_previous_period(
        get_current_calls(Landing(spark, source_dir).calls),
        SERIES_KEY,
        YEAR,
        CALL_COUNT,
        "previous",
    )
    delta = F.col(CALL_COUNT) - F.col("previous")
    return cells.withColumns(
        {"delta": delta, "growth": F.try_divide(delta, "previous")}
    )


def find_series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ranges of consecutive missing years within each call series."""
    published = Landing(spark, source_dir).calls.filter(
        all_not_null(*SERIES_KEY, YEAR, VALUE)
    )
    return find_missing_periods(published, SERIES_KEY, YEAR).withColumnRenamed(
        "n_periods", "n_years"
    )


def forecast_calls_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a linear trend to each call series with at least four years of data and forecast the next year."""
    trends = fit_linear_trends(
        get_current_calls(Landing(spark, source_dir).calls),
        SERIES_KEY,
        YEAR,
        CALL_COUNT,
    )
    return trends.filter(F.col("n_periods") >= MIN_YEARS_FOR_TREND).select(
        *SERIES_KEY,
        F.col("n_periods").cast("int").alias("n_years"),
        F.col("last_period").alias("last_year"),
        zero_if_tiny("slope").alias("slope"),
        zero_if_tiny(F.greatest("forecast", F.lit(0.0))).alias("forecast"),
    )


def top_call_reasons(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """Return the most frequent reasons for calls from women per region and year, with their shares."""
    landing = Landing(spark, source_dir)
    calls_from_women = semi_join(
        landing.calls.filter(F.col(SEX) == WOMEN),
        TERRITORY,
        landing.territories,
        REGION,
    )
    reasons = (
        get_current_calls(calls_from_women)
        .filter(F.isnotnull(CALL_COUNT))
        .withColumnRenamed(TERRITORY, REGION)
    )
    # Filtering directly on row_number lets each task keep only its local top N before the shuffle.
    # To preserve that optimization, totals use a separate aggregation instead of a sum over the same window.
    rank_window = Window.partitionBy(REGION, YEAR).orderBy(F.desc(CALL_COUNT), REASON)
    top_reasons = reasons.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(F.col("rank_no") <= top)
    totals = reasons.groupBy(REGION, YEAR).agg(F.sum(CALL_COUNT).alias("total"))
    return top_reasons.join(totals, [REGION, YEAR]).select(
        REGION,
        YEAR,
        "rank_no",
        REASON,
        CALL_COUNT,
        F.try_divide(CALL_COUNT, "total").alias("share"),
    )


def impute_missing_victim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute a missing victim count (men, women or total) when the other two are published."""
    key_cols = [TERRITORY, REASON, YEAR]
    victims = Landing(spark, source_dir).victims.filter(all_not_null(*key_cols))
    pivoted = pivot_max(
        victims, key_cols, SEX, {MEN: "men", WOMEN: "women", TOTAL: "total"}, VALUE
    )
    men = F.col("men")
    women = F.col("women")
    total = F.col("total")
    missing_label = (
        F.when(men.isNull(), MEN)
        .when(women.isNull(), WOMEN)
        .when(total.isNull(), TOTAL)
    )
    imputed_count = F.coalesce(total - women, total - men, men + women)
    return pivoted.filter(missing_label.isNotNull() & imputed_count.isNotNull()).select(
        *key_cols,
        missing_label.alias(SEX),
        imputed_count.alias("recovered"),
        (imputed_count >= 0).alias("plausible"),
    )
