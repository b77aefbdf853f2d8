"""Time series operations over integer periods, such as years.

Supports any number of series, but assumes each is short, with one row per period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.statistics import sorted_median
from starloom.operators.cells import partition_window


def with_previous_period(
    df: DataFrame,
    series_cols: Sequence[str],
    period_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the immediately preceding period's value, or null if that period is missing, even if earlier ones exist."""
    window = partition_window(*series_cols).orderBy(period_col)
    is_consecutive = F.lag(period_col).over(window) + 1 == F.col(period_col)
    return df.withColumn(
        output_col, F.when(is_consecutive, F.lag(value_col).over(window))
    )


def find_missing_periods(
    df: DataFrame, series_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Return `gap_from`, `gap_to` and `n_periods` for each gap between observed periods."""
    observed = df.select(*series_cols, period_col).distinct()
    lagged = observed.withColumn(
        "_before",
        F.lag(period_col).over(partition_window(*series_cols).orderBy(period_col)),
    )
    previous = F.col("_before")
    current = F.col(period_col)
    gaps = lagged.select(
        *series_cols,
        (previous + 1).alias("gap_from"),
        (current - 1).alias("gap_to"),
        (current.cast("bigint") - previous - 1).alias("n_periods"),
    )
    return gaps.filter(F.col("n_periods") > 0)


def fit_linear_trends(
    df: DataFrame, series_cols: Sequence[str], period_col: str, count_col: str
) -> DataFrame:
    """Compute each series' `n_periods`, `last_period`, least-squares `slope` and next-period `forecast`.

    The integer sums are kept exact until the final division, so large counts don't cost a small
    forecast its precision, and the result doesn't depend on row order.
    """
    x = F.col(period_col).cast("decimal(10,0)")
    terms = {
        "x": x,
        "y": F.col(count_col).cast("decimal(20,0)"),
        "xx": x * x,
        "xy": x * F.col(count_col),
    }
    sums = [F.sum(term).alias(f"_{name}") for name, term in terms.items()]
    totals = (
        df.filter(F.isnotnull(count_col))
        .groupBy(*series_cols)
        .agg(
            F.count("*").alias("n_periods"),
            F.max(period_col).alias("last_period"),
            *sums,
        )
    )
    n, sum_x, sum_y, sum_xx, sum_xy = map(
        F.col, ("n_periods", "_x", "_y", "_xx", "_xy")
    )
    scaled_var = n * sum_xx - sum_x * sum_x
    scaled_cov = n * sum_xy - sum_x * sum_y
    scaled_dx = n * (F.col("last_period").cast("bigint") + 1) - sum_x
    exact_numerator = F.try_add(
        F.try_multiply(sum_y, scaled_var), F.try_multiply(scaled_cov, scaled_dx)
    )
    scaled_forecast = F.coalesce(
        exact_numerator.cast("double"),
        sum_y.cast("double") * scaled_var + scaled_cov.cast("double") * scaled_dx,
    )
    return totals.select(
        *series_cols,
        "n_periods",
        "last_period",
        F.try_divide(scaled_cov.cast("double"), scaled_var).alias("slope"),
        F.try_divide(scaled_forecast, n * scaled_var).alias("forecast"),
    )


def find_outliers(
    df: DataFrame,
    series_cols: Sequence[str],
    period_col: str,
    value_col: str,
    min_periods: int,
    min_deviation: float,
    mad_factor: float,
) -> DataFrame:
    """Return each series' outliers, with the `series_median` and `series_mad`.

    An outlier differs from the median by more than both `min_deviation` and `mad_factor` times the median
    absolute deviation (MAD), which is robust to outliers. Both medians are exact and share a single shuffle.
    """
    series_points = (
        df.filter(F.isnotnull(value_col))
        .groupBy(F.xxhash64(*series_cols), *series_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct(value_col, period_col))).alias(
                "_points"
            )
        )
        .filter(F.size("_points") >= min_periods)
    )
    values = F.col("_points")[value_col].cast("array<double>")
    median = F.col("series_median")
    deviations = F.sort_array(F.transform(values, lambda x: F.abs(x - median)))
    with_median = series_points.withColumn(
        "series_median", sorted_median(values)
    ).withColumn("_deviations", deviations)
    with_mad = with_median.withColumn("series_mad", sorted_median("_deviations"))
    exploded = with_mad.select(
        *series_cols, F.inline("_points"), "series_median", "series_mad"
    )
    threshold = F.greatest(
        F.lit(float(min_deviation)), mad_factor * F.col("series_mad")
    )
    return exploded.filter(F.abs(F.col(value_col) - median) > threshold).select(
        *series_cols, period_col, value_col, "series_median", "series_mad"
    )
