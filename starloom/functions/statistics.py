"""Closed-form statistics as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column


def sorted_median(values: ColumnOrName) -> Column:
    """Return the median of a sorted array of doubles, averaging the two middle values if its length is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval for a proportion, without continuity correction."""
    k = as_column(successes).cast("double")
    n = as_column(trials).cast("double")
    centre = (k + z * z / 2) / (n + z * z)
    margin = z * F.sqrt(k * (n - k) / n + z * z / 4) / (n + z * z)
    lower = F.when(k == 0, 0.0).otherwise(centre - margin)
    upper = F.when(k == n, 1.0).otherwise(centre + margin)
    return lower, upper


def zero_if_tiny(value: ColumnOrName, tolerance: float = 1e-6) -> Column:
    """Replace values smaller in magnitude than `tolerance` with zero to remove floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
