"""Row filter predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, map(F.isnotnull, columns))
