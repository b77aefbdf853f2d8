"""Timestamp arithmetic independent of the session time zone, and audit columns."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column

_BELOW_ANY_BIGINT = Decimal(-(2**63) - 1)
_WIDER_THAN_BIGINT = Decimal(2**65)


def start_of_day(day: date) -> Column:
    """Return midnight on `day` as a `timestamp_ntz`."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to epoch microseconds. Avoids `timestamp_diff`, which uses the session time zone."""
    return F.call_function(
        "div",
        as_column(ts) - start_of_day(date(1970, 1, 1)),
        F.expr("INTERVAL 1 MICROSECOND"),
    )


def composite_sort_key(ts: ColumnOrName, tiebreaker: ColumnOrName) -> Column:
    """Build a single sort key that orders by timestamp, then by an integer tiebreaker with nulls first.

    A struct would give the same ordering, but aggregating over a struct forces a sort aggregate.
    This key is fixed-width, so `max_by` and `min_by` can still use hash aggregation.
    """
    offset = F.coalesce(
        as_column(tiebreaker).cast("decimal(20,0)"), F.lit(_BELOW_ANY_BIGINT)
    )
    return epoch_micros(ts).cast("decimal(19,0)") * F.lit(_WIDER_THAN_BIGINT) + offset


def audit_columns(source_system: str, loaded_at: datetime) -> dict[str, Column]:
    """Return the load timestamp and source system columns. `loaded_at` is passed in so a whole run shares it."""
    return {"load_timestamp": F.lit(loaded_at), "source_system": F.lit(source_system)}
