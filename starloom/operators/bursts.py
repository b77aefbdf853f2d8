"""Detect bursts of matching events using gap-based sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.hashing import text_digest
from starloom.functions.times import epoch_micros, composite_sort_key


def detect_bursts(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    id_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Return `first_id`, `n_events`, `start` and `end` per burst of matching events at most `gap_seconds` apart.

    Events are grouped by the string columns `key_cols`, and those with a null timestamp are ignored.
    Events in the same gap-sized time bucket always share a burst, so they are aggregated before the shuffle.
    Each window partition then holds at most one row per bucket, however many events the group has.
    """
    gap_micros = gap_seconds * 1_000_000
    keyed = events.select(
        text_digest(*key_cols).alias("group"),
        time_col,
        id_col,
        epoch_micros(time_col).alias("micros"),
    )
    buckets = (
        keyed.withColumn("precedence", composite_sort_key(time_col, id_col))
        .groupBy(
            "group",
            (F.col("micros") - F.pmod("micros", F.lit(gap_micros))).alias("slot"),
        )
        .agg(
            F.min_by(id_col, "precedence").alias("first_id"),
            F.count(time_col).alias("n_events"),
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
        )
        .filter(F.col("n_events") > 0)
    )
    window = Window.partitionBy("group").orderBy("slot")
    idle_micros = epoch_micros("start") - epoch_micros(F.lag("end").over(window))
    sessionized = buckets.withColumn("opens", idle_micros > gap_micros).withColumn(
        "burst", F.count_if("opens").over(window)
    )
    return (
        sessionized.groupBy("group", "burst")
        .agg(
            F.min_by("first_id", "start").alias("first_id"),
            F.sum("n_events").alias("n_events"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .drop("group", "burst")
    )
