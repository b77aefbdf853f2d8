"""Streaming ingestion of conviction extract lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.stacking import union_all
from starloom.plans.landing.extracts import (
    FILE,
    LINE_NO,
    filter_valid_lines,
    parse_extracts,
    filter_rejected_lines,
)
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.landing import Landing
from starloom.sources.layout import EXTRACT_LINES, VALUE
from starloom.sources.lines import BAD_NUMBER, BAD_SHAPE, OK
from starloom.sources.warehouse import LoadTransaction, Warehouse
from starloom.streaming.runner import DEFAULT_BATCH_BYTES, load_stream

LANDED = "live/extracts/lt_estratti"
QUARANTINE = "live/extracts/et_estratti"
BATCH_REPORTS = "live/extracts/rapporti"
_STATUSES = (OK, BAD_SHAPE, BAD_NUMBER)


def store_lines(load: LoadTransaction, lines: DataFrame) -> None:
    """Append a micro-batch's valid and rejected lines, plus per-file counts computed from the written rows."""
    parsed_df = parse_extracts(lines)
    valid_df, quarantined_df = run_in_parallel(
        load.spark,
        lambda: load.append(LANDED, filter_valid_lines(parsed_df)),
        lambda: load.append(QUARANTINE, filter_rejected_lines(parsed_df)),
    )
    headers_df = lines.filter(F.col(LINE_NO) <= 1).select(FILE)
    statuses_df = union_all(
        [valid_df.withColumn("status", F.lit(OK)), quarantined_df, headers_df]
    )
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in _STATUSES
    ]
    load.append(
        BATCH_REPORTS,
        statuses_df.groupBy(FILE).agg(*status_counts, F.sum(VALUE).alias("total")),
    )


def stream_landing_extracts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Ingest new extract lines, quarantine malformed ones and return a cumulative report per file."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines_df = Landing(spark, source_dir).stream(EXTRACT_LINES, batch_bytes)
    load_stream(warehouse, "landing_extracts", lines_df, store_lines)
    reports_df = warehouse.read(BATCH_REPORTS)
    return reports_df.groupBy(FILE).agg(
        *[F.sum(name).alias(name) for name in reports_df.drop(FILE).columns]
    )
