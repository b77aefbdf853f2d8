"""Ingest raw conviction extracts line by line and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.landing import Landing
from starloom.sources.layout import CONVICTIONS, EXTRACT_LINES
from starloom.sources.lines import OK, parse_lines, read_lines
from starloom.sources.warehouse import Warehouse

FILE, LINE_NO, LINE = EXTRACT_LINES.schema.names
LANDING_TABLE = f"{EXTRACT_LINES.layer}/lt_estratti"
QUARANTINE_TABLE = f"{EXTRACT_LINES.layer}/et_estratti"


def parse_extracts(lines: DataFrame) -> DataFrame:
    """Skip each file's header and parse the remaining lines into typed columns and a status."""
    return parse_lines(lines.filter(F.col(LINE_NO) > 1), LINE, CONVICTIONS.schema)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == OK).select(
        FILE, LINE_NO, *CONVICTIONS.schema.names
    )


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") != OK).select(FILE, LINE_NO, "status", LINE)


def load_extract_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the landing and quarantine tables and return their union with each line's parse status."""
    parsed = parse_extracts(lines)
    with warehouse.load() as load:
        valid, quarantined = load.replace_all(
            {
                LANDING_TABLE: filter_valid_lines(parsed),
                QUARANTINE_TABLE: filter_rejected_lines(parsed),
            }
        )
    outcomes = valid.withColumn("status", F.lit(OK)).unionByName(
        quarantined, allowMissingColumns=True
    )
    return outcomes.select(FILE, LINE_NO, "status", *CONVICTIONS.schema.names)


def load_extract_files(warehouse: Warehouse, location: str) -> DataFrame:
    """Read the text files at `location` and load them with `load_extract_lines`."""
    return load_extract_lines(
        warehouse, read_lines(warehouse.spark, location).toDF(FILE, LINE_NO, LINE)
    )


def load_conviction_extracts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the conviction extracts into a typed landing table and quarantine malformed lines."""
    return load_extract_lines(
        Warehouse(spark, warehouse_dir), Landing(spark, source_dir).extract_lines
    )
