"""Upserts and version history for late-arriving and revised crime reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import start_of_day
from starloom.operators.cells import (
    cell_changes,
    cell_history,
    current_cells,
    merge_cells,
    versions_as_of,
)
from starloom.operators.dimensions import Dimension, track_members
from starloom.operators.integrity import find_duplicate_keys, require_no_violations
from starloom.operators.reconciliation import checksum
from starloom.operators.stacking import unpivot_columns
from starloom.plans.crime import CELL_KEY, SERIES_KEY
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import IMPORTED_AT, REPORTED_OFFENCE, VALUE, YEAR
from starloom.sources.warehouse import Warehouse

CURRENT_REPORTS_TABLE = "history/crime/denunce_correnti"
REPORT_VERSIONS_TABLE = "history/crime/denunce_versioni"
_VERSIONS_SOURCE = f"{REPORT_VERSIONS_TABLE}/source"
STABLE_OFFENCES = Dimension(
    "history/crime/dim_tipo_delitto", "ids_tipo_delitto", REPORTED_OFFENCE
)


def upsert_reports(warehouse: Warehouse, reports: DataFrame) -> None:
    """Upsert reports into the current reports table, overwriting only the affected year partitions."""
    with warehouse.load() as load:
        cells = current_cells(reports, CELL_KEY, VALUE, IMPORTED_AT)
        if load.has(CURRENT_REPORTS_TABLE):
            updates = materialize(cells)
            existing = load.read_partitions(CURRENT_REPORTS_TABLE, updates, YEAR)
            cells = merge_cells(existing, updates, CELL_KEY, VALUE, IMPORTED_AT)
        load.replace_partitions(CURRENT_REPORTS_TABLE, cells, YEAR)


def append_new_offences(warehouse: Warehouse, reports: DataFrame) -> None:
    """Add new offences from the reports to the dimension table, preserving existing surrogate keys."""
    table = STABLE_OFFENCES.table
    with warehouse.load() as load:
        existing = load.read(table) if load.has(table) else None
        updated = load.replace(
            table, track_members(existing, reports, STABLE_OFFENCES, IMPORTED_AT)
        )
        unique_cols = {
            name: F.col(name).cast("string")
            for name in (STABLE_OFFENCES.key, STABLE_OFFENCES.label)
        }
        duplicates = find_duplicate_keys(
            unpivot_columns(updated, unique_cols, "column", "value"),
            ["column", "value"],
        )
        require_no_violations(duplicates, f"{table} repeats a key or a label")


def crime_reports_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Upsert reports imported on or after `since` into a table with one row per cell.

    If the table does not exist, it is initialized from the earlier reports.
    """
    reports = Landing(spark, source_dir).crime_reports
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(CURRENT_REPORTS_TABLE):
        upsert_reports(
            warehouse, reports.filter(F.col(IMPORTED_AT) < start_of_day(since))
        )
    upsert_reports(warehouse, reports.filter(F.col(IMPORTED_AT) >= start_of_day(since)))
    return warehouse.read(CURRENT_REPORTS_TABLE)


def load_offence_dimension_incrementally(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: date = date(2020, 1, 1),
) -> DataFrame:
    """Update the offence dimension from reports imported on or after `since`, preserving existing keys.

    If the dimension does not exist, it is initialized from the earlier reports.
    """
    reports = Landing(spark, source_dir).crime_reports
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(STABLE_OFFENCES.table):
        append_new_offences(
            warehouse, reports.filter(F.col(IMPORTED_AT) < start_of_day(since))
        )
    append_new_offences(
        warehouse, reports.filter(F.col(IMPORTED_AT) >= start_of_day(since))
    )
    return warehouse.read(STABLE_OFFENCES.table)


def crime_reports_revision_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the full version history of each cell to support point-in-time queries."""
    reports = Landing(spark, source_dir).crime_reports
    with Warehouse(spark, warehouse_dir).load() as load:
        load.notes[_VERSIONS_SOURCE] = _compute_fingerprint(reports)
        return load.replace(
            REPORT_VERSIONS_TABLE,
            cell_history(reports, CELL_KEY, VALUE, IMPORTED_AT, SERIES_KEY),
        )


def crime_reports_snapshot_diff(
    spark: SparkSession, source_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """List the cells added or revised on or after `since`."""
    return cell_changes(
        Landing(spark, source_dir).crime_reports,
        CELL_KEY,
        VALUE,
        IMPORTED_AT,
        start_of_day(since),
    )


def crime_reports_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = date(2024, 1, 1),
) -> DataFrame:
    """Return each cell as of the start of `day`, rebuilding the history table if it is missing or stale."""
    warehouse = Warehouse(spark, warehouse_dir)
    reports = Landing(spark, source_dir).crime_reports
    if not warehouse.has(REPORT_VERSIONS_TABLE) or warehouse.note(
        _VERSIONS_SOURCE
    ) != _compute_fingerprint(reports):
        crime_reports_revision_history(spark, source_dir, warehouse.root)
    versions = versions_as_of(warehouse.read(REPORT_VERSIONS_TABLE), start_of_day(day))
    return versions.select(
        *CELL_KEY, "version_no", VALUE, F.isnotnull("valid_to").alias("revised_since")
    )


def summarize_crime_report_imports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, late-arriving and revised cells per import. A new cell for year Y is late after year Y + 1."""
    versions = cell_history(
        Landing(spark, source_dir).crime_reports, CELL_KEY, VALUE, IMPORTED_AT
    )
    is_new = F.col("version_no") == 1
    return versions.groupBy(F.col("valid_from").alias(IMPORTED_AT)).agg(
        F.count_if(is_new).alias("n_new"),
        F.count_if(is_new & (F.col(YEAR) < F.year("valid_from") - 1)).alias("n_late"),
        F.count_if(~is_new).alias("n_revised"),
    )


def _compute_fingerprint(reports: DataFrame) -> str:
    """Combine the row count and sum of row hashes to detect inserted, deleted or updated reports."""
    return ":".join(map(str, checksum(reports)))
