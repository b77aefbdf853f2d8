"""Batch and streaming readers for the landing tables."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import layout
from starloom.sources.layout import LandingTable
from starloom.sources.opinion_extracts import union_opinion_extracts
from starloom.sources.warehouse import Warehouse


def _table_property(table: LandingTable) -> property:
    return property(lambda landing: landing.read(table))


@dataclass(eq=False)
class Landing:
    """Reader for a landing directory that stores each table as a `<name>.parquet` file or subdirectory.

    The directory may also be a warehouse, in which case tables ingested there from CSV take precedence.
    Each table's files are listed once, so all steps of a load see the same snapshot even as new files arrive.
    """

    spark: SparkSession
    folder: str
    _snapshots: dict[LandingTable, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    responses = _table_property(layout.RESPONSES)
    crime_reports = _table_property(layout.CRIME_REPORTS)
    calls = _table_property(layout.CALLS)
    victims = _table_property(layout.VICTIMS)
    convictions = _table_property(layout.CONVICTIONS)
    convictions_by_age = _table_property(layout.CONVICTIONS_BY_AGE)
    opinions = _table_property(layout.OPINIONS)
    population = _table_property(layout.POPULATION)
    extract_lines = _table_property(layout.EXTRACT_LINES)
    provinces = _table_property(layout.PROVINCES)
    territories = _table_property(layout.TERRITORIES)
    corrections = _table_property(layout.CORRECTIONS)

    def read(self, table: LandingTable) -> DataFrame:
        if table not in self._snapshots:
            self._snapshots.setdefault(table, self._open(table))
        return self._snapshots[table]

    def stream(self, table: LandingTable, max_bytes_per_batch: int) -> DataFrame:
        """Stream the table's Parquet files as they arrive, including files with old modification times."""
        reader = self.spark.readStream.schema(table.schema)
        reader = reader.options(
            maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
        )
        # The file source accepts a directory or a glob but not a single file, so wrap the name in a glob.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def _open(self, table: LandingTable) -> DataFrame:
        ingested_tables = self._warehouse.names(table.layer)
        if table.stored_as in ingested_tables:
            return self._warehouse.read(table.stored_as)
        if table is layout.OPINIONS and ingested_tables:
            return union_opinion_extracts(self._warehouse)
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )
