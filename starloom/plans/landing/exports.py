"""Ingest clean CSV exports into the landing layer unchanged. Any invalid header or row fails the load."""

from pyspark.sql import DataFrame

from starloom.sources.csv_files import read_csv
from starloom.sources.layout import (
    GENDER,
    OPINIONS,
    RESPONSES,
    SUBMITTED_AT,
    LandingTable,
)
from starloom.sources.opinion_extracts import (
    EXTRACTS,
    get_column_mapping,
    get_extract_table_name,
    union_opinion_extracts,
)
from starloom.sources.warehouse import Warehouse

# CSV headers for the columns that the form tool names differently.
FORM_TITLES = {SUBMITTED_AT: "Timestamp", GENDER: "Genere"}


def load_csv_export(
    warehouse: Warehouse, location: str, table: LandingTable
) -> DataFrame:
    """Overwrite a landing table with a CSV export that matches its schema."""
    with warehouse.load() as load:
        return load.replace(
            table.stored_as, read_csv(load.spark, location, table.schema)
        )


def load_questionnaire_export(warehouse: Warehouse, location: str) -> DataFrame:
    """Clear the questionnaire landing layer and load the responses exported by the form tool."""
    column_mapping = {
        name: FORM_TITLES.get(name, name) for name in RESPONSES.schema.names
    }
    responses = read_csv(
        warehouse.spark, location, RESPONSES.titled(column_mapping)
    ).toDF(*column_mapping)
    with warehouse.load() as load:
        load.empty(RESPONSES.layer)
        return load.replace(RESPONSES.stored_as, responses)


def load_opinion_exports(warehouse: Warehouse, location: str) -> DataFrame:
    """Load each `<location>/<extract>` directory into its own landing table and return their union."""
    schemas = {
        extract: OPINIONS.titled(get_column_mapping(extract)) for extract in EXTRACTS
    }
    exports = {
        get_extract_table_name(extract): read_csv(
            warehouse.spark, f"{location}/{extract}", schema
        )
        for extract, schema in schemas.items()
    }
    with warehouse.load() as load:
        load.replace_all(exports)
    return union_opinion_extracts(warehouse)
