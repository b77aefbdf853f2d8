"""Column mappings from the seven published opinion extracts to a common schema."""

from pyspark.sql import DataFrame

from starloom.operators.stacking import stack_tables
from starloom.sources.layout import (
    DEGREE,
    EXTRACT,
    FREQUENCY,
    INDICATOR,
    OPINIONS,
    SEX,
    STATEMENT,
    STATUS,
    TERRITORY,
    VALUE,
    YEAR,
)
from starloom.sources.warehouse import TableReader

# Source headers that differ from the common schema, by extract. Only extracts that list DEGREE have that column.
_SOURCE_HEADERS = {
    "accettabilita_stereotipi": {
        STATEMENT: "stereotipi_sui_ruoli_di_genere,_comportamenti_nella_coppia",
        STATUS: "stato_dell'osservazione",
    },
    "accettabilita_violenza_nella_coppia": {
        STATEMENT: "stereotipi_sui_ruoli_di_genere,_comportamenti_nella_coppia",
        DEGREE: "grado_di_accettabilità",
    },
    "cosa_si_consiglierebbe_a_una_donna": {
        STATEMENT: "consigli",
        STATUS: "stato_dell'osservazione",
    },
    "indicazione_di_alcune_cause_della_violenza_nella_coppia_reg": {
        FREQUENCY: "Frequenza",
        TERRITORY: "Territorio",
        INDICATOR: "Indicatore",
        SEX: "Sesso",
        STATEMENT: "Possibili cause",
        YEAR: "TIME_PERIOD",
        VALUE: "Osservazione",
        STATUS: "Stato dell'osservazione",
    },
    "opinioni_ruoli_tradizionali": {
        STATEMENT: "stereotipi_sui_ruoli_di_genere_comportamenti_nella_coppia",
        DEGREE: "grado_di_accordo",
    },
    "opinioni_violenza_sessuali": {
        STATEMENT: "stereotipi_sui_ruoli_di_genere_comportamenti_nella_coppia",
        DEGREE: "grado_di_accordo",
    },
    "percezione_diffusione_violenza_nella_coppia": {STATEMENT: "livello_di_diffusione"},
}
EXTRACTS = tuple(_SOURCE_HEADERS)


def get_column_mapping(extract: str) -> dict[str, str]:
    """Map each common schema column present in the extract to its source header, in file order."""
    header_overrides = _SOURCE_HEADERS[extract]
    missing_columns = {EXTRACT, DEGREE} - set(header_overrides)
    return {
        name: header_overrides.get(name, name)
        for name in OPINIONS.schema.names
        if name not in missing_columns
    }


def get_extract_table_name(extract: str) -> str:
    return f"{OPINIONS.layer}/{extract}"


def union_opinion_extracts(reader: TableReader) -> DataFrame:
    """Rename the ingested extracts' source columns to match the common schema, and union the extracts."""
    renamed_dfs = {
        extract: reader.read(get_extract_table_name(extract)).toDF(
            *get_column_mapping(extract)
        )
        for extract in EXTRACTS
    }
    return stack_tables(renamed_dfs, EXTRACT).select(*OPINIONS.schema.names)
