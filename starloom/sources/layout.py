"""Landing table schemas, and the column names and labels that jobs rely on."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of the statistical tables.
TERRITORY = "territorio"
SEX = "sesso"
YEAR = "time_period"
VALUE = "osservazione"
IMPORTED_AT = "importato_il"
INDICATOR = "indicatore"
AGE = "eta"
REPORTED_OFFENCE = "tipo_di_delitto"
CONVICTED_OFFENCE = "tipo_di_reato"
OFFENDER_AGE = "eta_del_condannato_al_momento_del_reato"
REASON = "motivi_della_chiamata"
REGION = "regione"
AREA = "nome_area"
PROVINCE = "provincia"

# Columns specific to the opinions table.
EXTRACT = "tavola"
FREQUENCY = "frequenza"
STATEMENT = "voce"
DEGREE = "grado"
STATUS = "stato_dell_osservazione"

# Labels of the statistical tables.
TOTAL = "Totale"
MEN = "Maschi"
WOMEN = "Femmine"
ITALY = "Italia"
ABROAD = "Estero"
AREAS = ("Nord-ovest", "Nord-est", "Centro", "Sud", "Isole")

# Columns of the questionnaire.
RESPONSE_ID = "id_riga"
SUBMITTED_AT = "inviato_il"
GENDER = "genere"
AGE_BAND = "fascia_eta"
HOME = "provincia_domicilio"
COMPANY_SIZE = "grandezza_azienda"
TENURE = "durata_lavoro_in_azienda"
WORKPLACE = "provincia_ultimo_lavoro"
SAW_DISCRIMINATION = "vittima_o_testimone_discriminazione_in_azienda"
DISCRIMINATION_KINDS = "tipo_discriminazione"
SAW_VIOLENCE = "vittima_o_testimone_violenza_in_azienda"
VIOLENCE_KINDS = "tipo_violenza"
TRAINING = "presenza_formazione_antidiscriminazione_in_azienda"
RULES = "presenza_regolamenti_antidiscriminazione"

ANSWER_COLUMNS = (
    GENDER,
    AGE_BAND,
    HOME,
    COMPANY_SIZE,
    TENURE,
    WORKPLACE,
    SAW_DISCRIMINATION,
    DISCRIMINATION_KINDS,
    SAW_VIOLENCE,
    VIOLENCE_KINDS,
    TRAINING,
    RULES,
)
FORM_COLUMNS = (SUBMITTED_AT, *ANSWER_COLUMNS)
PLACE_COLUMNS = (HOME, WORKPLACE)
MULTI_SELECT_COLUMNS = (DISCRIMINATION_KINDS, VIOLENCE_KINDS)
SINGLE_CHOICE_COLUMNS = tuple(
    column
    for column in ANSWER_COLUMNS
    if column not in PLACE_COLUMNS + MULTI_SELECT_COLUMNS
)

# Predefined options for the multi-select questions. Any other value is a free-text answer.
FORM_OPTIONS = {
    DISCRIMINATION_KINDS: (
        "Disabilità",
        "Età",
        "Fede",
        "Genere",
        "Maternità o paternità",
        "Orientamento",
        "Origine",
        "Paga diversa",
    ),
    VIOLENCE_KINDS: (
        "Controllo dell'orario",
        "Economica",
        "Fisica",
        "In rete",
        "Isolamento",
        "Psicologica",
        "Sessuale",
        "Verbale",
    ),
}


@dataclass(frozen=True, eq=False)
class LandingTable:
    """A raw input table definition, including the warehouse layer it is stored in when ingested from CSV."""

    layer: str
    name: str
    schema: StructType

    @property
    def stored_as(self) -> str:
        return f"{self.layer}/{self.name}"

    def titled(self, column_mapping: Mapping[str, str]) -> StructType:
        """Build a source file's schema from a mapping of this table's column names to the file's headers."""
        return StructType(
            [
                StructField(header, self.schema[name].dataType)
                for name, header in column_mapping.items()
            ]
        )


def _define_table(subject: str, name: str, *columns: str | StructField) -> LandingTable:
    """Define a landing table with nullable columns. Columns given only by name default to string type."""
    fields = [
        StructField(column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return LandingTable(f"landing/{subject}", name, StructType(fields))


def _bigint_field(name: str) -> StructField:
    return StructField(name, LongType())


_YEAR_FIELD = StructField(YEAR, IntegerType())
_COUNT_FIELD = _bigint_field(VALUE)
_SHARE_FIELD = StructField(VALUE, DecimalType(5, 1))
_IMPORTED_AT_FIELD = StructField(IMPORTED_AT, TimestampNTZType())

RESPONSES = _define_table(
    "questionnaire",
    "lt_sondaggio",
    _bigint_field(RESPONSE_ID),
    *FORM_COLUMNS,
    _IMPORTED_AT_FIELD,
)
CRIME_REPORTS = _define_table(
    "statistics",
    "lt_denunce_delitti",
    TERRITORY,
    INDICATOR,
    REPORTED_OFFENCE,
    SEX,
    AGE,
    _YEAR_FIELD,
    _COUNT_FIELD,
    _IMPORTED_AT_FIELD,
)
CALLS = _define_table(
    "statistics",
    "lt_chiamate_vittime",
    TERRITORY,
    SEX,
    REASON,
    _YEAR_FIELD,
    _COUNT_FIELD,
    _IMPORTED_AT_FIELD,
)
VICTIMS = _define_table(
    "statistics", "lt_vittime", TERRITORY, SEX, REASON, _YEAR_FIELD, _COUNT_FIELD
)
CONVICTIONS = _define_table(
    "statistics",
    "lt_condanne_reati_violenti",
    TERRITORY,
    CONVICTED_OFFENCE,
    SEX,
    _YEAR_FIELD,
    _COUNT_FIELD,
)
CONVICTIONS_BY_AGE = _define_table(
    "statistics",
    "lt_condanne",
    TERRITORY,
    CONVICTED_OFFENCE,
    OFFENDER_AGE,
    SEX,
    _YEAR_FIELD,
    _bigint_field("numero_condanne"),
)
POPULATION = _define_table(
    "statistics", "lt_popolazione", TERRITORY, SEX, AGE, _YEAR_FIELD, _COUNT_FIELD
)
OPINIONS = _define_table(
    "opinions",
    "lt_opinioni",
    EXTRACT,
    FREQUENCY,
    TERRITORY,
    INDICATOR,
    SEX,
    STATEMENT,
    DEGREE,
    _YEAR_FIELD,
    _SHARE_FIELD,
    STATUS,
)
EXTRACT_LINES = _define_table(
    "extracts", "estratti_csv", "nome_file", _bigint_field("n_riga"), "riga"
)
PROVINCES = _define_table("lookups", "province_italiane", PROVINCE, "sigla")
TERRITORIES = _define_table(
    "lookups",
    "mapping_territori",
    _bigint_field("ids_provincia"),
    "sigla_territorio",
    TERRITORY,
    REGION,
    AREA,
)
CORRECTIONS = _define_table("lookups", "man_mapping_province", "originale", "corretto")

STATISTICS_TABLES = (
    OPINIONS,
    VICTIMS,
    CALLS,
    CRIME_REPORTS,
    CONVICTIONS,
    CONVICTIONS_BY_AGE,
)
TABLES = (
    RESPONSES,
    *STATISTICS_TABLES,
    POPULATION,
    EXTRACT_LINES,
    PROVINCES,
    TERRITORIES,
    CORRECTIONS,
)
