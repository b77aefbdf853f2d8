"""Crimes reported to the police: the largest and most frequently revised table."""

from starloom.sources.layout import (
    AGE,
    INDICATOR,
    REPORTED_OFFENCE,
    SEX,
    TERRITORY,
    YEAR,
)

SERIES_KEY = (TERRITORY, INDICATOR, REPORTED_OFFENCE, SEX, AGE)
CELL_KEY = (*SERIES_KEY, YEAR)
REPORT_COUNT = "numero_denunce"
