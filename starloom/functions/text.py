"""Label cleaning. Trimming strips only leading and trailing spaces; tabs, no-break spaces and accents are kept."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column

# Labels that the statistical extracts use for a total over both sexes, trimmed and upper-cased.
TOTAL_MARKERS = ("TOTALE", "ENTRAMBI", "TOT", "TUTTI")


def fold_upper(value: ColumnOrName) -> Column:
    return F.upper(F.trim(value))


def trim_lower(value: ColumnOrName) -> Column:
    return F.lower(F.trim(value))


def null_to_empty(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(""))


def blank_to_null(value: ColumnOrName) -> Column:
    """Trim a string, returning null if the result is empty."""
    return F.nullif(F.trim(value), F.lit(""))


def blank_to_default(value: ColumnOrName, default: str) -> Column:
    """Trim a string, returning `default` if it is blank or null."""
    return F.coalesce(blank_to_null(value), F.lit(default))


def is_total(value: ColumnOrName, markers: Sequence[str] = TOTAL_MARKERS) -> Column:
    """Check whether a label is a total marker, blank or null. Never returns null."""
    return null_to_empty(fold_upper(value)).isin(*markers, "")


def format_message(template: str, *values: ColumnOrName) -> Column:
    """Fill a template's `%s` placeholders, rendering nulls as empty strings."""
    return F.format_string(
        template, *[null_to_empty(as_column(value).cast("string")) for value in values]
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lower-case words made of Unicode letters and combining marks."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
