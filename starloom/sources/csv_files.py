"""Lossless CSV reading and writing.

Files follow RFC 4180, are encoded in UTF-8 and have a header. An empty field is null and a quoted empty
field is an empty string, so no null sentinel such as `NA` or `null` is needed. There is one lossy case:
in files with CRLF line endings, Spark's reader converts a CRLF inside a field to LF.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files aren't splittable, so cap the rows per exported file to keep reads parallel.
ROWS_PER_FILE = 1_000_000

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a directory that must not already exist."""
    timestamp_options = {
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
        "timestampFormat": f"{_TIMESTAMP_FORMAT}XXX",
    }
    df.write.options(
        **_CSV_OPTIONS, **timestamp_options, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or malformed row."""
    # Spark reads any field equal to the null marker as null, even if quoted, so use one that won't occur in the data.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid4().hex)
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
