"""Line-by-line CSV parsing, so a malformed line can be quarantined without failing or misaligning the file."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from starloom.operators.numbering import number_rows

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"
NULL_MARKER = r"\N"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. The quantifiers are
# possessive so that a field of any length is matched without recursion.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (`file`, `line_no`, `line`), numbered from 1 per file. Large files are read in splits."""
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    numbered_df = number_rows(
        lines_df, "line_no", order_by=["split", "position"], within=["file"]
    )
    return numbered_df.select("file", "line_no", "line")


def parse_lines(lines_df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse CSV lines into the string and integer columns of `schema`, and add a `status` column.

    Lines with invalid quoting or the wrong field count are `bad_shape`. Lines with a malformed or
    out-of-range integer are `bad_number`. Parsed columns are null unless the status is `ok`.
    """
    line = F.col(column)
    line_pattern = (
        rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(schema) - 1}}}(?:{_FIELD_PATTERN})\z"
    )
    raw_fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(line_pattern),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )
    split_df = _with_column_evaluated_once(lines_df, "_fields", raw_fields)
    decoded_fields = F.array(
        *[_decode_field(F.get("_fields", index)) for index in range(len(schema))]
    )
    split_df = _with_column_evaluated_once(
        split_df, "_texts", F.when(F.size("_fields") == len(schema), decoded_fields)
    )

    typed_columns, cast_failures = {}, [F.lit(False)]
    for index, field in enumerate(schema):
        text = F.get("_texts", index)
        typed_columns[field.name] = _cast_field(text, field)
        if field.dataType != StringType():
            cast_failures.append((text != "") & typed_columns[field.name].isNull())
    status = (
        F.when(F.isnull("_texts"), BAD_SHAPE)
        .when(reduce(or_, cast_failures), BAD_NUMBER)
        .otherwise(OK)
    )
    output_columns = {
        name: F.when(F.col("status") == OK, value)
        for name, value in typed_columns.items()
    }
    return (
        split_df.withColumn("status", status)
        .withColumns(output_columns)
        .drop("_fields", "_texts")
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that filter pushdown can't duplicate its expression."""
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def _decode_field(field: Column) -> Column:
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    text = F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.when(~field.isin(NULL_MARKER, f'"{NULL_MARKER}"'), text)


def _cast_field(text: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return text
    if not isinstance(field.dataType, IntegralType):
        raise TypeError(f"{field.name} is neither text nor a whole number")
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(field.dataType))
