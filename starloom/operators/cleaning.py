"""Standardize manually entered values using an official reference list and a corrections table.

Throughout, `official_df` has two columns (name, code) and `corrections_df` has two columns (invalid
value, corrected value), both read by position. A correction with a null corrected value is pending.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import trim_lower, format_message
from starloom.operators.joins import coalesce_lookups, join_lookup, translate
from starloom.operators.stacking import unpivot_columns
from starloom.runtime.scratch import materialize

ENTERED_COLUMN = "typed"


def normalize_entered_values(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into a single `typed` column of trimmed, lowercase values."""
    return unpivot_columns(df, columns, "_column", ENTERED_COLUMN, keep_columns).select(
        trim_lower(ENTERED_COLUMN).alias(ENTERED_COLUMN), *keep_columns
    )


def count_entered_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct `typed` value as `n_answers`, including nulls and empty strings."""
    return (
        normalize_entered_values(df, columns)
        .groupBy(ENTERED_COLUMN)
        .agg(F.count("*").alias("n_answers"))
    )


def build_official_lookup(official_df: DataFrame) -> DataFrame:
    """Map lowercase names and codes to official names. Names take precedence over codes."""
    name_col, code_col = official_df.columns
    return coalesce_lookups(
        official_df.select(F.lower(name_col), name_col),
        official_df.select(F.lower(code_col), name_col),
    )


def validate_values(
    df: DataFrame, columns: Sequence[str], official_df: DataFrame
) -> DataFrame:
    """Return distinct (`value`, `err`) pairs: the official name if matched, else the normalized value with `err` set."""
    entered_df = normalize_entered_values(df, columns).distinct()
    joined_df = translate(
        entered_df, ENTERED_COLUMN, build_official_lookup(official_df), "name"
    )
    return joined_df.select(
        F.coalesce("name", ENTERED_COLUMN).alias("value"), F.isnull("name").alias("err")
    ).distinct()


def filter_unofficial(df: DataFrame, official_df: DataFrame) -> DataFrame:
    """Return rows whose `typed` value matches neither an official name nor a code."""
    official_values_df = build_official_lookup(official_df).select("spelling")
    return join_lookup(
        df, official_values_df, {"spelling": ENTERED_COLUMN}, "left_anti"
    )


def filter_uncorrected(
    df: DataFrame, column: str, corrections_df: DataFrame
) -> DataFrame:
    """Return rows whose value has no correction, or only pending ones."""
    corrected_values_df = (
        corrections_df.toDF("wrong", "right").dropna().select("wrong").distinct()
    )
    return join_lookup(df, corrected_values_df, {"wrong": column}, "left_anti")


def filter_unresolved(
    df: DataFrame, official_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return rows whose `typed` value is neither official nor corrected."""
    return filter_uncorrected(
        filter_unofficial(df, official_df), ENTERED_COLUMN, corrections_df
    )


def apply_value_corrections(
    validated_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Replace each invalid `value` with its corrections (including null ones), or drop it if it has none."""
    lookup_df = (
        corrections_df.toDF("wrong", "right")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    joined_df = join_lookup(
        validated_df.toDF("value", "err"), lookup_df, {"wrong": "value"}, "left"
    )
    is_invalid = F.col("err")
    corrected_value = F.when(is_invalid, F.col("right")).otherwise(F.col("value"))
    return joined_df.filter(~is_invalid | F.col("listed")).select(
        corrected_value.alias("value")
    )


def build_error_table(
    validated_df: DataFrame, corrections_df: DataFrame, template: str
) -> DataFrame:
    """Build an error `message` for each missing or pending correction of an invalid `value`."""
    invalid_df = validated_df.toDF("value", "err").filter("err")
    joined_df = join_lookup(
        invalid_df, corrections_df.toDF("wrong", "right"), {"wrong": "value"}, "left"
    )
    unresolved_df = joined_df.filter(F.isnull("right"))
    return unresolved_df.select(
        "value", format_message(template, "value").alias("message")
    )


def build_correction_lookup(
    members_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Map lowercase values to member keys, preferring a direct label match over a corrected one.

    `members_df` has two columns (key, label). All matching is case-insensitive.
    """
    key_col, label_col = members_df.columns
    direct_df = members_df.select(F.lower(label_col).alias("spelling"), key_col)
    pairs_df = corrections_df.toDF("wrong", "right")
    corrected_df = join_lookup(
        pairs_df, direct_df, {"spelling": F.lower("right")}
    ).select(F.lower("wrong"), key_col)
    return coalesce_lookups(direct_df, corrected_df)


def expand_codes(
    df: DataFrame, columns: Sequence[str], official_df: DataFrame
) -> DataFrame:
    """Trim `columns` and replace codes with official names, ignoring case. Other values are only trimmed."""
    name_col, code_col = official_df.columns
    lookup_df = materialize(
        coalesce_lookups(official_df.select(F.lower(code_col), name_col))
    )
    for column in columns:
        joined_df = translate(df, trim_lower(column), lookup_df, "_name")
        df = joined_df.withColumn(column, F.coalesce("_name", F.trim(column))).drop(
            "_name"
        )
    return df
