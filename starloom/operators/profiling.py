"""Profiling of text columns. Values are counted first, so later steps process only distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import fold_upper
from starloom.operators.stacking import unpivot_columns
from starloom.sources.seeds import create_seed_table


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (`n_rows`) per `column_name` and `value`, including nulls, in a single scan."""
    unpivoted = unpivot_columns(df, columns, "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))


def mode_sort_key(count_col: str, value_col: str) -> Column:
    """Build a struct whose minimum holds the most frequent value, breaking ties by smallest value."""
    return F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, blank, padded and distinct counts, maximum length and mode."""
    placeholder_rows = [(name, None, 0) for name in columns]
    placeholders = create_seed_table(
        df.sparkSession,
        placeholder_rows,
        "column_name string, value string, n_rows bigint",
    )
    value, trimmed = F.col("value"), F.trim("value")
    mode = F.min(F.when(value.isNotNull(), mode_sort_key("n_rows", "value")))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))

    return (
        value_counts(df, columns)
        .unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(trimmed == "").alias("n_blank"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias("n_padded"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            (-mode["rarity"]).alias("top_rows"),
        )
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each `spelling` that differs from another only by case or padding, with the most frequent as `preferred`."""
    label_window = Window.partitionBy("column_name", fold_upper("value"))
    spellings = value_counts(df, columns).filter(F.isnotnull("value"))
    variants = spellings.select(
        "column_name",
        F.col("value").alias("spelling"),
        "n_rows",
        F.min(mode_sort_key("n_rows", "value"))
        .over(label_window)["value"]
        .alias("preferred"),
        F.count("*").over(label_window).alias("n_spellings"),
    )
    return variants.filter(F.col("n_spellings") > 1).drop("n_spellings")
