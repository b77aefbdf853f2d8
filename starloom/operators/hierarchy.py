"""Resolve labels from mixed hierarchy levels, such as provinces, regions and countries in one column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fold_upper
from starloom.operators.joins import coalesce_lookups, join_lookup


def build_level_lookup(*level_dfs: DataFrame) -> DataFrame:
    """Map each trimmed, uppercase name to its parent. Levels are (name, parent) tables, lowest first."""
    renamed_dfs = [level_df.toDF("name", "parent") for level_df in level_dfs]
    return coalesce_lookups(
        *[level_df.select(fold_upper("name"), "parent") for level_df in renamed_dfs]
    )


def resolve_hierarchy(
    df: DataFrame,
    label_col: str,
    levels: Mapping[str, DataFrame],
    level_col: str,
    parent_col: str,
    how: str = "inner",
) -> DataFrame:
    """Add each label's first matching level and its parent, ignoring case and surrounding spaces.

    Each level is a (name, parent) table; the parent may be null. An inner join drops rows with
    unmatched labels and a left join keeps them. Rows are never duplicated or aggregated.
    """
    wrapped_dfs = [
        level_df.toDF("name", "parent").select("name", F.struct("parent"))
        for level_df in levels.values()
    ]
    lookup_df = build_level_lookup(*wrapped_dfs).select(
        "spelling",
        F.get(F.lit(list(levels)), "choice").alias(level_col),
        F.col("meaning.parent").alias(parent_col),
    )
    return join_lookup(df, lookup_df, {"spelling": fold_upper(label_col)}, how)
