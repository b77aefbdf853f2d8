"""Union and unpivot helpers for processing several tables or columns with one scan and one shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def stack_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the tables, recording each row's source table in `source_col`."""
    return union_all(
        df.select(F.lit(table_name).alias(source_col), "*")
        for table_name, df in tables.items()
    )


def unpivot_columns(
    df: DataFrame,
    columns: Mapping[str, ColumnOrName] | Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` to long format, with names in `name_col` and values, including nulls, in `value_col`."""
    if isinstance(columns, Mapping):
        df = df.select(
            *keep, *[as_column(column).alias(name) for name, column in columns.items()]
        )
    return df.unpivot(
        list(keep), [f"`{name}`" for name in columns], name_col, value_col
    )
