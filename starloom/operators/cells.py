"""Deduplicate, upsert and version published figures that include duplicates, late arrivals and revisions.

A cell is one combination of label values, compared null-safely. Its current value comes from its latest
import; ties within an import go to the largest value, with null sorting lowest. Every operator here
pre-aggregates heavily duplicated cells before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.times import composite_sort_key
from starloom.operators.grouping import merge_groups, shuffle_groups
from starloom.operators.joins import join_lookup
from starloom.operators.label_codes import BLOCK, LabelCodes
from starloom.operators.numbering import number_rows
from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import fits_broadcast, is_plain_scan

MAX_WINDOW_ROWS = 100_000


def partition_window(*labels: str) -> WindowSpec:
    """Return a window partitioned by `labels`, for groups that are small after aggregation.

    The leading hash does not change the grouping. It lets the sort compare one number instead of long
    strings that mostly share a prefix.
    """
    return Window.partitionBy(F.xxhash64(*labels), *labels)


def current_cells(
    rows: DataFrame,
    labels: Sequence[str],
    value_col: str,
    time_col: str,
    series: Sequence[str] = (),
) -> DataFrame:
    """Return one row per cell, with its current value in `value_col` and its latest import time in `time_col`.

    `series` lists labels that only a few cells share. Grouping the result by them needs no further shuffle.
    """
    projected = rows.select(*labels, value_col, time_col)
    return merge_groups(
        projected,
        series or labels,
        lambda df: _deduplicate_cells(df, labels, value_col, time_col),
    )


def _deduplicate_cells(
    rows: DataFrame, labels: Sequence[str], value_col: str, time_col: str
) -> DataFrame:
    ranked = rows.withColumn("_precedence", composite_sort_key(time_col, value_col))
    return ranked.groupBy(*labels).agg(
        F.max_by(value_col, "_precedence").alias(value_col),
        F.max(time_col).alias(time_col),
    )


def merge_cells(
    target: DataFrame,
    changes: DataFrame,
    labels: Sequence[str],
    value_col: str,
    time_col: str,
) -> DataFrame:
    """Upsert changes into a table with one row per cell. The operation is idempotent.

    If the changes are small enough to broadcast, unmatched target rows are not shuffled.
    """
    if not fits_broadcast(changes):
        return current_cells(target.unionByName(changes), labels, value_col, time_col)
    changed_hashes = F.broadcast(changes.select(F.xxhash64(*labels).alias("_changed")))
    # Hash collisions are harmless: a falsely matched cell has no changes to merge, so it stays the same.
    is_changed = F.xxhash64(*labels) == F.col("_changed")
    matched, unmatched = [
        target.join(changed_hashes, is_changed, how)
        for how in ("left_semi", "left_anti")
    ]
    return unmatched.unionByName(
        current_cells(matched.unionByName(changes), labels, value_col, time_col)
    )


def cell_history(
    rows: DataFrame,
    labels: Sequence[str],
    value_col: str,
    time_col: str,
    series: Sequence[str] = (),
) -> DataFrame:
    """Build each cell's SCD Type 2 history: `version_no`, value, `valid_from` and `valid_to` (null if current).

    An import starts a new version only if it changes the value. A cell has at most one row per import, so
    a window is used when the table has few distinct import times; otherwise each cell is spread across tasks.
    `series` lists labels that only a few cells share. They are encoded as one number for the shuffle and
    sort, which also keeps their cells adjacent so that the labels compress well on disk.
    """
    imports = rows.select(*labels, F.col(time_col).alias("valid_from"), value_col)
    if not is_plain_scan(imports):
        imports = materialize(imports)
    codes = LabelCodes.of(imports, series or labels)
    encoded = codes.encode(imports)
    key_cols = encoded.drop("valid_from", value_col).columns

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols, "valid_from").agg(
            F.max(value_col).alias(value_col)
        )

    if imports.agg(F.approx_count_distinct("valid_from")).first()[0] <= MAX_WINDOW_ROWS:
        versions = _versions_by_window(
            merge_groups(encoded, [BLOCK], deduplicate), key_cols, value_col
        )
    else:
        versions = _versions_by_position(
            merge_groups(encoded, [*key_cols, "valid_from"], deduplicate),
            key_cols,
            value_col,
        )
    return codes.decode(versions).select(
        *labels, F.col("version_no").cast("int"), value_col, "valid_from", "valid_to"
    )


def _versions_by_window(
    imports: DataFrame, labels: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*labels).orderBy("valid_from")
    is_new_version = F.isnull(F.lag("valid_from").over(window)) | ~F.equal_null(
        value_col, F.lag(value_col).over(window)
    )
    versions = imports.withColumn("_opens", is_new_version).filter("_opens")
    return versions.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def _versions_by_position(
    imports: DataFrame, labels: Sequence[str], value_col: str
) -> DataFrame:
    """Build the same versions as `_versions_by_window`, finding adjacent rows by joining on a global row number."""
    row_number = F.col("_place")
    join_keys = ["_place", *labels]

    def add_row_numbers(rows: DataFrame) -> DataFrame:
        return number_rows(
            rows.drop("_place"),
            "_place",
            order_by=[*labels, "valid_from"],
            aggregated=True,
        )

    imports = add_row_numbers(imports)
    previous = imports.drop("valid_from").withColumn("_place", row_number + 1)
    versions = add_row_numbers(
        join_lookup(
            imports,
            previous,
            [*join_keys, value_col],
            "left_anti",
            null_safe=[*labels, value_col],
        )
    )
    next_versions = versions.select(
        (row_number - 1).alias("_place"), *labels, F.col("valid_from").alias("valid_to")
    )
    history = join_lookup(versions, next_versions, join_keys, "left", null_safe=labels)
    first_rows = versions.groupBy(*labels).agg(F.min(row_number).alias("_first"))
    return join_lookup(history, first_rows, labels, null_safe=labels).withColumn(
        "version_no", row_number - F.col("_first") + 1
    )


def versions_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the version of each cell that was valid at `as_of`."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    )


def cell_changes(
    rows: DataFrame, labels: Sequence[str], value_col: str, time_col: str, since: Column
) -> DataFrame:
    """Return the cells `added` or `revised` at or after `since`, with `old_value`, `new_value` and `delta`.

    Only cells imported since then can have changed. Each task keeps its partition of those cells in memory
    and streams all other rows. One aggregation computes both the old and new state, avoiding a snapshot join.
    """
    is_earlier = F.col(time_col) < since
    key_cols = ["_hash", *labels]

    def deduplicate_per_state(df: DataFrame) -> DataFrame:
        return _deduplicate_cells(
            df.withColumn("_earlier", is_earlier),
            [*key_cols, "_earlier"],
            value_col,
            time_col,
        ).drop("_earlier")

    hashed = rows.select(
        F.xxhash64(*labels).alias("_hash"), *labels, value_col, time_col
    )
    shuffled = shuffle_groups(hashed, ["_hash"], deduplicate_per_state)
    # Hash collisions are harmless: a falsely matched cell shows no change and is filtered out below.
    recent_hashes = shuffled.filter(~is_earlier).select("_hash").distinct()
    cells = (
        # A sort-merge join would sort, and therefore buffer, all of a task's rows.
        shuffled.join(recent_hashes.hint("shuffle_hash"), "_hash")
        .withColumn("_precedence", composite_sort_key(time_col, value_col))
        .groupBy(*key_cols)
        .agg(
            F.max(is_earlier).alias("_existed"),
            F.max_by(value_col, F.when(is_earlier, F.col("_precedence"))).alias(
                "old_value"
            ),
            F.max_by(value_col, "_precedence").alias("new_value"),
        )
    )
    old, new = F.col("old_value"), F.col("new_value")
    change_kind = F.when(~F.col("_existed"), "added").when(
        ~old.eqNullSafe(new), "revised"
    )
    changes = cells.select(
        *labels, change_kind.alias("change_kind"), old, new, (new - old).alias("delta")
    )
    return changes.filter(F.isnotnull("change_kind"))


def pivot_max(
    rows: DataFrame,
    labels: Sequence[str],
    pivot_col: str,
    names: Mapping[str, str],
    value_col: str,
) -> DataFrame:
    """Group by `labels` and pivot on `pivot_col`, taking the maximum of `value_col`.

    `names` maps pivot values to output column names. Rows with any other pivot value are ignored.
    """
    pivot_key = F.col(pivot_col)
    max_exprs = [
        F.max(F.when(pivot_key == key, F.col(value_col))).alias(name)
        for key, name in names.items()
    ]
    return rows.filter(pivot_key.isin(*names)).groupBy(*labels).agg(*max_exprs)
