"""Incremental crime report totals that account for late-arriving data and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.functions.times import composite_sort_key
from starloom.operators.joins import join_lookup
from starloom.operators.stacking import union_all
from starloom.plans.crime import REPORT_COUNT
from starloom.plans.crime.geography import TOTAL_CELL_KEY, filter_sex_and_age_totals
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    CRIME_REPORTS,
    IMPORTED_AT,
    INDICATOR,
    TERRITORY,
    VALUE,
    YEAR,
)
from starloom.sources.warehouse import LoadTransaction, Warehouse
from starloom.streaming.runner import DEFAULT_BATCH_BYTES, load_stream

TOTALS = "live/crime/totali_denunce"
# The per-cell deltas that each micro-batch applied to the totals. A cell's deltas sum to its current contribution.
LEDGER = "live/crime/movimenti_denunce"

_MEASURE_COLUMNS = ["n_cells", "n_revised", "n_with_value", REPORT_COUNT]


def store_changes(load: LoadTransaction, changed: DataFrame) -> None:
    """Append each changed cell's delta from its previous contribution to the ledger, and apply it to the totals."""
    measures = [
        expr.cast("bigint")
        for expr in (
            F.lit(1),
            F.col("revised"),
            F.isnotnull(VALUE),
            F.zeroifnull(VALUE),
        )
    ]
    deltas_df = materialize(
        changed.select(*TOTAL_CELL_KEY, *measures).toDF(
            *TOTAL_CELL_KEY, *_MEASURE_COLUMNS
        )
    )
    if load.has(LEDGER):
        previous_deltas_df = join_lookup(
            load.read(LEDGER),
            deltas_df.select(*TOTAL_CELL_KEY),
            TOTAL_CELL_KEY,
            "left_semi",
        )
        deltas_df = _sum_measures(
            [
                deltas_df,
                previous_deltas_df.withColumns(
                    {name: -F.col(name) for name in _MEASURE_COLUMNS}
                ),
            ],
            *TOTAL_CELL_KEY
        )
    previous_totals = [load.read(TOTALS)] if load.has(TOTALS) else []
    totals_df = _sum_measures(
        [load.append(LEDGER, deltas_df), *previous_totals], TERRITORY, INDICATOR, YEAR
    )
    load.replace(
        TOTALS,
        totals_df.withColumn(
            REPORT_COUNT, F.when(F.col("n_with_value") > 0, F.col(REPORT_COUNT))
        ),
    )


def stream_revised_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update the totals by territory, indicator and year, with revisions replacing earlier values.

    The state store holds each cell's latest value. A micro-batch emits, shuffles and writes only the cells it updates.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    reports_df = filter_sex_and_age_totals(
        Landing(spark, source_dir).stream(CRIME_REPORTS, batch_bytes)
    )
    cells_df = (
        reports_df.filter(all_not_null(*TOTAL_CELL_KEY))
        .withColumn("precedence", composite_sort_key(IMPORTED_AT, VALUE))
        .groupBy(*TOTAL_CELL_KEY)
        .agg(
            F.max_by(VALUE, "precedence").alias(VALUE),
            (F.min(IMPORTED_AT) < F.max(IMPORTED_AT)).alias("revised"),
        )
    )
    load_stream(
        warehouse, "revised_totals", cells_df, store_changes, "update", large_state=True
    )
    return warehouse.read(TOTALS).drop("n_with_value")


def _sum_measures(dfs: list[DataFrame], *group_by: str) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(*group_by)
        .agg(*[F.sum(name).alias(name) for name in _MEASURE_COLUMNS])
    )
