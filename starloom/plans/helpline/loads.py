"""Incremental loads for the helpline tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import start_of_day
from starloom.operators.joins import join_lookup
from starloom.sources.landing import Landing
from starloom.sources.layout import IMPORTED_AT, VALUE, YEAR
from starloom.sources.warehouse import Warehouse

CALLS_BY_YEAR_TABLE = "history/helpline/chiamate_per_anno"
CUMULATIVE_CALLS_TABLE = "history/helpline/chiamate_cumulative"


def reload_years(
    warehouse: Warehouse, calls: DataFrame, since: Column, load_no: int
) -> None:
    """Fully reload each year partition that has source rows imported at or after `since`."""
    affected_years = calls.filter(F.col(IMPORTED_AT) >= since).select(YEAR).distinct()
    with warehouse.load() as load:
        calls_to_reload = join_lookup(
            calls, affected_years, [YEAR], "left_semi", null_safe=[YEAR]
        )
        load.replace_partitions(
            CALLS_BY_YEAR_TABLE,
            calls_to_reload.withColumn("load_no", F.lit(load_no)),
            YEAR,
        )


def load_calls_incrementally(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: date = date(2025, 12, 1),
) -> DataFrame:
    """Initialize the table from calls imported before `since` if needed, then reload years with later imports."""
    calls = Landing(spark, source_dir).calls
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(CALLS_BY_YEAR_TABLE):
        initial_calls = calls.filter(F.col(IMPORTED_AT) < start_of_day(since))
        with warehouse.load() as load:
            load.replace_partitions(
                CALLS_BY_YEAR_TABLE, initial_calls.withColumn("load_no", F.lit(1)), YEAR
            )
    reload_years(warehouse, calls, start_of_day(since), load_no=2)
    stored_calls = warehouse.read(CALLS_BY_YEAR_TABLE)
    return stored_calls.groupBy(YEAR, "load_no").agg(
        F.count("*").alias("n_rows"), F.sum(VALUE).alias("total")
    )


def load_cumulative_calls(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize the cumulative helpline table from the calls extract, then append the victims extract.

    Both loads ensure that the table exists, but only the first creates it. The victims extract is
    appended by column name, with missing columns set to null.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load.create_if_absent(
            CUMULATIVE_CALLS_TABLE,
            landing.calls.withColumn("source_system", F.lit("landing")),
        )
    with warehouse.load() as load:
        load.create_if_absent(CUMULATIVE_CALLS_TABLE, landing.victims)
        load.append(CUMULATIVE_CALLS_TABLE, landing.victims)
    return warehouse.read(CUMULATIVE_CALLS_TABLE)
