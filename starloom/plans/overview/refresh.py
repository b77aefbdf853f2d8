"""Resumable full refresh of the warehouse."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.facts import StarSchema
from starloom.operators.reconciliation import row_count
from starloom.operators.stacking import stack_tables
from starloom.plans.convictions.marts import (
    BY_COUNTRY,
    CONVICTION_COUNT,
    load_convictions,
)
from starloom.plans.crime import REPORT_COUNT
from starloom.plans.crime.mart import REPORTS_STAR, load_crime_reports
from starloom.plans.helpline.marts import (
    CALL_COUNT,
    CALLS_STAR,
    VICTIMS_STAR,
    load_calls,
    load_victims,
)
from starloom.plans.opinions.marts import OPINIONS_STAR, load_opinions
from starloom.plans.questionnaire.mart import load_questionnaire
from starloom.plans.questionnaire.star import RESPONSES_STAR
from starloom.plans.stars import get_totals_metadata_path
from starloom.runtime.parallel import run_in_parallel
from starloom.sources import layout
from starloom.sources.landing import Landing
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import LoadTransaction, TableReader, Warehouse

REBUILT_LAYERS = ("transformation", "warehouse")
_STARTED_MARKER = "refresh/started"


@dataclass(frozen=True)
class Mart:
    name: str
    source: layout.LandingTable
    build: Callable[[LoadTransaction, Landing], DataFrame]
    star: StarSchema
    measure: str | None = None

    @property
    def finished_note(self) -> str:
        return f"refresh/{self.name}"

    def facts(self, tables: TableReader) -> list[str]:
        """Return the names of the mart's published fact tables."""
        if self.star.split_by:
            return [name for name in tables.names() if name.startswith(self.star.table)]
        return [self.star.table] if tables.has(self.star.table) else []


# Within a chain, each mart depends on dimensions built by earlier marts. Chains run in parallel.
CHAINS = (
    (Mart("mart_questionnaire", layout.RESPONSES, load_questionnaire, RESPONSES_STAR),),
    (Mart("mart_opinions", layout.OPINIONS, load_opinions, OPINIONS_STAR),),
    (
        Mart("mart_victims", layout.VICTIMS, load_victims, VICTIMS_STAR, CALL_COUNT),
        Mart("mart_calls", layout.CALLS, load_calls, CALLS_STAR, CALL_COUNT),
        Mart(
            "mart_crime_reports",
            layout.CRIME_REPORTS,
            load_crime_reports,
            REPORTS_STAR,
            REPORT_COUNT,
        ),
    ),
    (
        Mart(
            "mart_convictions",
            layout.CONVICTIONS,
            load_convictions,
            BY_COUNTRY,
            CONVICTION_COUNT,
        ),
    ),
)
MARTS = tuple(mart for chain in CHAINS for mart in chain)


def refresh_warehouse(
    warehouse: Warehouse, landing: Landing, start_over: bool = False
) -> dict[str, Sequence]:
    """Resume an interrupted refresh, or clear `REBUILT_LAYERS` and start a new one.

    Each mart is committed together with its completion marker, so a restart neither reloads nor
    skips a mart. The start time identifies the refresh and is the load timestamp for all its rows.
    `start_over` discards an interrupted refresh, for example when the sources have since changed.
    Returns the totals recorded by this run's loads, keyed by mart name.
    """
    started_at, recorded_totals = warehouse.note(_STARTED_MARKER), {}
    if start_over or all(
        warehouse.note(mart.finished_note) == started_at for mart in MARTS
    ):
        with warehouse.load() as load:
            for layer in REBUILT_LAYERS:
                load.empty(layer)
            started_at = load.notes[_STARTED_MARKER] = load.loaded_at.isoformat()

    def refresh_chain(chain: tuple[Mart, ...]) -> None:
        for mart in chain:
            if warehouse.note(mart.finished_note) != started_at:
                with warehouse.load(datetime.fromisoformat(started_at)) as load:
                    mart.build(load, landing)
                    load.notes[mart.finished_note] = started_at
                if totals := load.notes.get(get_totals_metadata_path(mart.star)):
                    recorded_totals[mart.name] = totals

    run_in_parallel(
        warehouse.spark, *[partial(refresh_chain, chain) for chain in CHAINS]
    )
    return recorded_totals


def load_missing_marts(
    warehouse: Warehouse, landing: Landing, stars: Collection[StarSchema]
) -> None:
    """Load the mart for each given star schema that has no published fact table."""

    def load_chain(chain: tuple[Mart, ...]) -> None:
        for mart in chain:
            if mart.star in stars and not mart.facts(warehouse):
                with warehouse.load() as load:
                    mart.build(load, landing)

    run_in_parallel(warehouse.spark, *[partial(load_chain, chain) for chain in CHAINS])


def compute_mart_totals(
    warehouse: Warehouse,
    landing: Landing,
    recorded_totals: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Return each mart's source and fact row counts and measure total, reusing `recorded_totals` where available."""

    def get_totals(mart: Mart) -> DataFrame:
        if recorded_totals and mart.name in recorded_totals:
            schema = "source_rows bigint, fact_rows bigint not null, fact_total bigint"
            return create_seed_table(
                warehouse.spark, [recorded_totals[mart.name]], schema
            )
        measure_total = F.sum(mart.measure or F.lit(None).cast("bigint"))
        fact_totals = warehouse.read(*mart.facts(warehouse)).agg(
            F.count("*").alias("fact_rows"), measure_total.alias("fact_total")
        )
        return fact_totals.select(
            row_count(landing.read(mart.source)).alias("source_rows"), "*"
        )

    totals = {mart.name: get_totals(mart) for mart in MARTS}
    return stack_tables(totals, "mart").withColumn("has_rows", F.col("fact_rows") > 0)


def warehouse_full_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start_over: bool = False,
) -> DataFrame:
    """Rebuild all six marts, or resume an interrupted refresh, and return source and fact row counts per mart."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    recorded_totals = refresh_warehouse(warehouse, landing, start_over)
    return compute_mart_totals(warehouse, landing, recorded_totals)
