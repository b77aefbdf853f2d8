"""Tests that a full refresh avoids rescanning data it has already counted and reports correct totals."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom.operators.dimensions import build_dimensions
from starloom.operators.integrity import IntegrityError
from starloom.plans.crime import mart as crime
from starloom.plans.overview import refresh
from starloom.sources import layout
from starloom.sources.landing import Landing
from tests.landing_data import write_landing, write_table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    create_isolated_session,
)


def make_report_row(
    indicator: str | None,
    offence: str | None,
    age: str | None,
    count: int | None,
    sex: str = "F",
) -> tuple:
    return ("Valdoro", indicator, offence, sex, age, 2020, count, datetime(2021, 1, 1))


def write_landing_with_reports(folder, reports: list[tuple]) -> str:
    # Place names and counts are synthetic test data.
    tables = {
        layout.CRIME_REPORTS: reports,
        layout.VICTIMS: [("Altura", "F", "aiuto", 2020, 1)],
        layout.CALLS: [("Altura", "F", "aiuto", 2020, 5, datetime(2021, 1, 1))],
        layout.TERRITORIES: [(1, "VD", "Valdoro", "Altura", "Sud")],
    }
    return write_landing(folder / "landing", tables)


@pytest.fixture
def run_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write and `collect()` call during the test."""
    plans, dataframe_cls = [], type(spark.range(0))

    def wrap_with_plan_capture(action, get_df):
        def wrapper(target, *args, **kwargs):
            plans.append(get_df(target)._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        wrap_with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        wrap_with_plan_capture(dataframe_cls.collect, lambda df: df),
    )
    return plans


def test_refresh_scans_crime_reports_twice_and_preserves_all_labels(
    spark, warehouse, tmp_path, run_plans
):
    loaded_rows = [make_report_row("autori", "furto", "Totale", 5)] * 2 + [
        make_report_row("autori", "", "Totale", None)
    ]
    dropped_rows = [
        make_report_row(None, "truffa", None, 7),
        make_report_row("vittime", None, "minori", 9, "Totale"),
    ]
    source_dir = write_landing_with_reports(tmp_path, loaded_rows + dropped_rows)
    session = create_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    totals_df = refresh.warehouse_full_refresh(session, source_dir, warehouse.root)
    assert ("mart_crime_reports", 5, 3, 10, True) in totals_df.collect()
    assert sum(plan.count("lt_denunce_delitti") for plan in run_plans) == 2
    assert_matches_sql(totals_df, "warehouse_full_refresh", source_dir)
    labels_by_dimension = {
        crime.INDICATORS: ["autori", "vittime", None],
        crime.OFFENCES: ["", "furto", "truffa", None],
        crime.AGES: ["Totale", "minori", None],
    }
    for dimension, expected in labels_by_dimension.items():
        assert to_multiset(warehouse.read(dimension.table)) == to_multiset(
            enumerate(expected, 1)
        )


def test_resumed_refresh_recounts_sources_of_completed_marts(
    spark, warehouse, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    source_dir = write_landing_with_reports(
        tmp_path, [make_report_row("autori", "furto", "Totale", None)]
    )
    *other_chains, (convictions_mart,) = refresh.CHAINS
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            refresh,
            "CHAINS",
            [*other_chains, [replace(convictions_mart, build=interrupt)]],
        )
        refresh.warehouse_full_refresh(spark, source_dir, warehouse.root)
    write_table(
        source_dir,
        layout.CRIME_REPORTS,
        [make_report_row("autori", "truffa", "Totale", 1)],
        "later",
    )
    totals_df = refresh.warehouse_full_refresh(spark, source_dir, warehouse.root)
    assert ("mart_crime_reports", 2, 1, None, True) in totals_df.collect()


@pytest.mark.parametrize(
    "key", [crime.INDICATORS.key, crime.OFFENCES.key, crime.AGES.key]
)
def test_crime_fact_with_swapped_keys_is_not_published(
    spark, warehouse, tmp_path, monkeypatch, key
):
    source_dir = write_landing_with_reports(
        tmp_path,
        [
            make_report_row("autori", "furto", "Totale", 5),
            make_report_row("vittime", "truffa", "", 7),
        ],
    )
    original_strict_fact = crime.strict_fact
    monkeypatch.setattr(
        crime,
        "strict_fact",
        lambda *args: original_strict_fact(*args).withColumn(key, 3 - F.col(key)),
    )
    with pytest.raises(IntegrityError, match="lacks rows"):
        crime.mart_crime_reports(spark, source_dir, warehouse.root)
    assert warehouse.names() == []


def test_built_dimensions_are_read_without_joins(spark, awkward_dir):
    dimension_dfs = build_dimensions(
        (Landing(spark, awkward_dir).crime_reports, crime.OWN_DIMENSIONS)
    )
    assert not any("Join" in get_final_plan(df) for df in dimension_dfs.values())
