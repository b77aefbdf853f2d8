"""Physical plan checks for job scalability on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starloom.catalog import jobs
from starloom.operators import cells, facts
from starloom.plans.crime.mart import reconcile_reports
from starloom.sources.landing import Landing
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    create_isolated_session,
)

_UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"Window \[[^\n]*\n[^\n]*Sort [^\n]*\n[^\n]*Exchange SinglePartition"
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every warehouse or scratch table written during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


def test_pattern_detects_unpartitioned_window(spark):
    assert _UNPARTITIONED_WINDOW_PATTERN.search(
        get_physical_plan(spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "conviction_star_report",
        "correction_chains",
        "dense_row_ids",
        "double_submissions",
        "mart_crime_reports",
        "mart_opinions",
        "mart_questionnaire",
        "multivalue_bridge",
        "shared_dimension_merge",
        "stream_calls_fact",
        "stream_place_errors",
    ],
)
def test_job_scales_without_broadcast_and_is_timezone_independent(
    spark, awkward_dir, written_plans, name
):
    session = create_isolated_session(
        spark, NO_BROADCAST_CONFIG | {"spark.sql.session.timeZone": "Europe/Rome"}
    )
    result_df = jobs()[name](session, awkward_dir)
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)
        assert not _UNPARTITIONED_WINDOW_PATTERN.search(plan)
    assert_matches_sql(result_df, name, awkward_dir)


def test_questionnaire_dimensions_scan_source_once(spark, small_dir, written_plans):
    jobs()["questionnaire_dimensions"](spark, small_dir)
    assert sum(plan.count("lt_sondaggio") for plan in written_plans) == 1


def test_fact_with_small_dimensions_avoids_shuffle(spark, small_dir, written_plans):
    jobs()["mart_victims"](spark, small_dir)
    fact_plans = [plan for plan in written_plans if "numero_chiamate" in plan]
    assert len(fact_plans) == 2 and not any(" Exchange " in plan for plan in fact_plans)


def test_conviction_fact_pushes_down_country_filter(spark, small_dir, written_plans):
    jobs()["mart_convictions"](
        create_isolated_session(spark, {"spark.sql.maxMetadataStringLength": "2000"}),
        small_dir,
    )
    [key_lookup_plan] = [
        plan
        for plan in written_plans
        if "ids_nazione" in plan and "lt_condanne" in plan
    ]
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(territorio, \[Estero,Italia\]\)", key_lookup_plan
    )


def test_crime_load_joins_offence_lookup_to_detail_rows_once(
    spark, small_dir, monkeypatch
):
    join_inputs = []
    original_join_lookup = facts.join_lookup

    def spy_join_lookup(df, lookup, on, *args):
        if "tipo_di_delitto" in on:
            join_inputs.append(
                "totals" if "Aggregate" in get_physical_plan(df) else "rows"
            )
        return original_join_lookup(df, lookup, on, *args)

    monkeypatch.setattr(facts, "join_lookup", spy_join_lookup)
    jobs()["mart_crime_reports"](spark, small_dir)
    assert join_inputs == ["rows", "totals"]


def test_reconciliation_compares_surrogate_keys(
    spark, small_dir, warehouse, written_plans
):
    jobs()["mart_crime_reports"](spark, small_dir, warehouse.root)
    reconcile_reports(warehouse, Landing(spark, small_dir))
    [shuffle_keys] = re.findall(
        r"hashpartitioning\(([^\n]*numero_denunce[^\n]*)", "".join(written_plans)
    )
    assert all(
        name.startswith(("ids_", "new_", "numero_"))
        for name in re.findall(r"(\w+)#", shuffle_keys)
    )


def test_existence_check_stops_at_first_row(spark, small_dir):
    plan = get_physical_plan(jobs()["crime_reports_present"](spark, small_dir))
    assert (
        "Limit 1" in plan and "Aggregate" not in plan and "ReadSchema: struct<>" in plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    session = create_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    assert "EqualTo(territorio,Italia)" in get_physical_plan(
        jobs()["offence_female_share"](session, small_dir)
    )
    assert "EqualTo(sesso,Totale)" in get_physical_plan(
        jobs()["crime_reports_geo_rollup"](session, small_dir)
    )
    assert "ReadSchema: struct<territorio:string>" in get_physical_plan(
        jobs()["resolve_territory_level"](session, small_dir)
    )


def test_snapshot_diff_avoids_sort_and_top_n_limits_before_shuffle(spark, small_dir):
    assert "Sort" not in get_physical_plan(
        jobs()["crime_reports_snapshot_diff"](spark, small_dir)
    )
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(jobs()["top_call_reasons"](spark, small_dir)),
    )


def test_revision_history_avoids_window_above_row_limit(
    spark, awkward_dir, written_plans, monkeypatch
):
    monkeypatch.setattr(cells, "MAX_WINDOW_ROWS", 3)
    history_df = jobs()["crime_reports_revision_history"](spark, awkward_dir)
    assert not any("Window" in plan for plan in written_plans)
    assert_matches_sql(history_df, "crime_reports_revision_history", awkward_dir)
