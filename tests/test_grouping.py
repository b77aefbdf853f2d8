"""Test that high-cardinality aggregations shuffle once and keep partition sizes bounded as the input grows."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom.catalog import jobs
from starloom.operators import grouping
from starloom.sources import layout
from starloom.sources.seeds import create_seed_table
from tests.landing_data import write_landing
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    to_multiset,
    create_isolated_session,
)

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", TASK_ROWS)


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the lazy DataFrame behind each Parquet write in the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


def get_physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_single_shuffle_with_target_size(rows, n_rows: int) -> None:
    """Assert a single shuffle sized for `TASK_ROWS` rows per partition, with no aggregate or sort buffering before it."""
    plan = get_physical_plan(rows)
    assert plan.count(" Exchange ") == 1
    assert not re.search("Aggregate|Sort", plan.split(" Exchange ")[1])
    assert re.search(
        rf" Exchange hashpartitioning\([^\n]*, {n_rows // TASK_ROWS}\)", plan
    )


def largest(rows):
    return rows.groupBy("key").agg(F.max("id").alias("id"))


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(1_000, 10), (4_000, 40), (50_000, 200), (105_000, 210)]
)
def test_partition_count_scales_with_row_count(spark, monkeypatch, n_rows, n_tasks):
    monkeypatch.setattr(grouping, "MAX_TASK_ROWS", 500)
    merged_df = grouping.merge_groups(
        spark.range(n_rows).withColumn("key", -F.col("id")), ["key"], largest
    )
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_physical_plan(merged_df)


def test_hot_key_is_preaggregated_before_shuffle(spark):
    merge_inputs = []

    def merge(input_df):
        merge_inputs.append(input_df)
        return largest(input_df)

    df = spark.range(0, 5_000, numPartitions=4).withColumn(
        "key", F.when(F.col("id") < 500, F.col("id"))
    )
    assert to_multiset(grouping.merge_groups(df, ["key"], merge)) == to_multiset(
        [*zip(range(500), range(500)), (None, 4_999)]
    )
    assert merge_inputs[-1].count() == 500 + 1


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONFIG])
def test_find_new_rows_compares_all_columns(spark, settings):
    session = create_isolated_session(spark, settings)
    existing = [("a", None), (None, None), ("a", "b"), ("only", "stored")]
    incoming = [
        ("a", None),
        (None, "a"),
        (None, "a"),
        ("A", "b"),
        ("ab", ""),
        *[(None, None), ("", "")] * 150,
    ]
    incoming_df, existing_df = [
        create_seed_table(session, records, "x string, y string")
        for records in (incoming, existing)
    ]
    assert to_multiset(grouping.find_new_rows(incoming_df, existing_df)) == to_multiset(
        set(incoming) - set(existing)
    )


def crime_reports() -> list[tuple]:
    """Return six years of reports per offence, each imported twice. The second import makes one year an outlier."""
    return [
        (
            "Sud",
            "autori",
            f"reato {offence}",
            "F",
            "Totale",
            year,
            count,
            datetime(import_year, 1, 1),
        )
        for offence in range(100)
        for year in range(2015, 2021)
        for import_year, count in [
            (2022, offence),
            (2025, 999 if year == 2018 else offence),
        ]
    ]


def test_revision_history_shuffles_once_and_writes_each_series_to_one_file(
    spark, tmp_path, written
):
    source_dir = write_landing(tmp_path, {layout.CRIME_REPORTS: crime_reports()})
    history_df = jobs()["crime_reports_revision_history"](spark, source_dir)
    [versions_df] = written
    assert_single_shuffle_with_target_size(versions_df, len(crime_reports()))
    assert (
        history_df.select(layout.REPORTED_OFFENCE, F.input_file_name())
        .distinct()
        .count()
        == 100
    )
    assert_matches_sql(history_df, "crime_reports_revision_history", source_dir)


def test_first_as_of_query_shuffles_and_writes_reports_once(spark, tmp_path, written):
    source_dir = write_landing(tmp_path, {layout.CRIME_REPORTS: crime_reports()})
    as_of_df = jobs()["crime_reports_as_of"](spark, source_dir)
    [versions_df] = written
    assert_single_shuffle_with_target_size(versions_df, len(crime_reports()))
    assert " Exchange " not in get_physical_plan(as_of_df)
    assert_matches_sql(as_of_df, "crime_reports_as_of", source_dir)


def test_first_as_of_query_does_not_shuffle_string_columns(spark, tmp_path, written):
    jobs()["crime_reports_as_of"](
        spark, write_landing(tmp_path, {layout.CRIME_REPORTS: crime_reports()})
    )
    [versions_df] = written
    plan_node = versions_df._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() != "RepartitionByExpression":
        plan_node = plan_node.children().head()
    assert ":string" not in plan_node.schema().catalogString()


def test_history_writes_rare_label_to_one_file_and_splits_frequent_label(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(grouping, "TASK_ROWS", 5_000)
    rare = [
        (f"reato {offence}", place, 0) for offence in range(300) for place in range(10)
    ]
    frequent = [("furto", place, age) for place in range(200) for age in range(200)]
    reports = [
        (
            f"luogo {place}",
            "autori",
            offence,
            "F",
            f"{age} anni",
            2020,
            1,
            datetime(2021, 1, 1),
        )
        for offence, place, age in rare + frequent
    ]
    as_of_df = jobs()["crime_reports_as_of"](
        spark, write_landing(tmp_path, {layout.CRIME_REPORTS: reports})
    )
    offence_files_df = as_of_df.select(
        layout.REPORTED_OFFENCE, F.input_file_name()
    ).distinct()
    n_files = dict(offence_files_df.groupBy(layout.REPORTED_OFFENCE).count().collect())
    assert n_files.pop("furto") > 2
    assert list(n_files.values()) == [1] * 300


def test_snapshot_diff_aggregates_only_affected_cells_in_bounded_partitions(
    spark, tmp_path
):
    source_dir = write_landing(tmp_path, {layout.CRIME_REPORTS: crime_reports()})
    changes_df = jobs()["crime_reports_snapshot_diff"](spark, source_dir)
    after_join, before_join = get_physical_plan(changes_df).split("ShuffledHashJoin")
    assert " Exchange " not in after_join and not re.search(
        "max_by|Sort|Broadcast", before_join
    )
    n_tasks = str(len(crime_reports()) // TASK_ROWS)
    assert re.findall(r" Exchange hashpartitioning\([^\n]*, (\d+)\)", before_join) == [
        n_tasks,
        n_tasks,
    ]
    assert_matches_sql(changes_df, "crime_reports_snapshot_diff", source_dir)


@pytest.mark.parametrize("copies", [1, 2 * TASK_ROWS])
def test_snapshot_diff_handles_nulls_ties_and_many_duplicates(spark, tmp_path, copies):
    old_ts = datetime(2024, 12, 31)
    older_ts = datetime(2020, 1, 1)
    new_ts = datetime(2025, 1, 1)
    # The first two cell keys collide because Spark's hash function skips nulls.
    imports_by_cell = {
        ("a", None): [
            (9, older_ts),
            (1, old_ts),
            (2, old_ts),
            (None, new_ts),
            (5, new_ts),
        ],
        (None, "a"): [(1, older_ts), (2, old_ts)],
        (None, None): [(None, new_ts)],
        ("", ""): [(3, old_ts), (None, new_ts)],
        ("equal", ""): [(None, old_ts), (None, new_ts)],
        ("undated", ""): [(4, None)],
        ("dated later", ""): [(8, None), (6, new_ts)],
    }
    reports = [
        (*cell, "furto", "F", None, None, *version)
        for cell, versions in imports_by_cell.items()
        for version in versions
    ]
    source_dir = write_landing(tmp_path, {layout.CRIME_REPORTS: reports * copies})
    changes_df = jobs()["crime_reports_snapshot_diff"](spark, source_dir)
    assert ("Union" in get_physical_plan(changes_df)) == (copies > 1)
    assert to_multiset(
        changes_df.drop(layout.REPORTED_OFFENCE, layout.SEX, layout.AGE, layout.YEAR)
    ) == to_multiset(
        [
            ("a", None, "revised", 2, 5, 3),
            (None, None, "added", None, None, None),
            ("", "", "revised", 3, None, None),
            ("dated later", "", "added", None, 6, None),
        ]
    )


def test_region_total_check_shuffles_once_without_territory_names(spark, tmp_path):
    reports = crime_reports() + [
        ("Valdoro", *report[1:6], 7, report[7]) for report in crime_reports()
    ]
    tables = {
        layout.CRIME_REPORTS: reports,
        layout.TERRITORIES: [(1, "VD", "Valdoro", "Sud", "Sud")],
    }
    source_dir = write_landing(tmp_path, tables)
    differences_df = jobs()["region_total_check"](spark, source_dir)
    assert_single_shuffle_with_target_size(differences_df, len(reports))
    plan_node = differences_df._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() != "RepartitionByExpression":
        plan_node = plan_node.children().head()
    assert not {layout.TERRITORY, layout.REGION} & set(plan_node.schema().fieldNames())
    assert_matches_sql(differences_df, "region_total_check", source_dir)


@pytest.mark.parametrize(
    ("settings", "copies"), [({}, 1), ({}, 2 * TASK_ROWS), (NO_BROADCAST_CONFIG, 1)]
)
def test_region_total_check_handles_ambiguous_territories_and_nulls(
    spark, tmp_path, settings, copies
):
    provinces_by_region = {
        "namesake": ["namesake", "shared"],
        "listed twice": ["twice", "twice"],
        "sharing": ["shared"],
        "nameless province": ["shared", None],
        "withdrawn province": ["shared", "withdrawn"],
        "equal": ["shared"],
        "unpublished": ["shared"],
        None: ["shared"],
    }
    values_by_territory = dict.fromkeys(provinces_by_region, 10) | {
        "shared": 3,
        "twice": 4,
        "withdrawn": None,
        "equal": 3,
    }
    reports = [
        (
            territory,
            "autori",
            "furto",
            "F",
            age,
            2020,
            count,
            datetime(import_year, 1, 1),
        )
        for territory, value in (values_by_territory | {"unpublished": None}).items()
        for age in ("", None)
        for import_year, count in [(2021, 99), (2022, None), (2022, value)]
    ]
    territories = [
        (1, "XX", name, region, "Sud")
        for region, names in provinces_by_region.items()
        for name in names
    ]
    source_dir = write_landing(
        tmp_path,
        {layout.CRIME_REPORTS: reports * copies, layout.TERRITORIES: territories},
    )
    labels = ("autori", "furto", "F", "", 2020)
    assert to_multiset(
        jobs()["region_total_check"](
            create_isolated_session(spark, settings), source_dir
        )
    ) == to_multiset(
        [
            ("namesake", *labels, 2, 10, 13, -3),
            ("listed twice", *labels, 2, 10, 8, 2),
            ("sharing", *labels, 1, 10, 3, 7),
        ]
    )


def test_opinion_wave_change_uses_bounded_partitions(spark, tmp_path):
    opinions = [
        (
            "ruoli",
            "Annuale",
            "Sud",
            "quota",
            "Totale",
            f"voce {statement}",
            None,
            year,
            Decimal(share),
            None,
        )
        for statement in range(400)
        for year, share in [(2018, 10), (2018, 20), (2024, statement)]
    ]
    source_dir = write_landing(tmp_path, {layout.OPINIONS: opinions})
    changes_df = jobs()["opinion_wave_change"](spark, source_dir)
    assert_single_shuffle_with_target_size(changes_df, len(opinions))
    assert_matches_sql(changes_df, "opinion_wave_change", source_dir)


def test_report_outliers_uses_bounded_partitions(spark, tmp_path):
    source_dir = write_landing(tmp_path, {layout.CRIME_REPORTS: crime_reports()})
    outliers_df = jobs()["report_outliers"](spark, source_dir)
    assert_single_shuffle_with_target_size(outliers_df, len(crime_reports()))
    assert to_multiset(outliers_df.select(layout.YEAR, layout.VALUE)) == to_multiset(
        [(2018, 999)] * 100
    )
    assert_matches_sql(outliers_df, "report_outliers", source_dir)
