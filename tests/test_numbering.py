from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starloom.operators import numbering
from starloom.operators.numbering import number_rows, rank_descending, sort_rows
from starloom.sources.seeds import create_seed_table
from tests.support import (
    assert_consecutive_ids,
    to_multiset,
    get_final_plan,
    simulate_shuffle_loss,
    collect_rows,
    create_isolated_session,
)


@pytest.fixture(scope="module")
def labelled():
    rng = Random(1)
    labels = ["a", "B", "", " ", "é", "\uffff", "🏠", None]
    return [(rng.choice(labels), rng.choice([None, -1, 2, 10])) for _ in range(400)]


@pytest.mark.parametrize("partitions", [1, 17])
@pytest.mark.parametrize("aggregated", [False, True])
def test_ordered_ids_use_code_point_order_with_nulls_last(
    spark, labelled, partitions, aggregated
):
    df = create_seed_table(spark, labelled, "label string, n int").repartition(
        partitions
    )
    expected = sorted(
        labelled,
        key=lambda row: (row[0] is None, row[0] or "", row[1] is None, row[1] or 0),
    )
    numbered_df = number_rows(df, "id", order_by=["label", "n"], aggregated=aggregated)
    assert to_multiset(numbered_df) == to_multiset(
        (row_id, *row) for row_id, row in enumerate(expected, 1)
    )


@pytest.mark.parametrize("order_by", [[], ["n"]])
def test_each_group_is_numbered_from_one(spark, labelled, order_by):
    df = create_seed_table(spark, labelled, "label string, n int").repartition(5)
    numbered_rows = collect_rows(number_rows(df, "id", order_by, within=["label"]))
    assert to_multiset(row[1:] for row in numbered_rows) == to_multiset(labelled)
    for label in {row[0] for row in labelled}:
        assert_consecutive_ids(
            row_id for row_id, row_label, _ in numbered_rows if row_label == label
        )


def test_high_cardinality_groups_are_numbered_without_collecting_to_driver(
    spark, monkeypatch
):
    df = spark.range(150_000).selectExpr("id % 50000 AS file")
    original_collect = type(spark.range(0)).collect
    collect_sizes = [0]
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collect_sizes.append(len(rows := original_collect(self))) or rows,
    )
    numbered_df = number_rows(df, "line", within=["file"])
    assert (
        to_multiset(numbered_df)
        == to_multiset((line, file) for file in range(50_000) for line in (1, 2, 3))
        and max(collect_sizes) <= 1
    )


def test_numbering_is_unchanged_above_task_threshold(spark, monkeypatch):
    monkeypatch.setattr(numbering, "FEW_TASKS", 2)
    assert to_multiset(
        number_rows(spark.range(1000, numPartitions=7), "n")
    ) == to_multiset(enumerate(range(1000), 1))


@pytest.mark.parametrize(
    ("settings", "is_joined"),
    [
        ({}, False),
        ({"spark.sql.files.maxRecordsPerFile": "70"}, False),
        ({"parquet.block.size": "1024"}, False),
        ({"parquet.column.statistics.enabled": "false"}, True),
    ],
    ids=["plain", "several files a task", "several row groups a file", "no statistics"],
)
def test_ungrouped_ids_use_parquet_footer_statistics_when_available(
    spark, settings, is_joined
):
    df = (
        create_isolated_session(spark, settings)
        .range(3000, numPartitions=6)
        .filter("id DIV 500 NOT IN (0, 3)")
    )
    numbered_df = number_rows(df, "n")
    assert ("Join" in get_final_plan(numbered_df)) == is_joined
    assert to_multiset(numbered_df) == to_multiset(
        enumerate([*range(500, 1500), *range(2000, 3000)], 1)
    )


def test_sort_rows_returns_rows_in_order(spark):
    df = spark.range(300_000, numPartitions=5).select(
        (F.xxhash64("id") % 50).alias("n")
    )
    values = sort_rows(df, [F.desc("n")]).toArrow()["n"].to_pylist()
    assert len(values) == 300_000 and values == sorted(values, reverse=True)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            number_rows(create_seed_table(spark, [], "a string"), "id", order_by=["a"])
        )
        == []
    )


def test_skewed_sort_key_is_split_across_tasks(spark):
    n_rows = 900_000
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(n_rows // 2)
    numbered_df = number_rows(
        spark.range(n_rows, numPartitions=12).select(skewed_key.alias("value")),
        "n",
        order_by=["value"],
    )
    max_task_rows = max(
        spark.read.parquet(file).count() for file in numbered_df.inputFiles()
    )
    assert max_task_rows < n_rows / 4
    result = numbered_df.toArrow().sort_by("n")
    assert_consecutive_ids(result["n"].to_pylist())
    assert result["value"].equals(result["value"].sort())


def test_ids_are_consecutive_after_task_retries(spark):
    def fail_midway_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure made up for the test")
            yield batch

    df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_midway_on_first_attempt, "id bigint"
    )
    result = number_rows(df, "n").toArrow()
    assert_consecutive_ids(result["n"].to_pylist())
    assert sorted(result["id"].to_pylist()) == list(range(60_000))


def test_ids_are_stable_after_upstream_shuffle_loss(spark):
    numbered_df = number_rows(spark.range(5000).repartition(7, F.rand()), "n")
    rows_before = to_multiset(numbered_df)
    simulate_shuffle_loss(spark)
    assert to_multiset(numbered_df) == rows_before


def test_ties_share_a_rank_and_nulls_rank_first(spark):
    totals_df = create_seed_table(
        spark, [(5,), (None,), (9,), (5,), (None,), (-1,)], "total bigint"
    )
    assert collect_rows(rank_descending(totals_df, "total", "rank")) == [
        (None, 1),
        (None, 1),
        (9, 3),
        (5, 4),
        (5, 4),
        (-1, 6),
    ]
