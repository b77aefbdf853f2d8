from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starloom.runtime import scratch
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import Warehouse
from tests.support import to_multiset, collect_rows


@pytest.fixture
def numbers(spark):
    return lambda *values: create_seed_table(
        spark, [(value,) for value in values], "n int"
    )


def test_load_commits_atomically_and_is_visible_to_other_readers(
    spark, warehouse, numbers
):
    reader = Warehouse(spark, warehouse.root)
    with warehouse.load() as load:
        load.replace_all({"layer/a": numbers(1), "layer/b": numbers()})
        load.notes["step"] = 3
        assert reader.names() == []
    assert reader.names() == ["layer/a", "layer/b"]
    assert (collect_rows(reader.read("layer/a", "layer/b")), reader.note("step")) == (
        [(1,)],
        3,
    )


def test_failed_load_leaves_tables_unchanged(warehouse, numbers):
    with warehouse.load() as load:
        load.replace("layer/a", numbers(1))
    with pytest.raises(ZeroDivisionError), warehouse.load() as load:
        load.empty("layer")
        load.replace("layer/b", numbers(2))
        raise ZeroDivisionError
    assert (warehouse.names(), collect_rows(warehouse.read("layer/a"))) == (
        ["layer/a"],
        [(1,)],
    )
    assert [
        Path(folder).name.split("-")[0] for folder in warehouse.retired_folders()
    ] == ["layer.b"]


def test_overwriting_table_from_itself_keeps_previous_snapshot_readable(
    warehouse, numbers
):
    with warehouse.load() as load:
        snapshot_df = load.replace("layer/a", numbers(1))
    with warehouse.load() as load:
        load.replace("layer/a", load.read("layer/a").withColumn("n", F.col("n") + 1))
    assert (collect_rows(snapshot_df), collect_rows(warehouse.read("layer/a"))) == (
        [(1,)],
        [(2,)],
    )


def test_create_if_absent_and_append_by_column_name(spark, warehouse, numbers):
    with warehouse.load() as load:
        load.create_if_absent(
            "layer/a",
            create_seed_table(
                spark, [("x", 1, "y")], "`l'età, b` string, n bigint, c string"
            ),
        )
        load.create_if_absent("layer/a", numbers(7))
        load.append(
            "layer/a", create_seed_table(spark, [(2, "z")], "n int, `l'età, b` string")
        )
        with pytest.raises(ValueError, match="no column named other"):
            load.append("layer/a", numbers(3).toDF("other"))
    assert to_multiset(warehouse.read("layer/a")) == to_multiset(
        [("x", 1, "y"), ("z", 2, None)]
    )


def test_clearing_layer_cascades_only_to_dependent_facts(warehouse, numbers):
    with warehouse.load() as load:
        load.replace_all(
            dict.fromkeys(["dims/a", "dims/deep/b", "dims_kept/a"], numbers(1))
        )
        load.replace("facts/f", numbers(1), built_on=["dims/a"])
    with warehouse.load() as load:
        load.empty("dims")
    assert warehouse.names() == ["dims_kept/a"]


def test_partitions_are_replaced_by_exact_value(spark, warehouse):
    def make_df(version: int, *values):
        return create_seed_table(
            spark, [(value, version) for value in values], "k string, version int"
        )

    unchanged_keys = ["null", "A", "a/b", " "]
    replaced_keys = [None, "", "a", "x" * 300]
    with warehouse.load() as load:
        load.replace_partitions(
            "layer/a", make_df(1, *unchanged_keys, *replaced_keys, None), "k"
        )
        load.replace_partitions("layer/a", make_df(2, *replaced_keys), "k")
    assert to_multiset(warehouse.read("layer/a")) == to_multiset(
        make_df(1, *unchanged_keys)
    ) + to_multiset(make_df(2, *replaced_keys))
    assert to_multiset(
        warehouse.read_partitions("layer/a", make_df(0, None, "A", "new"), "k")
    ) == to_multiset([(None, 2), ("A", 1)])


def test_replace_partitions_rejects_unpartitioned_table(warehouse, numbers):
    with pytest.raises(
        ValueError, match="not written by partition"
    ), warehouse.load() as load:
        load.replace("layer/a", numbers(1))
        load.replace_partitions("layer/a", numbers(1), "n")


def test_append_rejects_partitioned_table(warehouse, numbers):
    with pytest.raises(
        ValueError, match="is written by partition"
    ), warehouse.load() as load:
        load.replace_partitions("layer/a", numbers(1), "n")
        load.append("layer/a", numbers(1))


def test_concurrent_loads_to_different_tables_both_commit(warehouse, numbers):
    with warehouse.load() as first_load, warehouse.load() as second_load:
        first_load.replace("layer/a", numbers(1))
        second_load.replace("layer/b", numbers(2))
    assert warehouse.names() == ["layer/a", "layer/b"]


def test_write_conflict_fails_without_losing_committed_rows(spark, warehouse, numbers):
    with pytest.raises(
        RuntimeError, match="has changed layer/a"
    ), warehouse.load() as stale_load:
        stale_load.append("layer/a", numbers(1))
        with Warehouse(spark, warehouse.root).load() as concurrent_load:
            concurrent_load.append("layer/a", numbers(2))
    assert collect_rows(warehouse.read("layer/a")) == [(2,)]


@pytest.mark.parametrize("last", ["fact", "dimension"])
def test_concurrent_writes_to_fact_and_its_dimension_conflict(warehouse, numbers, last):
    writes = {
        "fact": lambda load: load.replace(
            "facts/f", load.read("dims/a"), built_on=["dims/a"]
        ),
        "dimension": lambda load: load.replace("dims/a", numbers(2)),
    }
    with warehouse.load() as load:
        load.replace("dims/a", numbers(1))
    with pytest.raises(
        RuntimeError, match="another load has changed"
    ), warehouse.load() as stale_load:
        writes.pop(last)(stale_load)
        with warehouse.load() as concurrent_load:
            writes.popitem()[1](concurrent_load)
    committed_tables = {
        name: collect_rows(warehouse.read(name)) for name in warehouse.names()
    }
    assert committed_tables == (
        {"dims/a": [(2,)]} if last == "fact" else {"dims/a": [(1,)], "facts/f": [(1,)]}
    )


def test_scope_cleans_up_only_its_own_scratch_tables(spark, numbers):
    def input_files_exist(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = scratch.materialize(numbers(1))
    with scratch.scope(spark):
        scoped_dfs = run_in_parallel(
            spark,
            lambda: scratch.materialize(outer_df),
            lambda: scratch.materialize(outer_df),
        )
    assert urlparse(scratch.get_shared_folder(spark)).path in outer_df.inputFiles()[0]
    assert [input_files_exist(df) for df in (outer_df, *scoped_dfs)] == [
        True,
        False,
        False,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(conf: dict):
        cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=cluster_context)

    assert (
        scratch.get_shared_folder(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_mock_session({}))
