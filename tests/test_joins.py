import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.operators.hierarchy import resolve_hierarchy
from starloom.operators.joins import coalesce_lookups, join_lookup, semi_join
from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import estimate_size_bytes, fits_broadcast
from starloom.sources.seeds import create_seed_table
from tests.support import (
    NO_BROADCAST_CONFIG,
    to_multiset,
    get_final_plan,
    simulate_shuffle_loss,
    collect_rows,
    create_isolated_session,
)


@pytest.fixture(params=[{}, NO_BROADCAST_CONFIG], ids=["broadcast", "shuffled"])
def session(request, spark):
    return create_isolated_session(spark, request.param)


def test_nulls_match_only_on_null_safe_join_keys(session):
    df = create_seed_table(
        session, [("a", 1), ("a", None), (None, 1)], "k string, v int"
    )
    lookup_df = create_seed_table(
        session, [("a", None, "x"), (None, 1, "y")], "k string, v int, found string"
    )
    assert to_multiset(join_lookup(df, lookup_df, ["k", "v"])) == to_multiset([])
    assert to_multiset(
        join_lookup(df, lookup_df, ["k", "v"], null_safe=["v"])
    ) == to_multiset([("a", None, "x")])
    assert to_multiset(
        join_lookup(df, lookup_df, ["k", "v"], "left_anti", null_safe=["k", "v"])
    ) == to_multiset([("a", 1)])


def test_semi_join_does_not_fan_out_on_duplicate_lookup_keys(session):
    df = create_seed_table(session, [("a",), ("a",), ("b",), (None,)], "k string")
    lookup_df = create_seed_table(session, [("a",), ("a",), (None,)], "name string")
    assert to_multiset(semi_join(df, "k", lookup_df, "name")) == to_multiset(
        [("a",), ("a",)]
    )


def test_coalesce_lookups_prefers_first_lookup_then_smallest_value(spark):
    names_df = create_seed_table(
        spark, [("a", 7), ("a", 5), ("b", None), (None, 1)], "name string, key int"
    )
    codes_df = create_seed_table(spark, [("a", 1), ("b", 2)], "code string, key int")
    assert to_multiset(coalesce_lookups(names_df, codes_df)) == to_multiset(
        [("a", 0, 5), ("b", 1, 2)]
    )


def test_ambiguous_name_resolves_to_lower_hierarchy_level(session):
    levels = {
        "province": create_seed_table(
            session, [("Alta", "Nord"), ("Sud", "Nord")], "name string, region string"
        ),
        "region": create_seed_table(
            session, [("Nord", "Nord"), ("Sud", "Sud")], "name string, region string"
        ),
        "country": create_seed_table(
            session, [("Tutto", None)], "name string, region string"
        ),
    }
    df = create_seed_table(
        session,
        [(" alta ",), ("NORD",), ("Sud",), ("tutto",), ("Alta\t",), (None,)],
        "place string",
    )
    assert to_multiset(
        resolve_hierarchy(df, "place", levels, "level", "region")
    ) == to_multiset(
        [
            (" alta ", "province", "Nord"),
            ("NORD", "region", "Nord"),
            ("Sud", "province", "Nord"),
            ("tutto", "country", None),
        ]
    )


def test_small_lookup_derived_from_large_table_is_broadcast(spark):
    large_df = spark.range(5_000_000).select((F.col("id") % 7).alias("k"))
    plan = get_final_plan(
        join_lookup(large_df, large_df.distinct(), ["k"]).groupBy().count()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("hot_key", [7, -1, None], ids=["known", "unknown", "null"])
def test_shuffle_join_splits_hot_key_across_partitions(spark, hot_key):
    shuffle_config = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = create_isolated_session(spark, NO_BROADCAST_CONFIG | shuffle_config)
    n_rows = 1_500_000
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5000)
    df = session.range(n_rows, numPartitions=16).select(join_key.alias("k"))
    lookup_df = session.range(5000).selectExpr("int(id) AS k", "id * 2 AS doubled")
    is_correct = F.equal_null("doubled", F.when(F.col("k") >= 0, F.col("k") * 2))
    joined_df = join_lookup(df, lookup_df, ["k"], "left").select(
        F.spark_partition_id().alias("task"), is_correct.alias("right")
    )
    partition_counts = collect_rows(
        joined_df.groupBy("task").agg(F.count("*"), F.count_if("right"))
    )
    assert (
        sum(count for _, count, _ in partition_counts)
        == sum(count for *_, count in partition_counts)
        == n_rows
    )
    assert max(count for _, count, _ in partition_counts) < n_rows / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, monkeypatch, how):
    def build_join(session):
        df = session.range(600, numPartitions=6).selectExpr(
            "id", "nullif(least(id % 9, 3), 3) AS a", "id % 2 AS b"
        )
        lookup_rows = [(None, 0, "x"), (None, 0, "y"), (1, 1, "z"), (2, None, "never")]
        lookup_df = create_seed_table(
            session, lookup_rows, "a bigint, b bigint, found string"
        )
        return join_lookup(df, lookup_df, ["a", "b"], how, null_safe=["a"])

    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    salted_df = build_join(create_isolated_session(spark, NO_BROADCAST_CONFIG))
    assert "_salt" in get_final_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(build_join(spark))


def test_lost_shuffle_output_is_recomputed_with_the_same_salts(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    session = create_isolated_session(
        spark, NO_BROADCAST_CONFIG | {"spark.sql.adaptive.enabled": "false"}
    )
    df = session.range(3000, numPartitions=4).selectExpr("id", "least(id % 10, 3) AS k")
    partition_ids_df = join_lookup(df, session.range(9).toDF("k"), ["k"]).select(
        "id", F.spark_partition_id()
    )
    initial_rows = partition_ids_df.collect()
    simulate_shuffle_loss(spark)
    assert len(initial_rows) == 3000 and to_multiset(
        partition_ids_df.collect()
    ) == to_multiset(initial_rows)


def test_broadcast_check_uses_decoded_size_not_file_size(spark):
    def materialize_lookup(label_length: int):
        labels_df = spark.range(200_000, numPartitions=1).withColumn(
            "label", F.repeat(F.lit("x"), label_length)
        )
        return materialize(labels_df)

    short_labels_df = materialize_lookup(10)
    long_labels_df = materialize_lookup(1000)
    assert estimate_size_bytes(long_labels_df) < 1.1 * estimate_size_bytes(
        short_labels_df
    )
    assert fits_broadcast(short_labels_df) and not fits_broadcast(long_labels_df)
    joined_df = join_lookup(spark.range(3_000_000), long_labels_df, ["id"], "left")
    assert "Broadcast" not in get_final_plan(joined_df.agg(F.max("label")))


@pytest.mark.parametrize("dictionary", [False, True])
def test_highly_compressed_large_lookup_is_not_broadcast(spark, tmp_path, dictionary):
    labels = ["lungo " * 2500 + ("" if dictionary else str(i)) for i in range(5000)]
    pq.write_table(
        pa.table({"label": labels}),
        tmp_path / "a b.parquet",
        compression="zstd",
        use_dictionary=dictionary,
    )
    lookup_df = spark.read.parquet(str(tmp_path))
    assert estimate_size_bytes(lookup_df) < 2**16 and not fits_broadcast(lookup_df)
    for derived_df in (lookup_df, lookup_df.union(lookup_df)):
        joined_df = join_lookup(
            spark.range(3_000_000).selectExpr("string(id) AS label"),
            derived_df,
            ["label"],
            "left_anti",
        )
        assert "Broadcast" not in get_final_plan(joined_df.groupBy().count())


def test_broadcast_check_accounts_for_projections_that_increase_row_size(spark):
    small_df = materialize(
        spark.range(100, numPartitions=1).selectExpr("string(id) AS label")
    )
    assert fits_broadcast(small_df) and not fits_broadcast(
        small_df.select(F.repeat("label", 10**6).alias("label"))
    )
