import pytest
from pyspark.sql import functions as F

from starloom.operators.bloom import BloomFilter
from starloom.operators.joins import join_lookup
from starloom.runtime.sizes import BROADCAST_LIMIT_SETTING, fits_broadcast
from tests.support import (
    NO_BROADCAST_CONFIG,
    to_multiset,
    get_final_plan,
    simulate_shuffle_loss,
    collect_rows,
    create_isolated_session,
)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session whose broadcast limit fits a 250-word Bloom filter but not a 1,000-row lookup table."""
    return create_isolated_session(
        spark, NO_BROADCAST_CONFIG | {BROADCAST_LIMIT_SETTING: "8000"}
    )


def test_no_false_negatives_and_low_false_positive_rate(session):
    bloom_filter = BloomFilter.of(session.range(1000), F.xxhash64("id"))
    candidates, non_members = (
        to_multiset(split_df)
        for split_df in bloom_filter.split(session.range(20_000), F.xxhash64("id"))
    )
    assert candidates + non_members == to_multiset(session.range(20_000))
    assert (
        candidates >= to_multiset(session.range(1000))
        and len(candidates) < 1000 + 0.02 * 19_000
    )


def test_filter_is_built_only_within_broadcast_limit(session):
    assert fits_broadcast(BloomFilter.of(session.range(7999), F.xxhash64("id")).words)
    assert BloomFilter.of(session.range(8000), F.xxhash64("id")) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [[], ["k"]], ids=["strict", "null_safe"])
def test_bloom_prefilter_preserves_join_results(session, how, null_safe):
    left_df = session.range(36_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 9000 END AS k"
    )
    lookup_df = session.range(1000).selectExpr(
        "nullif(int(id * 7), 0) AS k", "id AS found"
    )
    lookup_by_key = {
        key: value
        for key, value in collect_rows(lookup_df)
        if key is not None or null_safe
    }
    keys = [key for (key,) in collect_rows(left_df)]
    expected = {
        "inner": [(key, lookup_by_key[key]) for key in keys if key in lookup_by_key],
        "left": [(key, lookup_by_key.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in lookup_by_key],
        "left_anti": [(key,) for key in keys if key not in lookup_by_key],
    }
    joined_df = join_lookup(left_df, lookup_df, ["k"], how, null_safe, screen=True)
    plan = get_final_plan(joined_df)
    assert "_bits" in plan and "_our_salt" in plan
    simulate_shuffle_loss(session)
    assert to_multiset(joined_df) == to_multiset(expected[how])
