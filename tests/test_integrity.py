import pytest

from starloom.operators import reconciliation
from starloom.operators.dimensions import Dimension
from starloom.operators.integrity import (
    ForeignKey,
    IntegrityError,
    find_key_violations,
    find_orphans,
    find_duplicate_keys,
    find_duplicate_member_keys,
    profile_duplicate_keys,
    require_no_violations,
)
from starloom.operators.reconciliation import (
    checksum,
    find_missing_rows,
    reconcile_counts,
    repeat_rows,
)
from starloom.sources.seeds import create_seed_table
from tests.support import (
    NO_BROADCAST_CONFIG,
    to_multiset,
    collect_rows,
    create_isolated_session,
)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONFIG], ids=["few repeats", "many repeats"]
)
def test_duplicate_key_checks_ignore_null_keys(spark, settings):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", None),
        ("b", 2),
        ("b", 2),
        ("c", 1),
        (None, 1),
        (None, 1),
    ]
    df = create_seed_table(
        create_isolated_session(spark, settings), rows, "k string, v int"
    )
    assert to_multiset(find_duplicate_keys(df, ["k"])) == to_multiset(
        [("a", 3), ("b", 2)]
    )
    assert to_multiset(profile_duplicate_keys(df, ["k"], "v")) == to_multiset(
        [("a", 3, 2), ("b", 2, 1)]
    )


def test_detects_orphaned_foreign_keys_and_duplicate_dimension_keys(spark):
    fact_df = create_seed_table(spark, [(1,), (2,), (2,), (3,), (None,)], "fk bigint")
    dimension_df = create_seed_table(
        spark, [(1,), (3,), (4,), (4,), (None,), (None,)], "key bigint"
    )
    foreign_key = ForeignKey("link", fact_df, "fk", dimension_df, "key")
    assert to_multiset(find_orphans(foreign_key)) == to_multiset([("link", 2, 2)])
    assert to_multiset(find_key_violations(foreign_key)) == to_multiset(
        [("link", 2, 2, 0), ("link", 4, 0, 2)]
    )
    assert to_multiset(
        find_duplicate_member_keys({Dimension("dim", "key", "label"): dimension_df})
    ) == to_multiset([("dim", 4, 2)])
    with pytest.raises(IntegrityError, match="keys are broken.*'value': 2"):
        require_no_violations(find_key_violations(foreign_key), "keys are broken")


def test_reconciliation_is_one_way_null_safe_and_ignores_duplicates(spark):
    expected = [
        ("same", None),
        ("changed", 5),
        ("nulled", 5),
        ("twice", 1),
        ("twice", 1),
        ("lost", 2),
        ("lost", 2),
    ]
    stored = [
        ("same", None),
        ("changed", 6),
        ("nulled", None),
        ("twice", 1),
        ("extra", 1),
    ]
    tables = [
        create_seed_table(spark, rows, "k string, n int") for rows in (expected, stored)
    ]
    assert to_multiset(find_missing_rows(*tables, ["k", "n"])) == to_multiset(
        [("changed", 5, 1), ("nulled", 5, 1), ("lost", 2, 2)]
    )
    assert collect_rows(reconcile_counts(*tables)) == [(7, 5, False, True)]


def test_checksum_ignores_row_order_and_detects_content_changes(spark):
    def compute_checksum(*rows):
        return checksum(create_seed_table(spark, rows, "a int, b int"))

    assert compute_checksum((1, None), (2, 3), (2, 3)) == compute_checksum(
        (2, 3), (1, None), (2, 3)
    )
    assert (
        len(
            {
                compute_checksum((1, None), (2, 3)),
                compute_checksum((None, 1), (2, 3)),
                compute_checksum((1, 3), (2, None)),
                compute_checksum((2, 3), (2, 3)),
                compute_checksum(),
            }
        )
        == 5
    )


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    counts = {
        "a": 1,
        "b": reconciliation.COPIES_PER_CHUNK,
        "c": 3 * reconciliation.COPIES_PER_CHUNK + 1,
    }
    repeated_df = repeat_rows(
        create_seed_table(spark, list(counts.items()), "k string, times bigint"),
        "times",
    )
    assert dict(collect_rows(repeated_df.groupBy("k").count())) == counts
