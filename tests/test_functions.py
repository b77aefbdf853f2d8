from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.answers import (
    parse_yes_no,
    single_item,
    split_items,
    parse_submission_time,
    selected_items,
)
from starloom.functions.hashing import row_hash, text_digest
from starloom.functions.statistics import sorted_median, wilson_interval
from starloom.functions.text import (
    blank_to_default,
    fold_upper,
    format_message,
    is_total,
    words,
)
from starloom.functions.times import composite_sort_key
from starloom.sources.seeds import create_seed_table
from tests.support import collect_rows, create_isolated_session


def assert_maps(spark, expression, cases: dict) -> None:
    input_df = create_seed_table(spark, [(value,) for value in cases], "value string")
    assert (
        dict(collect_rows(input_df.select("value", expression.alias("result"))))
        == cases
    )


def test_split_items_uses_default_only_for_null_or_empty_answers(spark):
    cases = {
        "a": ["a"],
        " a": ["a"],
        "a, b": ["a", "b"],
        "a,": ["a", ""],
        " ": [""],
        "": ["none"],
        None: ["none"],
    }
    assert_maps(spark, split_items("value", "none"), cases)


def test_split_items_treats_delimiter_as_literal(spark):
    assert_maps(
        spark,
        split_items("value", delimiter="|"),
        {"a|b.c": ["a", "b.c"], "": [], None: []},
    )


def test_selected_items_sorts_deduplicates_and_drops_blanks(spark):
    assert_maps(
        spark, selected_items("value"), {"b, a,b,": ["a", "b"], " , ": [], None: []}
    )


def test_single_item(spark):
    cases = {" a,a, ": "a", "a,A": None, " ": None, "": "none", None: "none"}
    assert_maps(spark, single_item("value", "none"), cases)


def test_trimming_removes_spaces_only(spark):
    cases = {
        " a ": "a",
        "\ta": "\ta",
        "\u00a0": "\u00a0",
        " ": "n/d",
        "": "n/d",
        None: "n/d",
    }
    assert_maps(spark, blank_to_default("value", "n/d"), cases)
    assert_maps(
        spark,
        fold_upper("value"),
        {" forlì ": "FORLÌ", "forli\u0300": "FORLI\u0300", None: None},
    )


def test_is_total_matches_spelling_variants(spark):
    cases = {
        "Femmine": False,
        "T": False,
        "Totale": True,
        "tot": True,
        " Tutti ": True,
        "": True,
        None: True,
    }
    assert_maps(spark, is_total("value"), cases)


def test_format_message_renders_null_as_empty_and_inserts_values_literally(spark):
    assert_maps(
        spark,
        format_message("<%s>", "value"),
        {None: "<>", "": "<>", "100%s": "<100%s>"},
    )


def test_parse_yes_no_is_strict(spark):
    cases = {
        "Sì, come vittima": True,
        "No": False,
        "No ": None,
        "Non so": None,
        "sì": None,
        None: None,
    }
    assert_maps(spark, parse_yes_no("value"), cases)


def test_tokenization_preserves_accents(spark):
    assert_maps(
        spark,
        words("value"),
        {"Perché l'orario, 3 volte?": ["perché", "l", "orario", "volte"], "42": []},
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Rome"])
def test_parse_submission_time_is_strict_and_timezone_naive(spark, zone):
    invalid_values = [
        "29/02/2025 10:00:00",
        "1/03/2025 10:00:00",
        "01/03/2025 10:00:60",
        "01/03/2025 24:00:00",
        "",
        None,
    ]
    cases = {
        "30/03/2025 02:30:00": datetime(2025, 3, 30, 2, 30),
        "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "01/03/2025 10:00:00\n": None,
        "2025-03-01 10:00:00": None,
        **dict.fromkeys(invalid_values),
    }
    assert_maps(
        create_isolated_session(spark, {"spark.sql.session.timeZone": zone}),
        parse_submission_time("value"),
        cases,
    )


_TIMESTAMP_STRATEGY = st.datetimes() | st.sampled_from(
    [datetime(2024, 1, 1), datetime(2024, 1, 1, microsecond=1)]
)
_BIGINT_STRATEGY = (
    st.none()
    | st.integers(-(2**63), 2**63 - 1)
    | st.sampled_from([-(2**63), 2**63 - 1])
)


@settings(max_examples=15)
@given(
    st.lists(st.tuples(_TIMESTAMP_STRATEGY, _BIGINT_STRATEGY), min_size=20, max_size=60)
)
def test_composite_sort_key_orders_by_timestamp_then_number(spark, pairs):
    rome_session = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "Europe/Rome"}
    )
    pairs = [
        *pairs,
        (datetime(2025, 3, 30, 2, 30), 1),
        (datetime(2025, 3, 30, 3, 10), 0),
    ]
    keyed_df = create_seed_table(
        rome_session, pairs, "t timestamp_ntz, n bigint"
    ).select(composite_sort_key("t", "n"), "t", "n")
    sorted_by_key = [
        row[1:] for row in sorted(collect_rows(keyed_df), key=lambda row: row[0])
    ]
    assert sorted_by_key == sorted(
        pairs, key=lambda pair: (pair[0], pair[1] is not None, pair[1] or 0)
    )


@pytest.mark.parametrize("stand_in", [row_hash, text_digest])
def test_hashes_distinguish_null_and_separator_positions(spark, stand_in):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a,b", "c"),
        ("a", "b,c"),
        (None, None),
        ("", ""),
    ]
    assert create_seed_table(spark, pairs, "x string, y string").select(
        stand_in("x", "y")
    ).distinct().count() == len(pairs)


def test_wilson_interval_and_median(spark):
    counts_df = create_seed_table(
        spark, [(0, 10), (5, 10), (10, 10)], "yes bigint, n bigint"
    )
    zero_yes, half_yes, all_yes = collect_rows(
        counts_df.select(*wilson_interval("yes", "n"))
    )
    assert (zero_yes[0], all_yes[1]) == (0.0, 1.0)
    assert half_yes == pytest.approx((0.23659, 0.76341), abs=1e-5)
    medians_df = spark.range(1).select(
        sorted_median(F.lit([1.0, 2.0, 9.0])),
        sorted_median(F.lit([1.0, 2.0, 4.0, 9.0])),
    )
    assert collect_rows(medians_df) == [(2.0, 3.0)]
