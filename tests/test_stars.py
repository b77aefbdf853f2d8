from dataclasses import replace

import pytest

from starloom.functions.answers import split_items
from starloom.operators.dimensions import (
    NOT_NULL,
    Dimension,
    build_dimension,
    build_dimensions,
    items_or,
    find_new_members,
    only,
    trimmed_or,
    with_unknown_member,
    without,
)
from starloom.operators.facts import (
    StarSchema,
    build_bridge_table,
    build_fact_with_unknowns,
    role,
    strict_fact,
    with_labels,
)
from starloom.sources.seeds import create_seed_table
from tests.support import assert_consecutive_ids, to_multiset, collect_rows

ANSWERS = ["a", " a", "a, b", "a,", " ", "", None, "Totale", "a"]
ANSWER_DIMENSION = Dimension("dim_answer", "key", "answer")


@pytest.fixture(scope="module")
def answers(spark):
    return create_seed_table(
        spark, list(enumerate(ANSWERS)), "id bigint, answer string"
    )


@pytest.mark.parametrize(
    ("rule", "labels"),
    [
        (None, ["", " ", " a", "Totale", "a", "a,", "a, b", None]),
        (only("a", "Totale", "absent"), ["Totale", "a"]),
        (without("Totale"), ["", " ", " a", "a", "a,", "a, b"]),
        (trimmed_or("None given"), ["None given", "Totale", "a", "a,", "a, b"]),
        (items_or("None given"), ["", "None given", "Totale", "a", "b"]),
    ],
)
def test_assigns_consecutive_surrogate_keys_in_label_order(answers, rule, labels):
    assert to_multiset(
        build_dimension(replace(ANSWER_DIMENSION, members=rule), answers)
    ) == to_multiset(enumerate(labels, 1))


def test_conformed_numeric_dimension_sorts_numerically(spark):
    year_dim = Dimension("dim_year", "key", "year")
    name_dim = Dimension("dim_name", "key", "name")
    first_df = create_seed_table(
        spark, [(10, "10"), (9, "9"), (None, "9")], "year int, name string"
    )
    second_df = create_seed_table(spark, [(-2,), (10,)], "year int")
    dimension_dfs = build_dimensions(
        (first_df, [year_dim, name_dim]), (second_df, [year_dim])
    )
    assert to_multiset(dimension_dfs[year_dim]) == to_multiset(
        [(1, -2), (2, 9), (3, 10), (4, None)]
    )
    assert to_multiset(dimension_dfs[name_dim]) == to_multiset([(1, "10"), (2, "9")])


def test_unknown_member_is_added_once(answers):
    dimension = replace(ANSWER_DIMENSION, members=only("a"), placeholder="?")
    assert to_multiset(
        with_unknown_member(build_dimension(dimension, answers), dimension)
    ) == to_multiset([(1, "a"), (-1, "?")])


def test_new_member_keys_continue_from_max_existing_key(spark):
    dimension = replace(ANSWER_DIMENSION, members=NOT_NULL)
    existing_df = create_seed_table(
        spark, [(1, "m"), (2, "c"), (-1, "?")], "key bigint, answer string"
    )
    incoming_df = create_seed_table(
        spark, [("z",), ("c",), ("a",), (None,), ("a",)], "answer string"
    )
    assert to_multiset(
        find_new_members({dimension: existing_df}, (incoming_df, [dimension]))[
            dimension
        ]
    ) == to_multiset([(3, "a"), (4, "z")])


def test_strict_fact_drops_null_and_unmatched_labels(answers):
    dimension = replace(ANSWER_DIMENSION, members=without("Totale"))
    star = StarSchema("fact", [role(dimension)], {"id": "source_id"})
    dimension_dfs = build_dimensions((answers, [dimension]))
    fact_rows = collect_rows(
        with_labels(
            strict_fact(answers, star, dimension_dfs), star.roles, dimension_dfs
        )
    )
    assert_consecutive_ids(row[0] for row in fact_rows)
    assert to_multiset(row[2:] for row in fact_rows) == to_multiset(
        row for row in enumerate(ANSWERS) if row[1] not in (None, "Totale")
    )


def test_fact_with_unknowns_keeps_all_rows_when_label_matches_placeholder(answers):
    dimension = replace(
        ANSWER_DIMENSION, members=items_or("None given"), placeholder="Totale"
    )
    star = StarSchema("fact", [role(dimension)], {"id": "id"})
    fact_df = build_fact_with_unknowns(
        answers, star, build_dimensions((answers, [dimension]))
    )
    assert [key for (key,) in collect_rows(fact_df.orderBy("id").select("key"))] == [
        4,
        -1,
        -1,
        -1,
        -1,
        1,
        -1,
        3,
        4,
    ]


def test_role_playing_dimension_resolves_both_roles(spark):
    place_dim = Dimension("dim_place", "key", "place")
    dimension_dfs = {
        place_dim: create_seed_table(
            spark, [(1, "x"), (2, "y")], "key bigint, place string"
        )
    }
    star = StarSchema(
        "fact",
        [role(place_dim, "origin", "origin_key"), role(place_dim, "goal", "goal_key")],
        {},
    )
    trips_df = create_seed_table(
        spark, [("x", "y"), ("y", "z")], "origin string, goal string"
    )
    labelled_df = with_labels(
        build_fact_with_unknowns(trips_df, star, dimension_dfs),
        star.roles,
        dimension_dfs,
    )
    assert to_multiset(labelled_df.drop("ids")) == to_multiset(
        [(1, 2, "x", "y"), (2, -1, "y", None)]
    )


def test_bridge_table_deduplicates_items_per_row(spark):
    dimension = replace(ANSWER_DIMENSION, members=items_or("none"))
    df = create_seed_table(
        spark, [(1, "b, a,b"), (2, None)], "id bigint, answer string"
    )
    bridge_df = build_bridge_table(
        df,
        "id",
        split_items("answer", "none"),
        dimension,
        build_dimensions((df, [dimension])),
    )
    assert to_multiset(bridge_df) == to_multiset([(1, 1), (1, 2), (2, 3)])
