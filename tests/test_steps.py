"""Test individual load steps against hand-computed expected rows. All data is synthetic."""

from datetime import datetime

import pytest

from starloom.plans.helpline.marts import REASONS, REGIONS
from starloom.plans.landing.exports import FORM_TITLES, load_questionnaire_export
from starloom.plans.opinions import marts as opinions
from starloom.plans.questionnaire.mart import mart_questionnaire
from starloom.plans.questionnaire.star import RESPONSES_STAR
from starloom.plans.steps import answers, checks, lookups, rows, tables
from starloom.sources import layout
from starloom.sources.csv_files import write_csv
from starloom.sources.landing import Landing
from starloom.sources.seeds import create_seed_table
from tests.landing_data import response, write_landing
from tests.support import to_multiset, collect_rows

RESIDENCE_ANSWERS = ["vd", "NA", " Valdoro ", "valdorro ", "boh", None]
MULTI_SELECT_ANSWERS = ["a|b,c", "a,b|c", " a ,", " ", "", None]


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    convictions = [("a", 1), ("a", 7), ("b", None), ("c", 9), ("d", -1)]
    landing_tables = {
        layout.RESPONSES: [
            response(
                row_id,
                provincia_domicilio=residence,
                provincia_ultimo_lavoro="na ",
                tipo_discriminazione=selections,
            )
            for row_id, (residence, selections) in enumerate(
                zip(RESIDENCE_ANSWERS, MULTI_SELECT_ANSWERS)
            )
        ],
        layout.PROVINCES: [("Montecì", "NA"), ("Valdoro", "VD")],
        layout.CORRECTIONS: [("valdorro", "Valdoro")],
        layout.CONVICTIONS: [
            ("Italia", offence, "Maschi", 2020, count) for offence, count in convictions
        ],
        layout.VICTIMS: [("Altura", "F", "aiuto", 2020, 1)],
        layout.CALLS: [("Altura", "F", "aiuto", 2020, 5, datetime(2021, 1, 1))],
        layout.TERRITORIES: [(1, "VD", "Valdoro", "Altura", "Sud")],
    }
    return write_landing(tmp_path_factory.mktemp("steps"), landing_tables)


def write_placeholder_tables(warehouse, *table_names: str) -> None:
    with warehouse.load() as load:
        load.replace_all(
            dict.fromkeys(
                table_names,
                create_seed_table(
                    warehouse.spark, [(7, "old")], "key bigint, label string"
                ),
            )
        )


def test_province_lookups_match_fact_keys_for_codes_padded_names_and_corrections(
    spark, source_dir, warehouse
):
    columns = ["id_riga", "ids_provincia_domicilio", "ids_provincia_ultimo_lavoro"]
    expected = [(0, 2, 1), (1, 1, 1), (2, 2, 1), (3, 2, 1), (4, -1, 1), (5, -1, 1)]
    mart_questionnaire(spark, source_dir, warehouse.root)
    assert to_multiset(
        warehouse.read(RESPONSES_STAR.table).select(columns)
    ) == to_multiset(expected)
    assert to_multiset(
        lookups.look_up_home_and_workplace_keys(spark, source_dir).select(columns)
    ) == to_multiset(expected)
    assert to_multiset(
        lookups.look_up_home_province_keys(spark, source_dir).select(columns[:2])
    ) == to_multiset(row[:2] for row in expected)


def test_seed_countries_includes_country_without_rows(spark, source_dir):
    assert to_multiset(tables.seed_countries(spark, source_dir)) == to_multiset(
        [(1, "Italia", 5), (2, "Estero", 0)]
    )


def test_raw_split_preserves_whitespace_and_distinguishes_null_from_empty(
    spark, source_dir
):
    assert [
        row[1:]
        for row in sorted(
            collect_rows(answers.split_discrimination_answers(spark, source_dir))
        )
    ] == [
        (2, '["a|b","c"]'),
        (2, '["a","b|c"]'),
        (2, '[" a ",""]'),
        (1, '[" "]'),
        (0, "[]"),
        (None, None),
    ]
    items_df = answers.explode_raw_answer_items(spark, source_dir).filter(
        "question = 'tipo_discriminazione'"
    )
    expected = [
        (2, 1, " a ", 2),
        (2, 2, "", 2),
        (3, 1, " ", 1),
        (4, 0, None, 0),
        (5, 0, None, None),
    ]
    assert to_multiset(items_df.filter("id_riga > 1").drop("question")) == to_multiset(
        expected
    )


def test_results_are_sorted_descending_with_nulls_first(spark, source_dir):
    assert [
        row.total for row in checks.sum_violent_convictions(spark, source_dir).collect()
    ] == [None, 9, 8, -1]
    assert [
        row[-1] for row in rows.sort_convictions_by_count(spark, source_dir).collect()
    ] == [None, 9, 7, 1, -1]


def test_replace_create_and_reset_steps_on_populated_warehouse(
    spark, source_dir, warehouse
):
    write_placeholder_tables(
        warehouse, REGIONS.table, REASONS.table, f"{opinions.LAYER}/fact_stale"
    )
    assert collect_rows(tables.replace_regions(spark, source_dir, warehouse.root)) == [
        (1, "Altura")
    ]
    assert collect_rows(
        tables.create_call_reasons(spark, source_dir, warehouse.root)
    ) == [(7, "old")]
    tables.reset_opinion_layer(spark, source_dir, warehouse.root)
    assert set(warehouse.names()) == {
        dimension.table
        for dimension in (REGIONS, REASONS, *opinions.OPINIONS_STAR.dimensions)
    }


def test_questionnaire_load_clears_only_its_own_layer(
    spark, source_dir, warehouse, tmp_path
):
    write_placeholder_tables(
        warehouse, f"{layout.RESPONSES.layer}/stale", layout.VICTIMS.stored_as
    )
    write_csv(
        Landing(spark, source_dir).responses.withColumnsRenamed(FORM_TITLES),
        str(tmp_path / "export"),
    )
    load_questionnaire_export(warehouse, str(tmp_path / "export"))
    assert warehouse.names() == [layout.RESPONSES.stored_as, layout.VICTIMS.stored_as]
