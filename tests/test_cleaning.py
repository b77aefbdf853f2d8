"""Test every cleaning step on one set of free-text place names with hand-computed expected results."""

import pytest

from starloom.plans.places.cleaning import (
    place_dimension,
    place_error_table,
    run_place_validation,
)
from starloom.plans.questionnaire.mart import mart_questionnaire, questionnaire_staging
from starloom.sources import layout
from starloom.sources.layout import HOME, RESPONSE_ID
from tests.landing_data import response, write_landing
from tests.support import to_multiset, collect_rows

# (raw input, staged value, final label)
PLACE_CASES = [
    (" milano ", "milano", "Milano"),
    ("mi", "Milano", "Milano"),
    ("NA", "Napoli", "Napoli"),
    ("Rma", "Rma", "Roma"),
    ("boh", "boh", None),
    ("Atlantide", "Atlantide", None),
    ("", "", None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    raw_places = [place for place, _, _ in PLACE_CASES] + [" MI "]
    tables = {
        layout.RESPONSES: [
            response(
                row_id, provincia_domicilio=place, provincia_ultimo_lavoro="Milano"
            )
            for row_id, place in enumerate(raw_places)
        ],
        layout.PROVINCES: [
            ("Milano", "MI"),
            ("Napoli", "NA"),
            ("Roma", "RM"),
            ("Torino", "TO"),
        ],
        layout.CORRECTIONS: [("rma", "Roma"), ("RMA", "Roma"), ("boh", None)],
    }
    return write_landing(tmp_path_factory.mktemp("places"), tables)


def test_validation_flags_invalid_places(spark, source_dir):
    invalid_rows = [(value, True) for value in ("rma", "boh", "atlantide", "", None)]
    assert to_multiset(run_place_validation(spark, source_dir)) == to_multiset(
        [("Milano", False), ("Napoli", False), *invalid_rows]
    )


def test_unresolved_correction_adds_null_dimension_member(spark, source_dir):
    members = [
        (1, "Milano"),
        (2, "Napoli"),
        (3, "Roma"),
        (4, None),
        (-1, "Provincia sconosciuta"),
    ]
    assert to_multiset(place_dimension(spark, source_dir)) == to_multiset(members)


def test_null_and_empty_are_separate_errors_with_same_message(spark, source_dir):
    assert dict(collect_rows(place_error_table(spark, source_dir))) == {
        "boh": 'Valore provincia "boh" non valido',
        "atlantide": 'Valore provincia "atlantide" non valido',
        "": 'Valore provincia "" non valido',
        None: 'Valore provincia "" non valido',
    }


def test_staging_deduplicates_response_resubmitted_with_province_code(
    spark, source_dir
):
    staged_df = (
        questionnaire_staging(spark, source_dir)
        .orderBy(RESPONSE_ID)
        .select(HOME, "n_copies")
    )
    assert collect_rows(staged_df) == [
        (staged_place, 2 if raw_place == "mi" else 1)
        for raw_place, staged_place, _ in PLACE_CASES
    ]


def test_duplicate_corrections_do_not_fan_out_fact_rows(spark, source_dir):
    labels_df = mart_questionnaire(spark, source_dir).orderBy(RESPONSE_ID).select(HOME)
    assert collect_rows(labels_df) == [(label,) for _, _, label in PLACE_CASES]
