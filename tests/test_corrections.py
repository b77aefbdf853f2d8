"""Tests for editing the manual corrections stored in the warehouse. All place names are fictional."""

import pytest

from starloom.cli import main
from starloom.operators.integrity import IntegrityError
from starloom.plans.places.cleaning import (
    ERRORS_TABLE,
    MANUAL_CORRECTIONS_TABLE,
    UNAPPLIED_CORRECTIONS_TABLE,
    place_error_table,
)
from starloom.plans.places.editing import (
    EDITS_SCHEMA,
    edit_and_reload,
    edit_corrections,
)
from starloom.plans.questionnaire.mart import mart_questionnaire
from starloom.plans.questionnaire.quality import compute_unknown_member_rates
from starloom.sources import layout
from starloom.sources.landing import Landing
from starloom.sources.seeds import create_seed_table
from tests.landing_data import response, write_landing, write_table
from tests.support import to_multiset, collect_rows

LANDED_ROWS = [
    ("qui", "Valdoro"),
    ("qui", None),
    ("qui", None),
    ("lì", "Valdoro"),
    ("su", "Rivalta"),
    (None, "Rivalta"),
]


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    home_provinces = ["qui", "qui", " QUI", "lì", "su", "giù", "là"]
    tables = {
        layout.RESPONSES: [
            response(row_id, provincia_domicilio=province, provincia_ultimo_lavoro="VD")
            for row_id, province in enumerate(home_provinces)
        ],
        layout.PROVINCES: [("Valdoro", "VD"), ("Rivalta", "RI")],
        layout.CORRECTIONS: LANDED_ROWS,
    }
    return Landing(spark, write_landing(tmp_path / "landing", tables))


def test_each_unresolved_correction_is_an_error_even_if_a_resolved_one_exists(
    spark, landing
):
    assert to_multiset(
        place_error_table(spark, landing.folder).select("provincia")
    ) == {("qui",): 2, ("giù",): 1, ("là",): 1}


def test_edits_override_landed_corrections_and_are_idempotent(
    spark, warehouse, landing, caplog
):
    batch = [
        ("replace", "qui", "Rivalta"),
        ("withdraw", "lì", None),
        ("add", "giù", "Valdoro"),
    ]
    edits_df = create_seed_table(
        spark,
        [*batch, ("withdraw", None, None), ("withdraw", "mai visto", None)],
        EDITS_SCHEMA,
    )
    assert to_multiset(edit_and_reload(warehouse, landing, edits_df)) == to_multiset(
        [
            ("qui", "replace", 3, "Rivalta", 2, "Rivalta"),
            ("lì", "withdraw", 1, None, 1, None),
            ("giù", "add", 0, "Valdoro", 1, "Valdoro"),
            ("su", "keep", 1, "Rivalta", 1, "Rivalta"),
            (None, "withdraw", 1, None, 0, None),
        ]
    )
    assert to_multiset(warehouse.read(ERRORS_TABLE).select("provincia")) == to_multiset(
        [("lì",), ("là",)]
    )
    dirs_before_rerun = warehouse.folders(MANUAL_CORRECTIONS_TABLE)
    edit_corrections(warehouse, landing, edits_df)
    assert warehouse.folders(MANUAL_CORRECTIONS_TABLE) == dirs_before_rerun
    assert to_multiset(Landing(spark, landing.folder).corrections) == to_multiset(
        LANDED_ROWS
    )

    write_table(landing.folder, layout.CORRECTIONS, [("là", "Valdoro")], "later")
    fact_df = mart_questionnaire(spark, landing.folder, warehouse.root)
    assert ("là", "Valdoro") in to_multiset(warehouse.read(UNAPPLIED_CORRECTIONS_TABLE))
    assert "5 landed corrections are not in force" in caplog.text
    rates_df = compute_unknown_member_rates(
        spark, landing.folder, warehouse.root
    ).select("column_name", "n_unknown")
    assert (
        dict(collect_rows(rates_df))[layout.HOME]
        == fact_df.filter(f"{layout.HOME} IS NULL").count()
        == 2
    )


@pytest.mark.parametrize(
    "faulty", [("rename", "lì", "x"), (None, "lì", "x"), ("withdraw", "giù", None)]
)
def test_invalid_batch_raises_and_leaves_warehouse_unchanged(
    spark, warehouse, landing, faulty
):
    with pytest.raises(IntegrityError):
        edit_corrections(
            warehouse,
            landing,
            create_seed_table(spark, [("add", "giù", "Valdoro"), faulty], EDITS_SCHEMA),
        )
    assert warehouse.names() == []


def test_cli_applies_edits_without_loading_mart(warehouse, landing, tmp_path):
    (tmp_path / "edits.csv").write_text(
        "action,originale,corretto\nwithdraw,qui,\nadd,su,Valdoro\n"
    )
    main(
        [
            "correct",
            str(tmp_path / "edits.csv"),
            "--source",
            landing.folder,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert to_multiset(warehouse.read(MANUAL_CORRECTIONS_TABLE)) == to_multiset(
        [*LANDED_ROWS[3:], ("su", "Valdoro")]
    )
    assert warehouse.names() == [MANUAL_CORRECTIONS_TABLE, UNAPPLIED_CORRECTIONS_TABLE]
