"""Test that streaming output is consistent regardless of batching, arrival order or interruptions."""

import os
from datetime import date, datetime

import pytest
from starloom.sources import layout
from starloom.sources.warehouse import Warehouse
from starloom.streaming.crime import LEDGER, stream_revised_totals
from starloom.streaming.helpline import stream_victims_star
from starloom.streaming.questionnaire import (
    PLACE_ERRORS,
    stream_daily_submissions,
    stream_place_errors,
)
from tests.landing_data import response, write_landing, write_table
from tests.support import to_multiset, collect_rows

STREAMS = {
    "stream_calls_fact": layout.CALLS,
    "stream_daily_submissions": layout.RESPONSES,
    "stream_landing_extracts": layout.EXTRACT_LINES,
    "stream_place_errors": layout.RESPONSES,
    "stream_questionnaire_staging": layout.RESPONSES,
    "stream_revised_totals": layout.CRIME_REPORTS,
    "stream_victims_star": layout.VICTIMS,
}


def make_failing_publish(fail_after_publish: bool):
    """Return a `Warehouse._publish` stub that raises just before or after a micro-batch is committed."""
    original_publish = Warehouse._publish

    def failing_publish(warehouse, load):
        is_micro_batch = any(key.startswith("streams/") for key in load.notes)
        if fail_after_publish or not is_micro_batch:
            original_publish(warehouse, load)
        if is_micro_batch:
            raise InterruptedError("a stop made up for the test")

    return failing_publish


def test_surrogate_keys_are_stable_across_batches(spark, warehouse, tmp_path):
    def run_and_get_reason_keys() -> dict:
        members_df = stream_victims_star(spark, str(tmp_path), warehouse.root)
        return dict(
            collect_rows(
                members_df.filter("dimension = 'motivi_della_chiamata'").select(
                    "label", "member_key"
                )
            )
        )

    (tmp_path / "lt_vittime.parquet").mkdir()
    assert run_and_get_reason_keys() == {}
    write_table(
        tmp_path,
        layout.VICTIMS,
        [("Sud", "F", "m", 2020, 1), ("Sud", None, "z", 2020, 1)],
        "first",
    )
    assert run_and_get_reason_keys() == {"m": 1, "z": 2}
    write_table(
        tmp_path,
        layout.VICTIMS,
        [("Sud", "F", "a", 2020, 1), ("Sud", "F", "z", 2020, 1)],
        "second",
    )
    assert run_and_get_reason_keys() == {"m": 1, "z": 2, "a": 3}


def test_place_errors_reflect_added_and_removed_corrections(spark, warehouse, tmp_path):
    def ingest_response(
        row_id: int, residence: str = "qui", workplace: str = "lì"
    ) -> dict:
        record = response(
            row_id, provincia_domicilio=residence, provincia_ultimo_lavoro=workplace
        )
        write_table(source_dir, layout.RESPONSES, [record], f"answer-{row_id}")
        return {
            row[0]: row[1]
            for row in collect_rows(
                stream_place_errors(spark, source_dir, warehouse.root)
            )
        }

    source_dir = write_landing(tmp_path / "landing", {})
    assert ingest_response(1) == {"qui": 1, "lì": 1}
    write_table(source_dir, layout.CORRECTIONS, [("qui", "Valdoro")], "added")
    assert ingest_response(2) == {"lì": 2}
    write_table(source_dir, layout.CORRECTIONS, [("lì", "Valdoro")], "added")
    assert ingest_response(3, "su", "su") == {"qui": 2, "su": 2}


def test_small_place_batch_rewrites_only_affected_bucket(spark, warehouse, tmp_path):
    initial_responses = [
        response(row_id, provincia_domicilio=f"paese {row_id}") for row_id in range(500)
    ]
    source_dir = write_landing(
        tmp_path / "landing", {layout.RESPONSES: initial_responses}
    )
    stream_place_errors(spark, source_dir, warehouse.root)
    initial_folders = set(warehouse.folders(PLACE_ERRORS))
    write_table(
        source_dir,
        layout.RESPONSES,
        [response(500, **dict.fromkeys(layout.PLACE_COLUMNS, "paese 7"))],
        "small",
    )
    counts = dict(
        collect_rows(
            stream_place_errors(spark, source_dir, warehouse.root).select(
                "provincia", "n_answers"
            )
        )
    )
    assert counts == {f"paese {row_id}": 1 for row_id in range(500)} | {
        "paese 7": 3,
        None: 500,
    }
    assert (
        len(initial_folders) == 32
        and len(initial_folders - set(warehouse.folders(PLACE_ERRORS))) == 1
    )


def test_small_report_batch_appends_only_affected_cells_to_ledger(
    spark, warehouse, tmp_path
):
    def make_report(
        offence: str, count: int | None, import_year: int, year: int = 2020
    ) -> tuple:
        return (
            "Sud",
            "autori",
            offence,
            "Totale",
            "Totale",
            year,
            count,
            datetime(import_year, 1, 1),
        )

    initial_reports = [
        make_report(f"reato {number}", 2, 2021) for number in range(500)
    ] + [make_report("solo", 5, 2021, 2019)]
    source_dir = write_landing(
        tmp_path / "landing", {layout.CRIME_REPORTS: initial_reports}
    )
    stream_revised_totals(spark, source_dir, warehouse.root)
    write_table(
        source_dir,
        layout.CRIME_REPORTS,
        [make_report("reato 7", 9, 2022), make_report("solo", None, 2022, 2019)],
        "few",
    )
    totals_df = stream_revised_totals(spark, source_dir, warehouse.root)
    assert to_multiset(totals_df) == to_multiset(
        [("Sud", "autori", 2020, 500, 1, 1007), ("Sud", "autori", 2019, 1, 1, None)]
    )
    assert sorted(
        spark.read.parquet(folder).count() for folder in warehouse.folders(LEDGER)
    ) == [2, 501]


def test_processes_late_files_regardless_of_mtime_or_event_time(
    spark, warehouse, tmp_path
):
    def ingest_file(part: str, submitted_at: str, mtime: int) -> dict:
        write_table(
            tmp_path, layout.RESPONSES, [response(mtime, inviato_il=submitted_at)], part
        )
        os.utime(
            tmp_path / "lt_sondaggio.parquet" / f"part-{part}.parquet", (mtime, mtime)
        )
        return {
            row[0]: row[1]
            for row in collect_rows(
                stream_daily_submissions(spark, str(tmp_path), warehouse.root)
            )
        }

    assert ingest_file("recent", "01/03/2025 10:00:00", 1_700_000_000) == {
        date(2025, 3, 1): 1
    }
    assert ingest_file("restored", "10/10/1582 10:00:00", 1_000_000_000) == {
        date(2025, 3, 1): 1,
        date(1582, 10, 10): 1,
    }
