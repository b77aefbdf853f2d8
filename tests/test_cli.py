import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.catalog import jobs
from starloom.cli import main
from starloom.plans.landing.exports import FORM_TITLES
from starloom.sources import layout
from starloom.sources.csv_files import write_csv
from starloom.sources.landing import Landing
from starloom.sources.opinion_extracts import EXTRACTS, get_column_mapping
from tests.support import assert_matches_sql, to_multiset


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    descriptions = dict(
        re.findall(r"^- `(\w+)`: (.*?)(?: \(.*=.*\))?$", stdout, re.MULTILINE)
    )
    assert descriptions.keys() == jobs().keys() and all(
        description.endswith(".") for description in descriptions.values()
    )
    assert stdout == (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")


def test_end_to_end_from_csv_ingestion_to_sql_query(spark, small_dir, tmp_path, capsys):
    landing = Landing(spark, small_dir)
    root = str(tmp_path / "warehouse")
    tables = [table for table in layout.TABLES if table is not layout.EXTRACT_LINES]
    for table in tables:
        source_df = landing.read(table)
        export_dir = tmp_path / table.name
        if table is layout.OPINIONS:
            for extract in EXTRACTS:
                column_mapping = get_column_mapping(extract)
                extract_df = (
                    source_df.filter(F.col(layout.EXTRACT) == extract)
                    .select(*column_mapping)
                    .toDF(*column_mapping.values())
                )
                write_csv(extract_df, str(export_dir / extract))
        else:
            write_csv(source_df.withColumnsRenamed(FORM_TITLES), str(export_dir))
        main(["land", table.name, str(export_dir), "--warehouse", root])
        assert to_multiset(Landing(spark, root).read(table)) == to_multiset(source_df)

    main(
        [
            "run",
            "warehouse_full_refresh",
            "--source",
            root,
            "--warehouse",
            root,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), "warehouse_full_refresh", small_dir
    )

    for report in ("home_work_matrix", "prevalence_by_region", "public_violence_table"):
        assert_matches_sql(jobs()[report](spark, small_dir, root), report, small_dir)
    assert not any(
        small_dir in file
        for file in jobs()["home_work_matrix"](spark, small_dir, root).inputFiles()
    )
    main(
        [
            "reconcile",
            "--source",
            root,
            "--warehouse",
            root,
            "--output",
            str(tmp_path / "missing"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "missing")).isEmpty()

    capsys.readouterr()
    main(["tables", "--warehouse", root])
    assert "warehouse/helpline/fact_vittime\t" in capsys.readouterr().out
    main(
        [
            "sql",
            "SELECT min(nazione) FROM transformation_convictions_dim_nazione",
            "--warehouse",
            root,
        ]
    )
    assert "Estero" in capsys.readouterr().out


def test_run_command_validates_job_parameters(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "largest_reports",
            "--source",
            small_dir,
            "--set",
            "top=7",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7
    with pytest.raises(SystemExit, match="it has: top"):
        main(
            [
                "run",
                "largest_reports",
                "--source",
                small_dir,
                "--set",
                "since=2020-01-01",
            ]
        )
    with pytest.raises(SystemExit, match="takes a value like 2025-01-01"):
        main(
            [
                "run",
                "crime_reports_snapshot_diff",
                "--source",
                small_dir,
                "--set",
                "since=yesterday",
            ]
        )


def test_compaction_preserves_rows_and_retires_appended_directories(
    spark, warehouse, capsys
):
    with warehouse.load() as load:
        for _ in range(3):
            load.append("live/test/numbers", spark.range(2))
    appended_dirs = warehouse.folders("live/test/numbers")
    main(["compact", "live/test/numbers", "--warehouse", warehouse.root])
    main(["tables", "--retired", "--warehouse", warehouse.root])
    assert capsys.readouterr().out.splitlines() == sorted(appended_dirs)
    assert to_multiset(warehouse.read("live/test/numbers")) == {(0,): 3, (1,): 3}
