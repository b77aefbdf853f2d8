"""Tests for warehouse state after reruns, interrupted loads, failed checks and source changes."""

import hashlib
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.catalog import load_job_sql
from starloom.operators.integrity import IntegrityError
from starloom.plans import stars
from starloom.plans.convictions import marts as convictions
from starloom.plans.convictions.reports import (
    conviction_star_report,
    sum_convictions_by_offence_year,
)
from starloom.plans.crime import mart as crime
from starloom.plans.crime import revisions
from starloom.plans.helpline import loads as helpline_loads
from starloom.plans.helpline import marts as helpline
from starloom.plans.opinions import marts as opinions
from starloom.plans.opinions.titled import opinion_facts_own_labels
from starloom.plans.overview import merging, refresh
from starloom.plans.overview.audit import audit_keys, warehouse_key_audit
from starloom.plans.places import cleaning as places
from starloom.plans.questionnaire import mart as questionnaire
from starloom.plans.questionnaire.reports import PUBLIC_TABLE, public_violence_table
from starloom.sources import layout
from starloom.sources.landing import Landing
from starloom.sources.layout import IMPORTED_AT, SEX, STATUS, VALUE
from starloom.sources.opinion_extracts import EXTRACTS
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import Warehouse
from tests.landing_data import CORRECTIONS, write_landing, write_table
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_consecutive_ids,
    assert_matches_sql,
    to_multiset,
    query,
    collect_rows,
    create_isolated_session,
)


def hash_folder(folder: str) -> str:
    return hashlib.sha256(
        b"".join(file.read_bytes() for file in sorted(Path(folder).glob("*/*")))
    ).hexdigest()


def add_stale_table(warehouse: Warehouse, name: str) -> None:
    with warehouse.load() as load:
        load.replace(name, create_seed_table(warehouse.spark, [], "n int"))


def test_refresh_resumes_if_interrupted_and_rebuilds_if_completed(
    spark, warehouse, awkward_dir, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def get_load_timestamps() -> set:
        tables = [warehouse.read(name) for name in warehouse.names()]
        timestamp_col = F.col("load_timestamp").cast("timestamp")
        timestamp_dfs = [
            df.select(timestamp_col) for df in tables if "load_timestamp" in df.columns
        ]
        return {timestamp for df in timestamp_dfs for timestamp in collect_rows(df)}

    source_hash = hash_folder(awkward_dir)
    for name in ("transformation/old/dim", "warehouse/old/fact"):
        add_stale_table(warehouse, name)
    corrections = [("atlantide", "Isola sommersa")]
    for _ in range(2):
        places.add_corrections(
            warehouse, create_seed_table(spark, corrections, layout.CORRECTIONS.schema)
        )
    chains = [
        [
            replace(mart, build=interrupt) if mart.name == "mart_calls" else mart
            for mart in chain
        ]
        for chain in refresh.CHAINS
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "CHAINS", chains)
        refresh.warehouse_full_refresh(spark, awkward_dir, warehouse.root)
    assert not warehouse.has(helpline.CALLS_STAR.table) and not warehouse.has(
        crime.REPORTS_STAR.table
    )
    completed_folders = warehouse.folders(helpline.VICTIMS_STAR.table)

    resumed_df = refresh.warehouse_full_refresh(spark, awkward_dir, warehouse.root)
    assert_matches_sql(resumed_df, "warehouse_full_refresh", awkward_dir)
    assert warehouse.folders(helpline.VICTIMS_STAR.table) == completed_folders
    assert not [name for name in warehouse.names() if "/old/" in name]
    (first_timestamp,) = get_load_timestamps()

    assert to_multiset(
        refresh.warehouse_full_refresh(spark, awkward_dir, warehouse.root)
    ) == to_multiset(resumed_df)
    (second_timestamp,) = get_load_timestamps()
    assert (
        second_timestamp > first_timestamp
        and warehouse.folders(helpline.VICTIMS_STAR.table) != completed_folders
    )
    assert (
        collect_rows(warehouse.read(places.MANUAL_CORRECTIONS_TABLE)) == corrections
        and hash_folder(awkward_dir) == source_hash
    )
    assert (
        "Isola sommersa"
        in dict(collect_rows(warehouse.read(places.PROVINCES.table))).values()
    )

    audit_rows = (
        warehouse_key_audit(spark, awkward_dir, warehouse.root).toArrow().to_pylist()
    )
    fact_row_counts = {
        mart: row_count for mart, _, row_count, *_ in collect_rows(resumed_df)
    }
    for mart in refresh.MARTS:
        for key in mart.star.keys:
            key_audit_rows = [
                row
                for row in audit_rows
                if row["table_name"] in mart.facts(warehouse)
                and row["key_column"] == key
            ]
            assert (
                sum(row["fact_rows"] for row in key_audit_rows)
                == fact_row_counts[mart.name]
                > 0
            )
    non_fact_keys = {
        (row["table_name"], row["key_column"])
        for row in audit_rows
        if "/fact_" not in row["table_name"]
    }
    assert non_fact_keys == {
        (helpline.PROVINCE_REGIONS_TABLE, "ids_regione"),
        (helpline.PROVINCE_REGIONS_TABLE, "own ids_provincia"),
        (convictions.MACRO_AREAS.table, "own ids_area"),
    }
    assert not any(row["n_orphan_rows"] or row["n_repeated_keys"] for row in audit_rows)


def test_audit_detects_keys_corrupted_after_load(spark, warehouse, tmp_path):
    victims = [("Sud", sex, "aiuto", 2020, 1) for sex in ("F", "F", "M", "X", None)]
    helpline.mart_victims(
        spark, write_landing(tmp_path, {layout.VICTIMS: victims}), warehouse.root
    )
    with warehouse.load() as load:
        sexes_df = load.read(helpline.SEXES.table)
        load.replace(
            helpline.SEXES.table,
            sexes_df.filter("ids_sesso > 1").union(sexes_df.filter(F.col(SEX) == "M")),
        )
    findings = (
        audit_keys(warehouse)
        .filter("key_column = 'ids_sesso'")
        .drop("table_name", "key_column")
        .first()
        .asDict()
    )
    assert findings == {
        "n_members": 4,
        "n_unused_members": 1,
        "n_repeated_keys": 1,
        "fact_rows": 4,
        "n_placeholder_rows": 0,
        "n_orphan_rows": 2,
    }


def test_audit_covers_link_bridge_and_all_conviction_fact_tables(
    spark, warehouse, awkward_dir
):
    jobs_by_foreign_key = {
        (helpline.PROVINCE_REGIONS_TABLE, "ids_regione"): helpline.territory_seed_load,
        (places.REGION_LINK_TABLE, "ids_regione"): places.place_region_link,
        (questionnaire.BRIDGE_TABLE, "item_key"): questionnaire.multivalue_bridge,
        (
            convictions.ALL_TERRITORIES.table,
            "ids_anno",
        ): convictions.mart_convictions_all_territories,
        (
            convictions.BY_AGE_AND_REGION.table,
            "ids_eta_c",
        ): convictions.mart_convictions_by_age_region,
    }
    for (name, key), job in jobs_by_foreign_key.items():
        job(spark, awkward_dir, warehouse.root)
        with warehouse.load() as load:
            load.replace(name, load.read(name).withColumn(key, F.lit(999)))
    orphan_counts_df = (
        audit_keys(warehouse)
        .filter("n_orphan_rows > 0")
        .groupBy("table_name")
        .sum("n_orphan_rows")
    )
    assert dict(collect_rows(orphan_counts_df)) == {
        name: warehouse.read(name).count() for name, _ in jobs_by_foreign_key
    }
    with warehouse.load() as load:
        load.replace(
            "warehouse/new/fact", spark.range(1), built_on=[helpline.REGIONS.table]
        )
    with pytest.raises(LookupError, match="warehouse/new/fact"):
        audit_keys(warehouse)


def test_as_of_query_reflects_revision_arriving_after_history_is_stored(
    spark, warehouse, tmp_path
):
    def write_revision_and_query(count: int, import_year: int) -> list:
        report = (
            "Sud",
            "autori",
            "furto",
            "F",
            "Totale",
            2020,
            count,
            datetime(import_year, 1, 1),
        )
        write_table(tmp_path, layout.CRIME_REPORTS, [report], str(import_year))
        return collect_rows(
            revisions.crime_reports_as_of(spark, str(tmp_path), warehouse.root).select(
                "osservazione"
            )
        )

    assert (write_revision_and_query(5, 2021), write_revision_and_query(9, 2022)) == (
        [(5,)],
        [(9,)],
    )
    history_folders = warehouse.folders(revisions.REPORT_VERSIONS_TABLE)
    assert (
        write_revision_and_query(9, 2022) == [(9,)]
        and warehouse.folders(revisions.REPORT_VERSIONS_TABLE) == history_folders
    )


def test_dimension_merge_preserves_labels_and_rejects_concurrent_load(
    spark, warehouse, awkward_dir
):
    merged_stars = [
        *[mart.star for mart in merging.MERGED_MARTS],
        convictions.ALL_TERRITORIES,
    ]

    def collect_denormalized_facts() -> list:
        denormalized_dfs = [
            stars.read_star(warehouse, star).drop("ids_anno", "ids_sesso")
            for star in merged_stars
        ]
        return [
            to_multiset(df.withColumn(SEX, F.upper(F.trim(SEX))))
            for df in denormalized_dfs
        ]

    landing = Landing(spark, awkward_dir)
    refresh.load_missing_marts(warehouse, landing, merged_stars)
    convictions.mart_convictions_all_territories(spark, awkward_dir, warehouse.root)
    facts_before = collect_denormalized_facts()
    with pytest.raises(
        RuntimeError, match="another load has changed"
    ), warehouse.load() as concurrent_load:
        helpline.load_calls(concurrent_load, landing)
        totals = to_multiset(
            merging.shared_dimension_merge(spark, "/no/landing/tables", warehouse.root)
        )
    assert collect_denormalized_facts() == facts_before
    assert not warehouse.has(helpline.YEARS.table) and not warehouse.has(
        convictions.SEXES.table
    )
    folders = {name: warehouse.folders(name) for name in warehouse.names()}
    assert (
        to_multiset(merging.shared_dimension_merge(spark, awkward_dir, warehouse.root))
        == totals
    )
    assert {name: warehouse.folders(name) for name in warehouse.names()} == folders
    assert crime.reconcile_reports(warehouse, landing).isEmpty()
    assert audit_keys(warehouse).filter("n_orphan_rows + n_repeated_keys > 0").isEmpty()
    assert_matches_sql(
        helpline.mart_calls(spark, awkward_dir, warehouse.root),
        "mart_calls",
        awkward_dir,
    )
    assert (
        to_multiset(merging.shared_dimension_merge(spark, awkward_dir, warehouse.root))
        == totals
    )


def test_opinion_facts_use_extract_column_names_and_are_profiled(
    spark, warehouse, awkward_dir
):
    column_profiles = collect_rows(
        opinion_facts_own_labels(spark, awkward_dir, warehouse.root)
    )
    assert warehouse.read(opinions.OPINIONS_STAR.table + EXTRACTS[3]).columns == [
        *[
            "ids",
            "ids_frequenza",
            "ids_territorio",
            "Indicatore",
            "ids_sesso",
            "Possibili cause",
            "ids_time",
        ],
        *["Osservazione", "Stato dell'osservazione"],
    ]
    expected = []
    facts = query(awkward_dir, load_job_sql("mart_opinions")).to_pylist()
    for extract in EXTRACTS:
        fact_table = warehouse.read(opinions.OPINIONS_STAR.table + extract).toArrow()
        label_columns = ["voce", "grado"][: fact_table.num_columns - 8]
        data_columns = [
            "ids_frequenza",
            "ids_territorio",
            "indicatore",
            "ids_sesso",
            *label_columns,
            "ids_time",
            VALUE,
            STATUS,
        ]
        assert to_multiset(fact_table.drop("ids")) == to_multiset(
            tuple(map(row.get, data_columns))
            for row in facts
            if row["tavola"] == extract
        )
        assert_consecutive_ids(fact_table["ids"].to_pylist())
        for position, (column_name, values) in enumerate(
            fact_table.to_pydict().items(), 1
        ):
            string_values = sorted(
                value for value in values if isinstance(value, str)
            ) or [None]
            counts = len(values), values.count(None), len(set(values) - {None})
            expected.append(
                (
                    f"fact_{extract}",
                    position,
                    column_name,
                    *counts,
                    string_values[0],
                    string_values[-1],
                )
            )
    assert len(column_profiles) == 66 and to_multiset(column_profiles) == to_multiset(
        expected
    )


def test_fact_with_invalid_foreign_key_is_not_published(
    spark, warehouse, awkward_dir, monkeypatch
):
    original_strict_fact = stars.strict_fact
    monkeypatch.setattr(
        stars,
        "strict_fact",
        lambda *args: original_strict_fact(*args).withColumn(
            "ids_anno", F.col("ids") + 90
        ),
    )
    with pytest.raises(IntegrityError, match="ids_anno"):
        helpline.mart_victims(spark, awkward_dir, warehouse.root)
    assert warehouse.names() == []


@pytest.mark.parametrize(
    ("module", "job", "complaint"),
    [
        (stars, convictions.mart_convictions, "lost or gained"),
        (crime, crime.mart_crime_reports, "lacks rows"),
    ],
)
def test_fact_with_missing_rows_is_not_published(
    spark, warehouse, awkward_dir, monkeypatch, module, job, complaint
):
    original_strict_fact = module.strict_fact
    monkeypatch.setattr(
        module,
        "strict_fact",
        lambda *args: original_strict_fact(*args).filter("ids > 20"),
    )
    with pytest.raises(IntegrityError, match=complaint):
        job(spark, awkward_dir, warehouse.root)
    assert warehouse.names() == []


def test_fact_is_invalidated_only_if_shared_dimension_keys_change(
    spark, warehouse, tmp_path
):
    tables = {
        layout.VICTIMS: [("Altura", "F", "aiuto", 2020, 1)],
        layout.CALLS: [("Altura", "F", "aiuto", 2020, 5, datetime(2021, 1, 1))],
        layout.TERRITORIES: [(1, "VD", "Valdoro", "Altura", "Sud")],
    }
    source_dir = write_landing(tmp_path / "landing", tables)
    for _ in range(2):
        assert helpline.mart_calls(spark, source_dir, warehouse.root).count() == 1
    for year, keys_unchanged in ((2021, True), (2019, False)):
        write_table(
            source_dir, layout.VICTIMS, [("Altura", "F", "aiuto", year, 1)], str(year)
        )
        helpline.mart_victims(spark, source_dir, warehouse.root)
        assert warehouse.has(helpline.CALLS_STAR.table) == keys_unchanged


def test_convictions_load_is_idempotent_and_reports_are_sorted_by_rank(
    spark, warehouse, sample_dir
):
    initial_count = convictions.mart_convictions(
        spark, sample_dir, warehouse.root
    ).count()
    star_report_df = conviction_star_report(spark, sample_dir, warehouse.root)
    for report_df in (
        star_report_df,
        sum_convictions_by_offence_year(spark, sample_dir),
    ):
        ranks = [row.rank_no for row in report_df.collect()]
        assert ranks == sorted(ranks)
    assert warehouse.read(convictions.BY_COUNTRY.table).count() == initial_count
    assert to_multiset(warehouse.read(convictions.COUNTRIES.table)) == to_multiset(
        convictions.COUNTRY_SEED
    )


def test_opinions_load_writes_one_fact_per_extract_and_drops_stale_tables(
    spark, warehouse, awkward_dir
):
    add_stale_table(warehouse, f"{opinions.OPINIONS_STAR.table}withdrawn")
    counts = dict(
        collect_rows(
            opinions.mart_opinions(spark, awkward_dir, warehouse.root)
            .groupBy("tavola")
            .count()
        )
    )
    assert len(warehouse.names(opinions.LAYER)) == 4 + len({*EXTRACTS, *counts})
    for extract in EXTRACTS:
        assert warehouse.read(
            opinions.OPINIONS_STAR.table + extract
        ).count() == counts.get(extract, 0)


def test_corrections_are_persisted_and_applied_once(spark, warehouse, awkward_dir):
    assert (
        questionnaire.reload_questionnaire_with_corrections(
            spark, awkward_dir, warehouse.root
        ).count()
        > 0
    )
    assert to_multiset(warehouse.read(places.MANUAL_CORRECTIONS_TABLE)) == to_multiset(
        CORRECTIONS
    )
    assert_matches_sql(
        warehouse.read(places.ERRORS_TABLE), "place_error_table", awkward_dir
    )
    assert_matches_sql(
        warehouse.read(places.PROVINCES.table), "place_dimension", awkward_dir
    )
    assert dict(collect_rows(warehouse.read(places.DUPLICATE_CORRECTIONS_TABLE))) == {
        "valdorro": 3,
        "monteci": 2,
        "forse": 2,
    }


def test_public_table_does_not_expose_suppressed_counts(spark, warehouse, awkward_dir):
    public_violence_table(spark, awkward_dir, warehouse.root)
    cells = warehouse.read(PUBLIC_TABLE).collect()
    assert warehouse.names() == [PUBLIC_TABLE] and len(cells[0]) == 5
    assert {cell.status for cell in cells} == {"shown", "hidden_small", "hidden_extra"}
    assert all(
        cell.n_responses >= 5 if cell.status == "shown" else cell.n_responses is None
        for cell in cells
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONFIG], ids=["small changes", "large changes"]
)
def test_upserts_are_order_independent_and_idempotent(
    spark, tmp_path, awkward_dir, settings
):
    session = create_isolated_session(spark, settings)
    warehouse = Warehouse(session, str(tmp_path))
    reports_df = Landing(session, awkward_dir).crime_reports
    bucket_col = F.pmod(F.xxhash64(*reports_df.columns), F.lit(3))
    for bucket in (2, 0, 2, 1):
        revisions.upsert_reports(warehouse, reports_df.filter(bucket_col == bucket))
    assert_matches_sql(
        warehouse.read(revisions.CURRENT_REPORTS_TABLE),
        "crime_reports_upsert",
        awkward_dir,
    )

    folders_before = set(warehouse.folders(revisions.CURRENT_REPORTS_TABLE))
    revisions.upsert_reports(warehouse, reports_df.filter("time_period = 2020"))
    assert (
        len(folders_before - set(warehouse.folders(revisions.CURRENT_REPORTS_TABLE)))
        == 1
    )
    assert_matches_sql(
        warehouse.read(revisions.CURRENT_REPORTS_TABLE),
        "crime_reports_upsert",
        awkward_dir,
    )


def test_offence_keys_are_stable_after_late_arriving_import(spark, warehouse):
    def append_offences(*offence_years):
        rows = [(offence, datetime(year, 1, 1)) for offence, year in offence_years]
        reports_df = create_seed_table(
            spark, rows, f"tipo_di_delitto string, {IMPORTED_AT} timestamp_ntz"
        )
        revisions.append_new_offences(warehouse, reports_df)

    append_offences(("m", 2015), ("z", 2014), (None, 2010))
    for _ in range(2):
        append_offences(("a", 2011), ("m", 2020), ("m", 2012))
    dimension_rows = collect_rows(warehouse.read(revisions.STABLE_OFFENCES.table))
    assert sorted(
        (key, label, first_seen.year, last_seen.year)
        for key, label, first_seen, last_seen in dimension_rows
    ) == [
        (1, "z", 2014, 2014),
        (2, "m", 2012, 2020),
        (3, "a", 2011, 2011),
    ]


def test_incremental_load_rewrites_only_reloaded_year_partitions(
    spark, warehouse, awkward_dir
):
    helpline_loads.load_calls_incrementally(spark, awkward_dir, warehouse.root)
    folders_before = set(warehouse.folders(helpline_loads.CALLS_BY_YEAR_TABLE))
    helpline_loads.load_calls_incrementally(spark, awkward_dir, warehouse.root)
    rewritten_folders = folders_before - set(
        warehouse.folders(helpline_loads.CALLS_BY_YEAR_TABLE)
    )
    assert {folder.rpartition("=")[2] for folder in rewritten_folders} == {
        "2017",
        "2025",
        "~null",
    }
    assert to_multiset(
        warehouse.read(helpline_loads.CALLS_BY_YEAR_TABLE).drop("load_no")
    ) == to_multiset(Landing(spark, awkward_dir).calls)


def test_every_report_is_either_loaded_or_quarantined(spark, warehouse, awkward_dir):
    loaded_count = crime.mart_crime_reports(spark, awkward_dir, warehouse.root).count()
    crime.quarantine_dropped_reports(spark, awkward_dir, warehouse.root)
    source_count = Landing(spark, awkward_dir).crime_reports.count()
    assert warehouse.read(crime.QUARANTINE_TABLE).count() == source_count - loaded_count
    assert collect_rows(warehouse.read(crime.ROW_COUNTS_TABLE)) == [
        (source_count, loaded_count, True)
    ]
    assert_matches_sql(
        warehouse.read(helpline.PROVINCE_REGIONS_TABLE),
        "territory_seed_load",
        awkward_dir,
    )
    assert [
        row.regione
        for row in warehouse.read(helpline.UNMATCHED_PROVINCES_TABLE).collect()
    ] == ["Costiera"]
    assert crime.reconcile_reports(warehouse, Landing(spark, awkward_dir)).isEmpty()


def test_reconciliation_detects_rows_arriving_after_load(spark, warehouse, tmp_path):
    def make_report_row(offence: str, count: int | None, sex: str = "F") -> tuple:
        return (
            "valdoro",
            "autori",
            offence,
            sex,
            "Totale",
            2020,
            count,
            datetime(2021, 1, 1),
        )

    tables = {
        layout.CRIME_REPORTS: [
            make_report_row("furto", 5),
            make_report_row("truffa", None),
        ],
        layout.VICTIMS: [("Altura", "F", "aiuto", 2020, 1)],
        layout.CALLS: [("Altura", "F", "aiuto", 2020, 5, datetime(2021, 1, 1))],
        layout.TERRITORIES: [(1, "VD", "Valdoro", "Altura", "Sud")],
    }
    source_dir = write_landing(tmp_path / "landing", tables)
    crime.mart_crime_reports(spark, source_dir, warehouse.root)
    ignored_rows = [
        make_report_row("furto", 5, " f "),
        make_report_row("truffa", None),
        make_report_row("furto", 7, "Totale"),
    ]
    new_rows = [
        make_report_row("furto", None),
        make_report_row("furto", None),
        *[make_report_row("nuovo", count) for count in range(300)],
    ]
    write_table(source_dir, layout.CRIME_REPORTS, ignored_rows + new_rows, "later")
    missing_df = crime.reconcile_reports(warehouse, Landing(spark, source_dir))
    assert to_multiset(missing_df) == to_multiset(
        ("Altura", *row[1:7]) for row in new_rows
    )
    assert warehouse.read(crime.MISSING_PREVIEW_TABLE).count() == crime.PREVIEW_ROWS
