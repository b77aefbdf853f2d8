"""Load the crime reports star schema, reconcile it with the source and quarantine rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.functions.hashing import row_hash
from starloom.functions.predicates import all_not_null
from starloom.functions.text import fold_upper, is_total
from starloom.operators.dimensions import Dimension, DimensionSource, Members
from starloom.operators.facts import (
    StarSchema,
    attach_keys,
    role,
    strict_fact,
    with_labels,
)
from starloom.operators.hierarchy import build_level_lookup
from starloom.operators.integrity import require_no_violations
from starloom.operators.joins import coalesce_lookups, join_lookup, semi_join
from starloom.operators.reconciliation import (
    find_missing_rows,
    reconcile_counts,
    repeat_rows,
)
from starloom.operators.stacking import unpivot_columns
from starloom.plans.crime import REPORT_COUNT
from starloom.plans.helpline.marts import (
    REGIONS,
    SEXES,
    YEARS,
    load_province_regions,
    build_region_feed,
)
from starloom.plans.stars import (
    absent,
    resolve_fact_dimension,
    resolve_fact_members,
    read_star,
    replace_dimensions,
    store_fact,
    read_dimension_members,
    get_totals_metadata_path,
)
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize, materialize_all
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    AGE,
    INDICATOR,
    REGION,
    REPORTED_OFFENCE,
    SEX,
    TERRITORY,
    VALUE,
    YEAR,
)
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import LoadTransaction, TableReader, Warehouse

_LAYER = "transformation/crime"
INDICATORS = Dimension(f"{_LAYER}/dim_indicatore", "ids_indicatore", INDICATOR)
OFFENCES = Dimension(f"{_LAYER}/dim_tipo_delitto", "ids_tipo_delitto", REPORTED_OFFENCE)
AGES = Dimension(f"{_LAYER}/dim_eta", "ids_fascia_eta", AGE)
OWN_DIMENSIONS = [INDICATORS, OFFENCES, AGES]
SHARED_DIMENSIONS = [REGIONS, SEXES, YEARS]

_REGION_ROLE = role(REGIONS, key="ids_territorio", clean=fold_upper)
_SEX_ROLE = role(SEXES, clean=fold_upper)
REPORTS_STAR = StarSchema(
    "warehouse/crime/fact_denunce_delitti",
    [
        _REGION_ROLE,
        role(INDICATORS),
        role(OFFENCES),
        _SEX_ROLE,
        role(AGES),
        role(YEARS),
    ],
    {VALUE: REPORT_COUNT},
    source_system="Landing",
)
ROW_COUNTS_TABLE = f"{REPORTS_STAR.table}_conteggi"
QUARANTINE_TABLE = f"{_LAYER}/et_denunce_scartate"
MISSING_REPORTS_TABLE = f"{_LAYER}/et_denunce_mancanti"
MISSING_PREVIEW_TABLE = f"{MISSING_REPORTS_TABLE}_anteprima"
PREVIEW_ROWS = 200

LOADED = "loaded"
_LABELLED_COLUMNS = [REGION, INDICATOR, REPORTED_OFFENCE, SEX, AGE, YEAR, REPORT_COUNT]


def get_missing_shared_feeds(
    tables: TableReader, landing: Landing
) -> list[DimensionSource]:
    """Return sources for the shared region, sex and year dimensions not yet written by a helpline load."""
    regional_calls, region_dims = build_region_feed(landing)
    return [
        (regional_calls, absent(tables, region_dims)),
        (landing.victims, absent(tables, [SEXES, YEARS])),
    ]


def build_report_lookups(members: Members, territories: DataFrame) -> Members:
    """Build region and sex key lookups that ignore case and leading or trailing spaces.

    Provinces map to their region's key and take precedence, since one province has the same name as its region.
    """
    regions = members[REGIONS].select(REGION, REGIONS.key)
    provinces = join_lookup(territories, regions, [REGION]).select(
        TERRITORY, REGIONS.key
    )
    return {
        REGIONS: build_level_lookup(provinces, regions),
        SEXES: coalesce_lookups(members[SEXES].select(fold_upper(SEX), SEXES.key)),
    }


def classify_reports(
    reports: DataFrame, members: Members, lookups: Members
) -> DataFrame:
    """Add the shared dimension keys and an `outcome` column: "loaded" or the first rejection reason."""
    roles = [_REGION_ROLE, _SEX_ROLE, role(YEARS)]
    keyed = attach_keys(reports, roles, members, "left", lookups)
    outcome = (
        F.when(F.isnull(_REGION_ROLE.key), "no_region")
        .when(is_total(SEX), "sex_total")
        .when(F.isnull(SEXES.key), "unknown_sex")
        .when(F.isnull(YEARS.key), "unknown_year")
        .when(~all_not_null(INDICATOR, REPORTED_OFFENCE, AGE), "null_label")
        .otherwise(LOADED)
    )
    return keyed.withColumn("outcome", outcome)


def store_report_star(
    load: LoadTransaction,
    reports: DataFrame,
    landing: Landing,
    feeds: Sequence[DimensionSource] = (),
    lookups: Members | None = None,
) -> DataFrame:
    """Write the dimension and fact tables for the given reports; `landing` supplies the shared lookups.

    Totals across sexes are excluded. Province and region rows are both kept, under the region's key.
    Pass precomputed dimension `feeds` or `lookups` (from `build_report_lookups`) to reuse them.
    """
    load.drop(REPORTS_STAR.table)
    replace_dimensions(
        load,
        *(
            feeds
            or [(reports, OWN_DIMENSIONS), *get_missing_shared_feeds(load, landing)]
        ),
    )
    members = read_dimension_members(load, REPORTS_STAR.dimensions)
    lookups = lookups or build_report_lookups(members, landing.territories)
    fact = strict_fact(reports.filter(~is_total(SEX)), REPORTS_STAR, members, lookups)
    return store_fact(load, REPORTS_STAR, fact, members)


def load_crime_reports(load: LoadTransaction, landing: Landing) -> DataFrame:
    """Write the star schema, province mapping and row counts, and fail if any expected report is missing.

    Expected rows are derived independently by classifying the source. Source and fact are aggregated to a count
    and checksum per offence. The row-level comparison shuffles both sides, so it only runs on a mismatch.
    The classification scan also collects the crime-specific dimension labels, so the source is read only twice.
    """
    load.drop(REPORTS_STAR.table)
    replace_dimensions(load, *get_missing_shared_feeds(load, landing))
    shared_members = read_dimension_members(load, SHARED_DIMENSIONS)
    lookups = materialize_all(build_report_lookups(shared_members, landing.territories))
    classified = classify_reports(landing.crime_reports, shared_members, lookups)
    offence_checksums, indicator_age_labels = _aggregate_checksums_and_labels(
        classified
    )
    feeds = [
        (offence_checksums, [OFFENCES]),
        (indicator_age_labels, [INDICATORS, AGES]),
    ]
    fact = store_report_star(load, landing.crime_reports, landing, feeds, lookups)
    members = read_dimension_members(load, REPORTS_STAR.dimensions)

    def validate_and_record_counts() -> None:
        source_rows, fact_rows, total, checksums_match = _compare_checksums(
            offence_checksums, fact, members
        )
        if not checksums_match:
            require_no_violations(
                find_missing_reports(classified, fact, members),
                f"{REPORTS_STAR.table} lacks rows",
            )
        counts = create_seed_table(
            load.spark,
            [(source_rows, fact_rows)],
            "source_rows bigint, fact_rows bigint",
        )
        load.replace(
            ROW_COUNTS_TABLE, counts.withColumn("has_rows", F.lit(fact_rows > 0))
        )
        load.notes[get_totals_metadata_path(REPORTS_STAR)] = [
            source_rows,
            fact_rows,
            None if total is None else int(total),
        ]

    run_in_parallel(
        load.spark,
        validate_and_record_counts,
        lambda: load_province_regions(load, landing),
    )
    return fact


def find_missing_reports(
    classified: DataFrame, fact: DataFrame, members: Members
) -> DataFrame:
    """Return the distinct accepted reports missing from the fact table, with their labels and `n_rows`.

    Rows are compared by surrogate key, and labels are joined back only for missing rows. A label not yet in
    the stored dimension has no key, so the label itself is carried through and its reports count as missing.
    """
    crime_roles = [role(dimension) for dimension in OWN_DIMENSIONS]
    keyed = attach_keys(
        classified.filter(F.col("outcome") == LOADED), crime_roles, members, "left"
    )
    new_labels = {
        f"new_{r.label}": F.when(F.isnull(r.key), F.col(r.label)) for r in crime_roles
    }
    expected = keyed.withColumns({REPORT_COUNT: F.col(VALUE), **new_labels})
    actual = fact.withColumns(dict.fromkeys(new_labels, F.lit(None).cast("string")))
    missing = with_labels(
        find_missing_rows(expected, actual, [*REPORTS_STAR.content, *new_labels]),
        REPORTS_STAR.roles,
        members,
    )
    labels = {
        r.label: F.coalesce(r.label, new_label_col)
        for r, new_label_col in zip(crime_roles, new_labels)
    }
    return missing.withColumns({**labels, SEX: fold_upper(SEX)}).select(
        *_LABELLED_COLUMNS, "n_rows"
    )


def read_labelled_reports(tables: TableReader) -> DataFrame:
    """Read the fact table with its labels. Sex is normalized because its spelling variants share one key."""
    return read_star(tables, REPORTS_STAR).withColumn(SEX, fold_upper(SEX))


def reconcile_reports(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Return the rows a fresh load would produce that are missing from the fact table, including duplicates.

    Also writes the missing rows, a short preview and the row counts to the warehouse.
    """
    with warehouse.load() as load:
        reports = landing.crime_reports
        fact = load.read(REPORTS_STAR.table)
        members = _get_loadable_members(load, landing)
        classified = classify_reports(
            reports, members, build_report_lookups(members, landing.territories)
        )
        missing, _ = load.replace_all(
            {
                MISSING_REPORTS_TABLE: find_missing_reports(classified, fact, members),
                ROW_COUNTS_TABLE: reconcile_counts(reports, fact).drop("balanced"),
            }
        )
        load.replace(
            MISSING_PREVIEW_TABLE,
            missing.orderBy(*_LABELLED_COLUMNS).limit(PREVIEW_ROWS),
        )
    return repeat_rows(missing, "n_rows")


def mart_crime_reports(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and validate the crime reports fact table by region, indicator, offence, sex, age and year."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load_crime_reports(load, Landing(spark, source_dir))
    return read_labelled_reports(warehouse).select(
        "ids", _REGION_ROLE.key, *_LABELLED_COLUMNS, "load_timestamp", "source_system"
    )


def quarantine_dropped_reports(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine reports excluded from the fact table, and count all reports by year and outcome."""
    landing = Landing(spark, source_dir)
    reports = landing.crime_reports
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        replace_dimensions(load, *get_missing_shared_feeds(load, landing))
    members = read_dimension_members(warehouse, SHARED_DIMENSIONS)
    classified = classify_reports(
        reports, members, build_report_lookups(members, landing.territories)
    )
    with warehouse.load() as load:
        load.replace(
            QUARANTINE_TABLE,
            classified.filter(F.col("outcome") != LOADED).select(
                *reports.columns, "outcome"
            ),
        )
    return classified.groupBy(YEAR, "outcome").agg(
        F.count("*").alias("n_rows"), F.sum(VALUE).alias("total")
    )


def _get_loadable_members(tables: TableReader, landing: Landing) -> Members:
    """Return the fact table's dimension members, excluding years and sexes added only by a dimension merge."""
    members = resolve_fact_members(tables, REPORTS_STAR.table, REPORTS_STAR.dimensions)
    for dimension, label in ((YEARS, F.col(YEAR)), (SEXES, fold_upper(SEX))):
        if resolve_fact_dimension(tables, REPORTS_STAR.table, dimension) != dimension:
            source_labels = landing.victims.select(label.alias("label"))
            members[dimension] = semi_join(
                members[dimension], dimension.label, source_labels, "label"
            )
    return members


def _content_hash() -> Column:
    """Hash a report, excluding its offence. Indicator and age use labels because their keys are assigned later."""
    return row_hash(
        _REGION_ROLE.key, INDICATOR, SEXES.key, AGE, YEARS.key, REPORT_COUNT
    )


def _count_and_checksum(hash_col: Column) -> Column:
    return F.struct(
        F.count("*").alias("n_rows"),
        F.sum(hash_col.cast("decimal(28,0)")).alias("checksum"),
    )


def _aggregate_checksums_and_labels(
    classified: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute counts and checksums by offence and load status, plus distinct indicator/age pairs, in one scan."""
    checksum_keys = [REPORTED_OFFENCE, "is_loaded"]
    label_cols = [INDICATOR, AGE]
    aggregated = materialize(
        classified.withColumnRenamed(VALUE, REPORT_COUNT)
        .withColumns(
            {"is_loaded": F.col("outcome") == LOADED, "content": _content_hash()}
        )
        .groupingSets([checksum_keys, label_cols], *checksum_keys, *label_cols)
        .agg(_count_and_checksum(F.col("content")).alias("sums"))
    )
    return aggregated.filter(F.isnotnull("is_loaded")), aggregated.filter(
        F.isnull("is_loaded")
    )


def _compare_checksums(
    offence_checksums: DataFrame, fact: DataFrame, members: Members
) -> Row:
    """Return source and fact row counts, the fact total, and whether all per-offence counts and checksums match.

    Offence is the only dimension that grows with the data, so rows are aggregated before joining to it.
    """
    expected = offence_checksums.groupBy(REPORTED_OFFENCE).agg(
        F.sum("sums.n_rows").alias("landed"),
        F.max(F.when(F.col("is_loaded"), F.col("sums"))).alias("due"),
    )
    labelled = with_labels(fact, [role(INDICATORS), role(AGES)], members)
    actual = labelled.groupBy(OFFENCES.key).agg(
        F.count("*").alias("stored"),
        F.sum(F.col(REPORT_COUNT).cast("decimal(28,0)")).alias("total"),
        _count_and_checksum(_content_hash()).alias("found"),
    )
    joined = attach_keys(expected, [role(OFFENCES)], members, "left").join(
        actual, OFFENCES.key, "full"
    )
    counts = [F.zeroifnull(F.sum(count_col)) for count_col in ("landed", "stored")]
    return joined.agg(
        *counts, F.sum("total"), F.count_if(~F.equal_null("due", "found")) == 0
    ).first()
