"""Load the questionnaire star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.answers import split_items
from starloom.functions.hashing import text_digest
from starloom.operators.cleaning import expand_codes
from starloom.operators.dimensions import UNKNOWN_KEY, list_members
from starloom.operators.facts import (
    StarSchema,
    attach_keys_or_unknown,
    build_bridge_table,
    build_fact_with_row_ids,
)
from starloom.operators.integrity import (
    ForeignKey,
    find_key_violations,
    find_duplicate_member_keys,
    require_no_violations,
)
from starloom.operators.joins import join_lookup
from starloom.operators.stacking import stack_tables
from starloom.plans.places.cleaning import (
    MANUAL_CORRECTIONS_TABLE,
    add_corrections,
    get_active_corrections,
    load_places,
    build_place_lookup,
)
from starloom.plans.questionnaire.star import (
    ANSWER_DIMENSIONS,
    CLEANED_COLUMNS,
    CLEANED_RESPONSES_STAR,
    NO_SELECTION_LABELS,
    RESPONSES_STAR,
    ROLES,
)
from starloom.plans.stars import read_star, replace_dimensions, store_fact
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    ANSWER_COLUMNS,
    CORRECTIONS,
    FORM_COLUMNS,
    HOME,
    MULTI_SELECT_COLUMNS,
    PLACE_COLUMNS,
    PROVINCE,
    RESPONSE_ID,
    WORKPLACE,
)
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import LoadTransaction, TableReader, Warehouse

STAGING_TABLE = "transformation/questionnaire/tt_sondaggio"
BRIDGE_TABLE = "warehouse/questionnaire/bridge_sondaggio_voci"


def stage_responses(responses: DataFrame, provinces: DataFrame) -> DataFrame:
    """Expand province codes, then deduplicate responses, keeping the smallest ID of each group."""
    deduplicated = (
        expand_codes(responses, PLACE_COLUMNS, provinces)
        .groupBy(*FORM_COLUMNS)
        .agg(F.min(RESPONSE_ID).alias(RESPONSE_ID), F.count("*").alias("n_copies"))
    )
    return deduplicated.select(RESPONSE_ID, *FORM_COLUMNS, "n_copies")


def load_questionnaire(
    load: LoadTransaction, landing: Landing, star: StarSchema = RESPONSES_STAR
) -> DataFrame:
    """Write the eleven dimensions, the error tables and the fact table, and return the stored fact table.

    Dimension keys are attached before deduplication, so only a digest and twelve keys are shuffled, not the answer text.
    """
    load.drop(star.table)
    answer_members, place_members = run_in_parallel(
        load.spark,
        lambda: replace_dimensions(
            load, (landing.responses, ANSWER_DIMENSIONS.values())
        ),
        lambda: load_places(load, landing),
    )
    members = {**answer_members, **place_members}
    staged = expand_codes(
        landing.responses, PLACE_COLUMNS, landing.provinces
    ).withColumn("form", text_digest(*FORM_COLUMNS))
    place_lookup = build_place_lookup(members, get_active_corrections(load, landing))
    with_keys = attach_keys_or_unknown(staged, star.roles, members, place_lookup)
    deduplicated = with_keys.groupBy("form", *star.keys).agg(
        F.min(RESPONSE_ID).alias(RESPONSE_ID)
    )
    return store_fact(load, star, build_fact_with_row_ids(deduplicated, star), members)


def get_bridge_foreign_keys(tables: TableReader) -> list[ForeignKey]:
    """Return one foreign key per question, since the bridge's `item_key` references a different dimension for each."""
    bridge = tables.read(BRIDGE_TABLE)
    dimensions = {
        question: ANSWER_DIMENSIONS[question] for question in MULTI_SELECT_COLUMNS
    }
    return [
        ForeignKey(
            question,
            bridge.filter(F.col("question") == question),
            "item_key",
            tables.read(dimension.table),
            dimension.key,
        )
        for question, dimension in dimensions.items()
    ]


def mart_questionnaire(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the questionnaire star schema and return one fact row per distinct response, with dimension labels."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load_questionnaire(load, Landing(spark, source_dir))
    return read_star(warehouse, RESPONSES_STAR).select(
        RESPONSE_ID, RESPONSES_STAR.row_id, *ANSWER_COLUMNS
    )


def load_questionnaire_mart_with_cleaned_lookups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema, matching blank and padded answers to dimension members, and return the affected columns."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load_questionnaire(load, Landing(spark, source_dir), CLEANED_RESPONSES_STAR)
    return read_star(warehouse, CLEANED_RESPONSES_STAR, only=CLEANED_COLUMNS).select(
        RESPONSE_ID, *CLEANED_COLUMNS
    )


def questionnaire_staging(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the responses: trim both place columns, expand province codes and deduplicate."""
    landing = Landing(spark, source_dir)
    with Warehouse(spark, warehouse_dir).load() as load:
        return load.replace(
            STAGING_TABLE, stage_responses(landing.responses, landing.provinces)
        )


def questionnaire_dimensions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the ten answer dimensions and list their members, including the unknown-member placeholders."""
    with Warehouse(spark, warehouse_dir).load() as load:
        members = replace_dimensions(
            load, (Landing(spark, source_dir).responses, ANSWER_DIMENSIONS.values())
        )
        require_no_violations(
            find_duplicate_member_keys(members), "a dimension repeats a key"
        )
    is_placeholder = (F.col("member_key") == UNKNOWN_KEY).alias("is_placeholder")
    return list_members(ANSWER_DIMENSIONS, members).select(
        "dimension", is_placeholder, "label", "member_key"
    )


def multivalue_bridge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the many-to-many bridge table between responses and their selected discrimination and violence types."""
    responses = Landing(spark, source_dir).responses
    dimensions = {
        question: ANSWER_DIMENSIONS[question] for question in MULTI_SELECT_COLUMNS
    }
    with Warehouse(spark, warehouse_dir).load() as load:
        members = replace_dimensions(load, (responses, dimensions.values()))
        bridges_by_question = {
            question: build_bridge_table(
                responses,
                RESPONSE_ID,
                split_items(question, NO_SELECTION_LABELS[question]),
                dimension,
                members,
            ).toDF(RESPONSE_ID, "item_key")
            for question, dimension in dimensions.items()
        }
        bridge = load.replace(
            BRIDGE_TABLE,
            stack_tables(bridges_by_question, "question"),
            [dimension.table for dimension in members],
        )
        require_no_violations(
            find_key_violations(*get_bridge_foreign_keys(load)),
            f"keys of {BRIDGE_TABLE} have no member or several",
        )
    items = list_members(dimensions, members).toDF("question", "item_key", "item")
    return join_lookup(bridge, items, ["question", "item_key"]).select(
        RESPONSE_ID, "question", "item", "item_key"
    )


def reload_questionnaire_with_corrections(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema, add the corrections from the landing data, reload and return the newly resolved places."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load.create_if_absent(
            MANUAL_CORRECTIONS_TABLE, create_seed_table(spark, [], CORRECTIONS.schema)
        )
        initial_fact = load_questionnaire(load, landing)
    add_corrections(warehouse, landing.corrections)
    with warehouse.load() as load:
        load_questionnaire(load, landing)

    roles = [ROLES[column] for column in PLACE_COLUMNS]
    unresolved_columns = F.array_compact(
        F.array(
            *[F.when(F.col(role.key) == UNKNOWN_KEY, role.column) for role in roles]
        )
    )
    unresolved = initial_fact.select(
        RESPONSE_ID, F.explode(unresolved_columns).alias("place_column")
    )
    labels = read_star(warehouse, RESPONSES_STAR, only=PLACE_COLUMNS).select(
        RESPONSE_ID, *PLACE_COLUMNS
    )
    place_value = F.when(F.col("place_column") == HOME, F.col(HOME)).otherwise(
        F.col(WORKPLACE)
    )
    resolved = (
        unresolved.join(labels, RESPONSE_ID)
        .select(*unresolved.columns, place_value.alias(PROVINCE))
        .dropna()
    )
    with_raw_answers = resolved.join(landing.responses, RESPONSE_ID)
    return with_raw_answers.select(
        *unresolved.columns, F.trim(place_value).alias("typed"), PROVINCE
    )
